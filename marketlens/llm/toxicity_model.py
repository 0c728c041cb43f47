"""A text classifier: word and character inputs to a recurrent network, over overlapping windows.

A word's input is its own embedding beside the pooled embeddings of its character n-grams, so that
an unseen spelling of a known word still counts. A text scores as its highest window. Labels say
nothing about where in a text the offence is, so training takes turns: find each text's highest
window, then learn from those, most of all from clean ones that score high, and from random clean
windows. A passage counts once however often it was copied; otherwise every rare word of a toxic
text with a few copies would pass for an offence.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm import gru
from marketlens.llm.arrays import (
    slice_by_weight,
    sliding_uint64_view,
    expand_ranges,
    flatten_bytes,
    counts_to_offsets,
    row_keys,
    sum_runs,
)
from marketlens.llm.learning import Adam, Weights, sigmoid
from marketlens.llm.words import WHITESPACE_BYTES, SPACE, split_words

_SEPARATORS = WHITESPACE_BYTES + string.punctuation.encode()
_NGRAM_SIZES = (4, 6, 8)
_WINDOWS_PER_BATCH = 256
_NGRAMS_PER_BATCH = 1 << 19
_COPIED_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VOTES_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicityConfig:
    """The shape of the network and of its training."""

    window: int = 128
    overlap: int = 32
    embedding: int = 8
    hidden: int = 8
    # Embeddings go to the most frequent words and n-grams, and to those that tell labels apart.
    frequent_features: int = 200
    telling_features: int = 20_000
    rounds: int = 3
    steps_per_round: int = 70
    batch: int = 48
    learning_rate: float = 0.02
    dropout: float = 0.15
    splicing: float = 0.9
    seed: int = 0


class _TokenizedBatch:
    """A batch of texts as indices into its distinct words, and the n-grams of those."""

    def __init__(self, texts: pa.Array, settings: ToxicityConfig):
        words, self.counts = split_words(pc.utf8_lower(texts), _SEPARATORS)
        self.words, self.tokens = words.distinct()
        stride = settings.window - settings.overlap
        self.n_windows = np.maximum(-(-(self.counts - settings.overlap) // stride), 1)
        self.text_of, place = expand_ranges(np.zeros_like(self.counts), self.n_windows)
        # The last window of a text ends with the text.
        self.lengths = np.minimum(self.counts, settings.window)[self.text_of]
        self.positions = np.minimum(
            place * stride, self.counts[self.text_of] - self.lengths
        )
        self._starts = counts_to_offsets(self.counts)[self.text_of] + self.positions

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of each distinct word with a space on both sides, and how many each has."""
        data, offsets = flatten_bytes(self.words)
        at_byte = sliding_uint64_view(np.pad(data, (1, 8), constant_values=SPACE))
        counts = (np.diff(offsets)[:, None] + 2 - _NGRAM_SIZES).clip(min=0)
        kind, at = expand_ranges(
            np.repeat(offsets[:-1], len(_NGRAM_SIZES)), counts.ravel()
        )
        masks = np.array([256**size - 1 for size in _NGRAM_SIZES], np.uint64)
        return at_byte[at] & np.tile(masks, len(counts))[kind], counts.sum(axis=1)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(time, window) matrices: the words, padded with one past the last, and a mask."""
        steps = np.arange(max(self.lengths[chosen].max(), 1))[:, None]
        is_word = steps < self.lengths[chosen]
        words = np.full(is_word.shape, len(self.words))
        words[is_word] = self.tokens[(self._starts[chosen] + steps)[is_word]]
        return words, is_word

    def original_tokens(self, labels: np.ndarray) -> np.ndarray:
        """Whether each token lies outside all passages of earlier texts with the same label."""
        n_passages = (self.counts - _COPIED_WORDS + 1).clip(min=0)
        text, starts = expand_ranges(counts_to_offsets(self.counts)[:-1], n_passages)
        passages = labels[text].astype(np.uint64)
        for step in range(_COPIED_WORDS):
            passages *= _HASH_MULTIPLIER
            passages += self.tokens[starts + step].astype(np.uint64)
        _, first, kind = np.unique(passages, return_index=True, return_inverse=True)
        copies = starts[text[first][kind] != text]
        is_original = np.ones(len(self.tokens), bool)
        for step in range(_COPIED_WORDS):
            is_original[copies + step] = False
        return is_original

    def highest_windows(self, logits: np.ndarray) -> np.ndarray:
        """The index of each text's highest window, the first of equals."""
        return np.lexsort((-logits, self.text_of))[
            counts_to_offsets(self.n_windows)[:-1]
        ]


class _EmbeddingInputs:
    """The embedding rows of a batch's distinct words and padding. Row 0 is the unknown word."""

    def __init__(
        self, texts: _TokenizedBatch, known_words: pa.Array, known_grams: pa.Array
    ):
        words = pc.index_in(texts.words, known_words).fill_null(-1).to_numpy() + 1
        self.word_rows = np.append(words, 0)
        grams, counts = texts.grams()
        rows = pc.index_in(grams, known_grams).fill_null(-1).to_numpy()
        self._gram_rows = rows[rows >= 0]
        self._n_grams = np.append(sum_runs((rows >= 0).astype(np.int64), counts), 0)
        self._first_gram = counts_to_offsets(self._n_grams)

    def gram_rows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each known n-gram of the listed words: the place in the list, its row and share."""
        counts = self._n_grams[words]
        place, index = expand_ranges(self._first_gram[words], counts)
        return (
            place,
            self._gram_rows[index],
            (counts[place, None] ** -0.5).astype(np.float32),
        )

    def vectors(self, weights: Weights, words: np.ndarray) -> np.ndarray:
        """The network's input for each listed word."""
        _, rows, shares = self.gram_rows(words)
        characters = sum_runs(weights["grams"][rows] * shares, self._n_grams[words])
        return np.hstack([weights["words"][self.word_rows[words]], characters])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size is bounded by its settings: about 2 MB by default."""

    settings: ToxicityConfig
    known_words: pa.Array
    known_grams: pa.Array
    weights: Weights

    @classmethod
    def fit(
        cls,
        examples: pa.Array,
        labels: np.ndarray,
        toxic_share: float,
        settings: ToxicityConfig,
    ) -> "ToxicityModel":
        """Learn from texts and boolean labels. Given one class or none, it always answers alike.

        Scores are calibrated for a corpus with ``toxic_share``, whatever the examples' share is.
        """
        random = np.random.default_rng(settings.seed)
        texts = _TokenizedBatch(examples, settings)
        weights = gru.init_weights(random, 2 * settings.embedding, settings.hidden)
        known = {}
        is_original = texts.original_tokens(labels)
        for name, (features, in_toxic, in_clean) in _count_feature_votes(
            texts, labels, is_original
        ).items():
            chosen, evidence = _select_features(in_toxic, in_clean, settings)
            known[name] = features.take(chosen)
            weights[name] = random.normal(
                0, 0.02, (len(chosen), settings.embedding)
            ).astype("f4")
            weights[name][:, 0] = evidence
        weights["words"] = np.pad(weights["words"], ((1, 0), (0, 0)))
        model = cls(settings, known["words"], known["grams"], weights)
        if labels.any() and not labels.all():
            weights["output_bias"] -= 2
            inputs = _EmbeddingInputs(texts, model.known_words, model.known_grams)
            model._train(texts, inputs, labels, random)
            logits = model._window_logits(texts, inputs)
            highest = logits[texts.highest_windows(logits)]
            weights["output_bias"] += _fit_logit_offset(highest, labels, toxic_share)
        else:
            weights["output_bias"] += 8 if labels.any() else -8
        return model

    def score(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: its probability, its number of windows, and the first word of the highest."""
        texts = _TokenizedBatch(batch, self.settings)
        logits = self._window_logits(
            texts, _EmbeddingInputs(texts, self.known_words, self.known_grams)
        )
        highest = texts.highest_windows(logits)
        probability = sigmoid(logits[highest].astype(np.float64))
        return probability, texts.n_windows, texts.positions[highest]

    def _window_logits(
        self, texts: _TokenizedBatch, inputs: _EmbeddingInputs
    ) -> np.ndarray:
        vectors = inputs.vectors(self.weights, np.arange(len(texts.words) + 1))
        logits = np.empty(len(texts.lengths), np.float32)
        by_length = np.argsort(texts.lengths, kind="stable")
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            chosen = by_length[start : start + _WINDOWS_PER_BATCH]
            words, is_word = texts.windows(chosen)
            logits[chosen] = gru.ForwardPass(
                self.weights, vectors.take(words, axis=0).mT, is_word
            ).logits
        return logits

    def _train(
        self,
        texts: _TokenizedBatch,
        inputs: _EmbeddingInputs,
        labels: np.ndarray,
        random: np.random.Generator,
    ) -> None:
        settings = self.settings
        optimiser = Adam(self.weights)
        clean_windows = np.flatnonzero(~labels[texts.text_of])
        vectors = inputs.vectors(self.weights, np.arange(len(texts.words) + 1))
        evidence = vectors[:, 0] + vectors[:, settings.embedding]
        logits = evidence[texts.windows(np.arange(len(texts.lengths)))[0]].sum(axis=0)
        for turn in range(settings.rounds):
            if turn:
                logits = self._window_logits(texts, inputs)
            highest = texts.highest_windows(logits)
            hardest = highest[~labels][
                np.argsort(-logits[highest[~labels]], kind="stable")
            ]
            pools = (
                highest[labels],
                hardest[: len(hardest) // 16 + 1],
                hardest,
                clean_windows,
            )
            rate = settings.learning_rate * (1 - turn / settings.rounds)
            for _ in range(settings.steps_per_round):
                chosen = np.hstack(
                    [random.choice(pool, settings.batch // 4) for pool in pools]
                )
                words, is_word = texts.windows(chosen)
                # Shortened clean windows teach that brevity, or no text at all, is no offence.
                for window, length in ((-1, 0), (-2, 4), (-3, 32)):
                    is_word[random.integers(length + 1) :, window] = False
                # Neutral words are swapped for those of other texts, so none is learned by heart.
                others = texts.tokens[
                    random.integers(len(texts.tokens), size=words.shape)
                ]
                is_neutral = (evidence[words] == 0) & (evidence[others] == 0)
                is_spliced = random.random(len(chosen)) < settings.splicing
                words = np.where(is_neutral & is_spliced, others, words)
                targets = labels[texts.text_of[chosen]]
                optimiser.step(
                    self._gradients(inputs, words, is_word, targets, random), rate
                )

    def _gradients(
        self,
        inputs: _EmbeddingInputs,
        words: np.ndarray,
        is_word: np.ndarray,
        targets: np.ndarray,
        random: np.random.Generator,
    ) -> Weights:
        """Of the mean cross-entropy, with some words' own or character inputs left out."""
        size = self.settings.embedding
        used, place = np.unique(words, return_inverse=True)
        kept = np.repeat(
            random.random((len(used), 2)) >= self.settings.dropout, size, axis=1
        )
        vectors = inputs.vectors(self.weights, used) * kept
        run = gru.ForwardPass(self.weights, vectors[place].mT, is_word, training=True)
        gradients, d_inputs = run.backward(
            (sigmoid(run.logits) - targets) / len(targets)
        )

        d_vectors = (
            _scatter(d_inputs.mT.reshape(-1, 2 * size), place.ravel(), len(used)) * kept
        )
        word, rows, shares = inputs.gram_rows(used)
        n_words = len(self.weights["words"])
        n_grams = len(self.weights["grams"])
        gradients["words"] = _scatter(
            d_vectors[:, :size], inputs.word_rows[used], n_words
        )
        gradients["grams"] = _scatter(d_vectors[word, size:] * shares, rows, n_grams)
        return gradients


def _fit_logit_offset(
    logits: np.ndarray, labels: np.ndarray, toxic_share: float
) -> float:
    """What to add to the logits for the least squared error, which wrong labels barely move."""
    shifts = np.linspace(-12, 12, 241)[:, None]
    missed = (sigmoid(-logits[labels] - shifts) ** 2).mean(axis=1)
    accused = (sigmoid(logits[~labels] + shifts) ** 2).mean(axis=1)
    return shifts[np.argmin(toxic_share * missed + (1 - toxic_share) * accused)].item()


def _scatter(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(rows, column, n_rows) for column in values.T]
    ).astype("f4")


def _count_feature_votes(
    texts: _TokenizedBatch, labels: np.ndarray, is_original: np.ndarray
) -> dict[str, tuple]:
    """For words and for n-grams: the features, and their votes from toxic and from clean texts.

    A text votes once for each word that it did not copy. It votes for an n-gram once per such word
    that holds it, up to a limit, so a stem with many endings stands out in few texts.
    """
    grams, n_grams = texts.grams()
    encoded = pa.array(grams).dictionary_encode()
    first_gram = counts_to_offsets(n_grams)
    features = {"words": texts.words, "grams": encoded.dictionary}
    counts = {
        name: np.zeros((2, len(values)), np.int64) for name, values in features.items()
    }

    def vote(
        name: str, text: np.ndarray, feature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, once, times = np.unique(
            row_keys(text, feature), return_index=True, return_counts=True
        )
        votes = times.clip(max=_VOTES_PER_TEXT if name == "grams" else 1)
        np.add.at(counts[name], (labels[text[once]].astype(int), feature[once]), votes)
        return text[once], feature[once]

    first_token = counts_to_offsets(texts.counts)
    for piece in slice_by_weight(
        sum_runs(n_grams[texts.tokens], texts.counts), _NGRAMS_PER_BATCH
    ):
        text, token = expand_ranges(first_token[piece], texts.counts[piece])
        text, token = text[is_original[token]], token[is_original[token]]
        text, word = vote("words", text + piece.start, texts.tokens[token])
        place, index = expand_ranges(first_gram[word], n_grams[word])
        vote("grams", text[place], encoded.indices.to_numpy()[index])
    return {
        name: (features[name], counts[name][1], counts[name][0]) for name in features
    }


def _select_features(
    in_toxic: np.ndarray, in_clean: np.ndarray, settings: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """The features worth an embedding, and log odds from which its first coordinate starts.

    A feature tells labels apart if its likelihood ratio beats what chance gives the best of all
    features as frequent. Leaving out the rest keeps the network from learning texts by heart.
    """
    total = in_toxic + in_clean
    prior = (in_toxic.sum() + 1) / (total.sum() + 2)
    share = (in_toxic / total).clip(1e-9, 1 - 1e-9)
    surprise = in_toxic * np.log(share / prior) + in_clean * np.log(
        (1 - share) / (1 - prior)
    )
    as_frequent = len(total) - np.searchsorted(np.sort(total), total)
    margin = np.where(share > prior, surprise - np.log(as_frequent), 0.0)
    telling = np.argsort(-margin, kind="stable")[: settings.telling_features]
    frequent = np.argsort(-total, kind="stable")[: settings.frequent_features]
    chosen = np.union1d(telling[margin[telling] > 0], frequent)
    log_odds = np.log((in_toxic + prior) / (in_clean + 1 - prior) * (1 - prior) / prior)
    return chosen, np.where(margin > 0, log_odds / 4, 0.0)[chosen]
