"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

A trigram is (older, head, word), where the head represents the middle word. The trie is rooted at
the head, so a trigram and all its back-off entries are in the same shard::

    head ── word                   bigram:  probability
      └──── older ── word          context: back-off weight; trigram: probability

Each level stores monotone pointers to its nodes' children. Child labels are offset by the last
label of the preceding sibling group, which makes them monotone too. A trigram's label is the word's
rank among the head's successors, which is much smaller than the word id.

Probabilities are interpolated with modified Kneser-Ney discounts and stored as 8-bit logarithms.
"""

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from marketlens.llm import elias_fano
from marketlens.llm.arrays import ValueGroups, counts_to_offsets, row_keys

# A tally holds the total count of a set of n-grams, followed by its counts of counts.
TALLY_COLUMNS = ("total", "n_1", "n_2", "n_3", "n_4", "n_more")

_MAX_QUANTISED_CODE = 255


class CorpusCounts(NamedTuple):
    """Corpus-wide statistics that a shard cannot derive from its own trigrams.

    ``bigrams`` holds the head, word and global count columns for the heads of split words.
    ``head_tallies`` has one row for each of those ``heads``, covering all bigrams of its word.
    """

    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    bigrams: np.ndarray = np.zeros((3, 0), np.int64)
    heads: np.ndarray = np.zeros(0, np.int64)
    head_tallies: np.ndarray = np.zeros((0, len(TALLY_COLUMNS)), np.int64)


def build_trie(
    head: np.ndarray,
    older: np.ndarray,
    word: np.ndarray,
    count: np.ndarray,
    n_heads: int,
    unigram_probability: Callable[[np.ndarray], np.ndarray],
    corpus_counts: CorpusCounts | None = None,
) -> dict[str, bytes]:
    """Build a shard's encoded sections from its distinct trigrams.

    ``unigram_probability`` maps word ids to unigram probabilities. If ``corpus_counts`` is omitted,
    these trigrams are treated as the entire model.
    """
    if corpus_counts is None:
        corpus_counts = CorpusCounts(
            discounts_from_counts(ValueGroups(row_keys(head, word)).sizes),
            discounts_from_counts(count),
        )
    pairs = np.hstack([[head, word], corpus_counts.bigrams[:2]])
    bigrams = ValueGroups(row_keys(*pairs))
    contexts = ValueGroups(row_keys(head, older))
    bigram_head, bigram_word = pairs.take(bigrams.examples(), axis=1)
    context_head = head[contexts.examples()]
    context_older = older[contexts.examples()]
    (bigram, merged_bigram), context = (
        np.split(bigrams.numbers(), [len(head)]),
        contexts.numbers(),
    )
    order = np.argsort(row_keys(context, bigram))
    bigram = bigram[order]
    context = context[order]
    count = count[order]
    bigram_offsets = counts_to_offsets(np.bincount(bigram_head, minlength=n_heads))
    rank = bigram - bigram_offsets[context_head[context]]

    # Bigrams use continuation counts: the number of distinct preceding words.
    bigram_count = bigrams.sizes.copy()
    bigram_count[merged_bigram] = corpus_counts.bigrams[2]
    head_tallies = tally_counts(bigram_count, bigram_head, n_heads)
    head_tallies[corpus_counts.heads] = corpus_counts.head_tallies
    bigram_p, head_weight = _interpolate(
        bigram_head,
        bigram_count,
        head_tallies,
        corpus_counts.bigram_discounts,
        unigram_probability(bigram_word),
    )
    context_tallies = tally_counts(count, context, len(contexts))
    trigram_p, context_weight = _interpolate(
        context,
        count,
        context_tallies,
        corpus_counts.trigram_discounts,
        bigram_p[bigram],
    )
    return {
        "head.values": _quantise(head_weight),
        **_encode_level("bigram", bigram_head, bigram_word, n_heads, bigram_p),
        **_encode_level(
            "context", context_head, context_older, n_heads, context_weight
        ),
        **_encode_level("trigram", context, rank, len(contexts), trigram_p),
    }


def save_trie(sections: Mapping[str, bytes], uri: str) -> None:
    """Write an uncompressed Arrow file atomically, so task retries are safe."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    table = pa.table(
        {name: pa.array([data], pa.large_binary()) for name, data in sections.items()}
    )
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


class Trie:
    """A model shard that serves lookups directly from its encoded sections."""

    def __init__(self, sections: Mapping[str, bytes]):
        self._head_weights = _QuantisedArray(sections["head.values"])
        self._bigrams, self._contexts, self._trigrams = (
            _TrieLevel(sections, name) for name in ("bigram", "context", "trigram")
        )

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a saved shard if it is local; otherwise read it into memory."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            table = pa.ipc.open_file(source).read_all()
        return cls({name: table[name][0].as_buffer() for name in table.column_names})

    def log10_probability(
        self,
        head: np.ndarray,
        older: np.ndarray,
        word: np.ndarray,
        log10_unigram: np.ndarray,
    ) -> np.ndarray:
        """Return each word's log10 probability given its context, backing off as needed."""
        return self.log10_by_order(head, older, word, log10_unigram)[1]

    def log10_by_order(
        self,
        head: np.ndarray,
        older: np.ndarray,
        word: np.ndarray,
        log10_unigram: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram and trigram log10 probabilities of each word."""
        score = self._head_weights[head] + log10_unigram
        # Most lookups hit a few heads, so deduplicate them to decode their pointers only once.
        is_requested = np.bincount(head) > 0
        unique_heads = np.flatnonzero(is_requested)
        head_indices = np.cumsum(is_requested)[head] - 1
        has_bigram, bigram, rank = self._bigrams.child(unique_heads, word, head_indices)
        score[has_bigram] = self._bigrams.values[bigram[has_bigram]]
        log10_bigram = score.copy()
        has_context, context, _ = self._contexts.child(
            unique_heads, older, head_indices
        )
        score[has_context] += self._contexts.values[context[has_context]]
        candidates = np.flatnonzero(has_bigram & has_context)
        has_trigram, trigram, _ = self._trigrams.child(
            context[candidates], rank[candidates]
        )
        score[candidates[has_trigram]] = self._trigrams.values[trigram[has_trigram]]
        return log10_bigram, score


class _QuantisedArray:
    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        self._step = data[:8].view("<f8")[0]
        self._codes = data[8:]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._codes[indices] * self._step


class _TrieLevel:
    def __init__(self, sections: Mapping[str, bytes], name: str):
        self._pointers = elias_fano.EliasFano(sections[f"{name}.pointers"])
        self._labels = elias_fano.EliasFano(sections[f"{name}.labels"])
        self.values = _QuantisedArray(sections[f"{name}.values"])

    def child(
        self,
        parent: np.ndarray,
        label: np.ndarray,
        parent_indices: np.ndarray | slice = slice(None),
    ) -> tuple[np.ndarray, ...]:
        """Look up children by label, returning a match mask, indices and ranks among siblings.

        When labels share parents, ``parent_indices`` maps each label to its entry in ``parent``.
        """
        start = self._pointers[parent]
        end = self._pointers[parent + 1]
        # Labels have a leading 0, so entry ``start`` is the preceding sibling group's last label.
        entry, is_equal = self._labels.successor(
            self._labels[start][parent_indices] + label + 1
        )
        start = start[parent_indices]
        end = end[parent_indices]
        return is_equal & (entry <= end), entry - 1, entry - 1 - start


def _encode_level(
    name: str, parent: np.ndarray, label: np.ndarray, n_parents: int, values: np.ndarray
) -> dict[str, bytes]:
    child_counts = np.bincount(parent, minlength=n_parents)
    pointers = counts_to_offsets(child_counts)
    widths = np.zeros(n_parents, np.int64)
    widths[child_counts > 0] = label[pointers[1:][child_counts > 0] - 1] + 1
    labels = np.concatenate([[0], counts_to_offsets(widths)[parent] + label + 1])
    return {
        f"{name}.pointers": elias_fano.encode(pointers),
        f"{name}.labels": elias_fano.encode(labels),
        f"{name}.values": _quantise(values),
    }


def _quantise(probabilities: np.ndarray) -> bytes:
    log_probs = np.log10(probabilities)
    step = log_probs.min(initial=-1.0) / _MAX_QUANTISED_CODE
    return (
        np.array(step, "<f8").tobytes()
        + np.rint(log_probs / step).astype(np.uint8).tobytes()
    )


def _interpolate(
    context: np.ndarray,
    count: np.ndarray,
    tallies: np.ndarray,
    discounts: np.ndarray,
    lower_order_p: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolated n-gram probabilities and each context's back-off weight."""
    discount = discounts[np.minimum(count, 3) - 1]
    total, n_1, n_2, *n_3_plus = tallies.T
    discounted_mass = (
        discounts[0] * n_1 + discounts[1] * n_2 + discounts[2] * sum(n_3_plus)
    )
    weight = np.divide(discounted_mass, total, out=np.ones(len(total)), where=total > 0)
    return (count - discount) / total[context] + weight[context] * lower_order_p, weight


def tally_counts(
    count: np.ndarray, group: np.ndarray | None = None, n_groups: int = 1
) -> np.ndarray:
    """Return one ``TALLY_COLUMNS`` row per group. Tallies of disjoint n-gram sets are additive."""
    group = np.zeros_like(count) if group is None else group
    n_columns = len(TALLY_COLUMNS)
    flat_indices = group * n_columns + np.minimum(count, n_columns - 1)
    tallies = np.bincount(flat_indices, minlength=n_groups * n_columns).reshape(
        n_groups, n_columns
    )
    tallies[:, 0] = np.bincount(group, count, n_groups)
    return tallies


def discounts_from_counts(count: np.ndarray) -> np.ndarray:
    """Estimate the discounts for one n-gram order from its counts."""
    return discounts_from_tally(tally_counts(count)[0])


def discounts_from_tally(tally: np.ndarray) -> np.ndarray:
    """Estimate Chen and Goodman's discounts for counts of 1, 2 and 3+, clipped for small samples."""
    n = tally[1:5] + 1.0
    k = np.arange(1, 4)
    estimate = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return estimate.clip(0.5, k - 0.01)
