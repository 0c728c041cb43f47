import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import elias_fano, queries
from marketlens.llm.arrays import from_varints, to_varints
from marketlens.llm.language_model import LanguageModel, score, train
from marketlens.llm.ngram_trie import Trie, build_trie, discounts_from_counts, save_trie
from marketlens.llm.vocabulary import build_vocabulary, encode
from tests.llm.corpus import documents, sort_rows


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), b""]


def unigram_statistics(text, counts):
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    tokens = tokenize_text(text)
    log_prob = sum(math.log10((counts[token] + 0.5) / denominator) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(log_prob),
    )


def interpolated_probability(counts, context, word, lower_order_prob):
    """Compute the interpolated Kneser-Ney probability from a dictionary of n-gram counts."""
    discounts = discounts_from_counts(np.array(list(counts.values())))
    word_counts = {ngram[-1]: n for ngram, n in counts.items() if ngram[:-1] == context}
    if not word_counts:
        return lower_order_prob
    word_discounts = {
        token: discounts[min(n, 3) - 1] for token, n in word_counts.items()
    }
    discounted = word_counts.get(word, 0) - word_discounts.get(word, 0)
    return (discounted + sum(word_discounts.values()) * lower_order_prob) / sum(
        word_counts.values()
    )


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varints_round_trip(values):
    assert from_varints(to_varints(np.array(values, np.int64))[0]).tolist() == values


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**61)),
    st.lists(st.integers(0, 2**62)),
)
def test_elias_fano_returns_values_and_successors(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    index, is_equal = sequence.successor(targets)
    assert index.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_close_to_its_size_bound():
    values = np.sort(np.random.default_rng(0).integers(1 << 20, size=1 << 14))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 6 + 2.1


def test_memory_mapped_trie_returns_normalized_kneser_ney_probabilities(tmp_path):
    rng = random.Random(0)
    trigrams = Counter(
        tuple(int(rng.triangular(0, 7, 0)) for _ in range(3)) for _ in range(150)
    )
    bigrams = Counter((prev1, word) for prev1, _, word in trigrams)
    unigram = np.arange(1, 10) / 45
    columns = np.array([(*ngram, n) for ngram, n in trigrams.items()]).T
    save_trie(build_trie(*columns, 9, unigram.take), (tmp_path / "trie").as_uri())

    prev1, prev2, word = np.indices((9, 9, 9)).reshape(3, -1)
    trie = Trie.open((tmp_path / "trie").as_uri())
    actual = 10 ** trie.log10_probability(prev1, prev2, word, np.log10(unigram[word]))
    expected = [
        interpolated_probability(
            trigrams,
            (p1, p2),
            w,
            interpolated_probability(bigrams, (p1,), w, unigram[w]),
        )
        for p1, p2, w in zip(prev1, prev2, word)
    ]
    assert actual == pytest.approx(expected, rel=0.02)
    assert actual.reshape(-1, 9).sum(axis=1) == pytest.approx(1, abs=0.015)


def test_sharded_model_learns_word_order_and_scores_edge_cases(spark, tmp_path):
    rng = random.Random(0)

    def generate_sentences(n):
        # "the" makes up a third of all words, and predicting the next word needs trigram context.
        return " ".join(f"verb{i} the noun{i}" for i in rng.choices(range(30), k=n))

    train_rows = [(i, generate_sentences(10)) for i in range(100)] + [(100, None)]
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    vocabulary = build_vocabulary(documents(spark, train_rows), block_bytes=4000)
    vocab_rows = sorted(vocabulary.words.select("id", "word", "count").collect())
    assert [row.id for row in vocab_rows] == list(range(len(counts)))
    assert [row["count"] for row in vocab_rows] == sorted(counts.values(), reverse=True)
    assert {bytes(row.word).strip(): row["count"] for row in vocab_rows} == counts
    train(
        encode(documents(spark, train_rows), vocabulary),
        vocabulary,
        f"{tmp_path}/lm",
        500,
    )

    texts = {
        0: "Verb1 THE\tnoun1",
        1: "verb1 the noun2",
        2: "noun1 the verb1",
        3: None,
        4: " ",
    }
    texts |= {
        5: "ünseen 😀 the",
        6: generate_sentences(20_000),
        None: "verb1 the noun1",
    }
    model = LanguageModel.load(spark, f"{tmp_path}/lm")
    docs = documents(spark, [*texts.items(), (1, texts[1])])
    rows = score(encode(docs, model.vocabulary, block_bytes=100_000), model).collect()
    assert len(rows) == len(set(rows)) + 1 == len(texts) + 1
    for row in rows:
        assert row[1:4] == unigram_statistics(texts[row.doc_id], counts)
    scores = {row.doc_id: row.score for row in rows}
    assert 0 > scores[None] == scores[0] > scores[1] + 0.5 > scores[2] + 1
    assert scores[3] == scores[4]
    assert scores[6] / 20_000 == pytest.approx(-math.log10(30), abs=0.5)


@pytest.mark.parametrize("shard_tokens", [100, 2000, 1 << 19])
def test_scores_match_unsharded_model_at_any_shard_size(spark, shard_tokens):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]

    def extract_trigrams(text):
        tokens = [b"", b"", *tokenize_text(text)]
        return list(zip(tokens[1:], tokens, tokens[2:]))

    train_texts = [" ".join(rng.choices(words, weights, k=9)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, weights, k=3)) for _ in range(60)]
    texts += [*train_texts[:10], "unseen w0 w1", "w1 w0 unseen", ""]
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    trigrams = Counter(
        ngram for text in train_texts for ngram in extract_trigrams(text)
    )
    bigrams = Counter((prev1, word) for prev1, _, word in trigrams)

    def log10_probability(prev1, prev2, word):
        unigram = (counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        bigram = interpolated_probability(bigrams, (prev1,), word, unigram)
        return math.log10(
            interpolated_probability(trigrams, (prev1, prev2), word, bigram)
        )

    docs = documents(spark, list(enumerate(train_texts)))
    vocabulary = build_vocabulary(docs)
    model = train(encode(docs, vocabulary), vocabulary, shard_tokens=shard_tokens)
    rows = score(
        encode(documents(spark, list(enumerate(texts))), vocabulary), model
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    expected = [
        sum(log10_probability(*ngram) for ngram in extract_trigrams(text))
        for text in texts
    ]
    # Allow one 8-bit quantization step; the log10 values span a range of less than 5 here.
    assert (
        max(abs(row.score - expected[row.doc_id]) / row.n_tokens for row in rows)
        < 5 / 255
    )


def test_empty_corpus_yields_model_with_no_known_tokens(spark):
    vocabulary = build_vocabulary(documents(spark, []))
    empty_corpus = encode(documents(spark, []), vocabulary)
    model = train(empty_corpus, vocabulary)
    assert score(empty_corpus, model).collect() == []
    scored = score(encode(documents(spark, [(1, "a b")]), vocabulary), model)
    assert sort_rows(scored.collect()) == [(1, 3, 0, 0.0, 0.0)]


def test_report_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for i in texts.keys() - held_out for token in tokenize_text(texts[i])
    )
    report = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    assert {row.doc_id for row in report if row.held_out} == held_out
    assert {row.train_tokens for row in report} == {counts.total()}
    for row in report:
        expected = unigram_statistics(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == expected
    assert np.mean([row.score > row.base_score for row in report if row.held_out]) > 0.9
