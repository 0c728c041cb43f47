"""Build a vocabulary of every word in a corpus and encode the corpus as word ids.

Ids are assigned by descending count, so most tokens have small ids and a word's count can be looked
up by id in a table with one row per distinct count. That table has at most sqrt(2N) rows for N
tokens and is the only data collected to the driver. The words stay in a sharded table, which each
block of documents queries once per distinct word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from marketlens.llm import parcels
from marketlens.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    expand_ranges,
    flatten_bytes,
    counts_to_offsets,
    hash_uint64,
    sum_runs,
    to_varints,
)
from marketlens.llm.prefix_sums import with_prefix_sum
from marketlens.llm.staging import stored
from marketlens.llm.words import Words, split_words
from marketlens.sources.workspace import materialize

# End-of-text token: the empty word, which cannot occur in any text.
END = b" "
ROW_BITS = 32

_ENCODED_SCHEMA = "doc_id long, row long, n_tokens long, n_known long, unigram_score double, ids binary"


class Unigrams(NamedTuple):
    """Word counts by id: ``counts[i]`` applies from ``first_ids[i]``. The last id means unknown."""

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def n_words(self) -> int:
        """The vocabulary size, which is also the id of out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        """The total token count."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def steps(self, ids: np.ndarray) -> np.ndarray:
        """Return the index into ``counts`` for each id."""
        # Most tokens have small ids, so precompute those to avoid repeated binary searches.
        n_small = len(ids) // 8 + 1
        positions = np.searchsorted(self.first_ids, np.arange(n_small), "right").take(
            ids, mode="clip"
        )
        large_indices = np.flatnonzero(ids >= n_small)
        positions[large_indices] = np.searchsorted(
            self.first_ids, ids[large_indices], "right"
        )
        return positions - 1

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-0.5 smoothing, including the unknown word."""
        return ((self.counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))[
            self.steps(ids)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """Sharded vocabulary. ``words`` has ``word``, ``count``, ``id`` and ``receiver`` (shard id)."""

    words: DataFrame
    unigrams: Unigrams
    n_shards: int


def build_vocabulary(
    docs: DataFrame, block_bytes: int = parcels.BLOCK_BYTES
) -> Vocabulary:
    """Count words and end-of-text tokens, splitting on ASCII whitespace and lowercasing A-Z."""
    n_shards = parcels.count_blocks(docs, block_bytes)
    partial_counts = parcels.map_blocks_locally(
        docs, block_bytes, lambda texts: _send_counts(texts, n_shards)
    )
    word_counts = stored(
        parcels.by_receiver(partial_counts, n_shards).applyInArrow(
            _sum_word_counts, "receiver int, word binary, count long"
        )
    ).withColumn("one", lit(1))
    totals = materialize(
        word_counts.groupBy("count", "receiver").agg(F.sum("one").alias("one"))
    )
    histogram = totals.groupBy("count").agg(F.sum("one").alias("size")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    first_ids = counts_to_offsets(histogram["size"].to_numpy())
    id_offsets = docs.sparkSession.createDataFrame(
        list(zip(histogram["count"].to_pylist(), first_ids.tolist())),
        "count long, first_id long",
    )
    words = (
        with_prefix_sum(word_counts, totals, "count", "receiver", ["word"], "one")
        .join(broadcast(id_offsets), "count")
        .select(
            "receiver", "word", "count", (col("first_id") + col("before")).alias("id")
        )
    )
    unigrams = Unigrams(first_ids, np.append(histogram["count"].to_numpy(), 0))
    return Vocabulary(stored(words), unigrams, n_shards)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = parcels.BLOCK_BYTES
) -> DataFrame:
    """Encode each document's tokens as varint ``ids`` and store the result.

    The output also has ``doc_id``, a unique ``row`` number, ``n_tokens`` (including the end-of-text
    token), ``n_known`` and ``unigram_score``, the log10 unigram probability.
    """
    n_blocks = parcels.count_blocks(docs, block_bytes)
    n_shards = vocabulary.n_shards
    unigrams = vocabulary.unigrams
    requests = parcels.group_into_blocks(docs, n_blocks).applyInArrow(
        lambda block: _request_word_ids(block, n_shards), parcels.MESSAGE_SCHEMA
    )
    shards = parcels.by_receiver(vocabulary.words.drop("count"), n_shards)
    responses = (
        parcels.by_receiver(requests, n_shards)
        .cogroup(shards)
        .applyInArrow(
            lambda messages, words: _look_up_word_ids(
                messages, words, unigrams.n_words
            ),
            parcels.MESSAGE_SCHEMA,
        )
    )
    return stored(
        parcels.group_into_blocks(docs, n_blocks)
        .cogroup(parcels.by_receiver(responses, n_blocks))
        .applyInArrow(
            lambda block, messages: _encode_block(block, messages, n_shards, unigrams),
            _ENCODED_SCHEMA,
        )
    )


class _TokenizedTexts:
    """Dictionary-encoded texts, with an ordering of their distinct words by shard."""

    def __init__(self, texts: pa.Array, n_shards: int):
        words, counts = split_words(texts)
        distinct, indices = words.distinct()
        self.indices = np.insert(indices, np.cumsum(counts), len(distinct))
        self.counts = counts + 1
        self._distinct = pa.concat_arrays([distinct, pa.array([END])])
        shards = _hash_words(self._distinct) % n_shards
        self.order = parcels.argsort_by_receiver(shards)
        self.shards = shards[self.order]

    def words_by_shard(self) -> pa.Array:
        return self._distinct.take(self.order)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    n_chunks = -(-np.diff(offsets) // 8)
    word_index, chunk_index = expand_ranges(np.zeros_like(n_chunks), n_chunks)
    starts = offsets[word_index] + 8 * chunk_index
    excess_bits = (8 * (starts + 8 - offsets[word_index + 1]).clip(min=0)).astype(
        np.uint64
    )
    hashes = hash_uint64(
        sliding_uint64_view(np.pad(data, (0, 8)))[starts] << excess_bits >> excess_bits
    )
    return (hash_uint64(sum_runs(hashes, n_chunks)) >> np.uint64(32)).astype(np.int64)


def _send_counts(texts: pa.Array, n_shards: int) -> pa.Table:
    """Pack each distinct word and its count into per-shard messages, as space-delimited text."""
    tokens = _TokenizedTexts(texts, n_shards)
    counts = (
        pa.array(np.bincount(tokens.indices)[tokens.order])
        .cast(pa.string())
        .cast(pa.binary())
    )
    entries = pc.binary_join_element_wise(tokens.words_by_shard(), counts, END, b"")
    return parcels.pack(tokens.shards, *flatten_bytes(entries), sender=0)


def _sum_word_counts(received: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = pa.table(
        {"word": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in received:
        entries = Words.of(parcels.unpack(batch)[0]).array()
        counts = pc.ascii_rtrim_whitespace(entries[1::2].cast(pa.string())).cast(
            pa.int64()
        )
        totals = pa.concat_tables(
            [totals, pa.table({"word": entries[::2], "count": counts})]
        )
        totals = totals.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = totals.rename_columns({"count_sum": "count"})
        shard = parcels.get_receiver_id(batch)
    shards = np.full(len(totals), shard, np.int32)
    yield from totals.add_column(0, "receiver", [shards]).to_batches()


def _request_word_ids(block: pa.Table, n_shards: int) -> pa.Table:
    tokens = _TokenizedTexts(parcels.sort_block(block)["text"], n_shards)
    words = flatten_bytes(tokens.words_by_shard())
    return parcels.pack(tokens.shards, *words, sender=parcels.get_receiver_id(block))


def _look_up_word_ids(
    requests: pa.Table, vocab_shard: pa.Table, unknown_id: int
) -> pa.Table:
    if not len(requests):
        return requests
    data, offsets = parcels.unpack(requests)
    words = Words.of(data)
    ids = (
        vocab_shard["id"]
        .take(pc.index_in(words.array(), vocab_shard["word"]))
        .fill_null(unknown_id)
    )
    block_ids = np.repeat(
        requests["sender"].to_numpy(), np.diff(np.searchsorted(words.offsets, offsets))
    )
    return parcels.pack_numbers(
        block_ids, [ids.to_numpy()], parcels.get_receiver_id(requests)
    )


def _encode_block(
    block: pa.Table, responses: pa.Table, n_shards: int, unigrams: Unigrams
) -> pa.Table:
    block = parcels.sort_block(block)
    tokens = _TokenizedTexts(block["text"], n_shards)
    ids = np.empty(len(tokens.order), np.int64)
    (ids[tokens.order],) = parcels.unpack_numbers(responses.sort_by("sender"), 1)
    log10_unigram = np.log10(unigrams.probability(ids))[tokens.indices]
    ids = ids[tokens.indices]
    data, offsets = to_varints(ids)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "row": (parcels.get_receiver_id(block) << ROW_BITS) + np.arange(len(block)),
            "n_tokens": tokens.counts,
            "n_known": sum_runs(
                (ids < unigrams.n_words).astype(np.int64), tokens.counts
            ),
            "unigram_score": sum_runs(log10_unigram, tokens.counts),
            "ids": to_binary_array(data, offsets[counts_to_offsets(tokens.counts)]),
        }
    )
