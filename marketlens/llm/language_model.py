"""Train a trigram language model on a full corpus and score texts with it.

The model is unpruned, so it grows with the corpus and is never held on a single machine. It is
stored as a folder of Elias-Fano tries. Trigrams are shuffled to the shard of their middle word for
counting and scoring.

To handle skew, a middle word that is too frequent for one shard is split into several heads (trie
roots): its contexts are partitioned by the preceding word, and its bigrams by the following word.
Its bigram counts and back-off weight are aggregated across all its heads, and the discounts across
all shards, so shard size affects only the quantisation of the stored logarithms.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm import parcels
from marketlens.llm.arrays import (
    ValueGroups,
    split_batches_by_bytes,
    flatten_bytes,
    from_varints,
    counts_to_offsets,
    row_keys,
    run_starts,
)
from marketlens.llm.ngram_trie import (
    TALLY_COLUMNS,
    CorpusCounts,
    Trie,
    build_trie,
    discounts_from_tally,
    save_trie,
    tally_counts,
)
from marketlens.llm.staging import stored
from marketlens.llm.vocabulary import ROW_BITS, Unigrams, Vocabulary
from marketlens.sources.filesystem import Folder
from marketlens.sources.workspace import new_scratch_path, scratch_scope

SHARD_TOKENS = 1 << 19

_BATCH_BYTES = 1 << 20
# Sum log probabilities as scaled integers so the result does not depend on summation order.
_LOG10_SCALE = 2000
_METADATA_FILE = "model.json"
_TRIGRAMS_PER_MESSAGE = 1 << 14
# Intermediate schema between training stages. `kind` marks a row as a packed message or a tally.
_COUNTS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "receiver": pa.int32(),
        "sender": pa.int32(),
        "payload": pa.binary(),
    }
    | dict.fromkeys(("head", "parts", *TALLY_COLUMNS), pa.int64())
)


class _ShardLayout:
    """Maps contexts and bigrams to a shard and a head within that shard.

    Head ids are global to the model and are assigned to shards round-robin.
    """

    def __init__(self, unigrams: Unigrams, shard_tokens: int):
        self.unigrams = unigrams
        self.n_shards = max(1, math.ceil(unigrams.n_tokens / shard_tokens))
        self._parts = np.maximum(-(-4 * unigrams.counts // shard_tokens), 1)
        n_words = np.diff(unigrams.first_ids, append=unigrams.n_words + 1)
        self._first_heads = counts_to_offsets(n_words * self._parts)
        self.heads_per_shard = int(self._first_heads[-1]) // self.n_shards + 1
        # Word ids are ordered by descending count, so the heads of split words come first.
        self.n_split_heads = int(self._first_heads[np.count_nonzero(self._parts > 1)])

    def trigrams(self, texts: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return (head, older, word) for each token, left-padding texts with two end tokens."""
        word = from_varints(flatten_bytes(texts["ids"])[0])
        previous = np.roll(word, 1)
        older = np.roll(previous, 1)
        older[counts_to_offsets(texts["n_tokens"].to_numpy())[:-1]] = word[-1]
        bucket = self.unigrams.steps(previous)
        n_parts = self._parts[bucket]
        head = (
            self._first_heads[bucket]
            + (previous - self.unigrams.first_ids[bucket]) * n_parts
        )
        return head + older % n_parts, older, word

    def locate(self, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and shard-local index of each head."""
        return np.divmod(head, self.n_shards)[::-1]

    def head_at(self, shard: int, local_head: np.ndarray) -> np.ndarray:
        """Convert shard-local indices to global head ids; the inverse of :meth:`locate`."""
        return local_head * self.n_shards + shard

    def parts(self, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first head id and the number of heads for each head's word."""
        bucket = np.searchsorted(self._first_heads, head, "right") - 1
        return (
            head - (head - self._first_heads[bucket]) % self._parts[bucket],
            self._parts[bucket],
        )

    def owners(self, head: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the head that owns each bigram, given any head of its first word."""
        owner = head.copy()
        split_indices = np.flatnonzero(head < self.n_split_heads)
        first_head, n_parts = self.parts(head[split_indices])
        owner[split_indices] = first_head + word[split_indices] % n_parts
        return owner


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Texts must be encoded with its vocabulary to be scored."""

    folder: str
    vocabulary: Vocabulary
    shard_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model saved by :func:`train`."""
        metadata = json.loads(Folder(spark, folder).read_text(_METADATA_FILE))
        unigrams = Unigrams(
            np.array(metadata["first_ids"]), np.array(metadata["counts"])
        )
        words = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            folder,
            Vocabulary(words, unigrams, metadata["word_shards"]),
            metadata["shard_tokens"],
        )


def train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train a model on all trigrams in the encoded texts.

    The model is saved to ``folder``, which must be new and accessible to executors through PyArrow.
    It defaults to a new shared scratch path. With an empty corpus, all tokens score as unknown.
    """
    spark = encoded.sparkSession
    model = LanguageModel(
        folder or new_scratch_path(spark, "language-model"), vocabulary, shard_tokens
    )
    vocabulary.words.write.parquet(f"{model.folder}/vocabulary", compression="zstd")
    layout = _ShardLayout(vocabulary.unigrams, shard_tokens)
    uri = Folder(spark, model.folder).uri

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
            head, older, word = layout.trigrams(texts)
            shard, *trigram_counts = _sum_by_key(
                *layout.locate(head), older, word, np.ones_like(word)
            )
            yield from parcels.pack_numbers(shard, trigram_counts).to_batches()

    def aggregate_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trigram_counts = np.zeros((4, 0), np.int64)
        for batch in split_batches_by_bytes(batches, "payload", 4 * _BATCH_BYTES):
            trigram_counts = _sum_by_key(
                *np.hstack([trigram_counts, parcels.unpack_numbers(batch, 4)])
            )
            shard = parcels.get_receiver_id(batch)
        yield from _count_shard_ngrams(trigram_counts, shard, layout).to_batches()

    # Send every shard an empty message so that shards with no trigrams are still written.
    messages = encoded.select("n_tokens", "ids").mapInArrow(
        emit_partial_counts, parcels.MESSAGE_SCHEMA
    )
    messages = messages.unionByName(parcels.empty_messages(spark, layout.n_shards))
    with scratch_scope():
        shards = parcels.by_receiver(messages, layout.n_shards)
        _write_tries(
            stored(
                shards.applyInArrow(
                    aggregate_shard_counts, from_arrow_schema(_COUNTS_SCHEMA)
                )
            ),
            layout,
            uri,
        )

    metadata = {
        name: values.tolist() for name, values in vocabulary.unigrams._asdict().items()
    }
    metadata |= {"word_shards": vocabulary.n_shards, "shard_tokens": shard_tokens}
    Folder(spark, model.folder).create_text(_METADATA_FILE, json.dumps(metadata))
    return model


def score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    The score is the log10 probability of the text including its end token, so a null or empty text
    scores as the end token alone. Out-of-vocabulary words map to a single unknown token. Rows are
    scored independently, regardless of their ids, and identical texts get identical scores.
    """
    layout = _ShardLayout(model.vocabulary.unigrams, model.shard_tokens)
    uri = Folder(encoded.sparkSession, model.folder).uri

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids", 2 * _BATCH_BYTES):
            for block, texts in _split_by_label(
                batch, batch["row"].to_numpy() >> ROW_BITS
            ):
                yield from _build_score_requests(texts, block, layout).to_batches()

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie_cache = {}
        for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES // 4):
            for shard, requests in _split_by_label(batch, batch["receiver"].to_numpy()):
                if shard not in trie_cache:
                    trie_cache = {shard: Trie.open(_shard_uri(uri, shard))}
                yield from _score_requests(
                    requests, trie_cache[shard], layout
                ).to_batches()

    # Any task can open any shard, so Spark may split a skewed shard's requests across tasks.
    responses = (
        encoded.select("row", "n_tokens", "ids")
        .mapInArrow(emit_requests, parcels.MESSAGE_SCHEMA)
        .hint("rebalance", "receiver")
        .sortWithinPartitions("receiver")
        .mapInArrow(process_requests, parcels.MESSAGE_SCHEMA)
    )
    gains = responses.groupBy("receiver").applyInArrow(
        _sum_gains, "row long, gain long"
    )
    total_score = col("unigram_score") + col("gain") / _LOG10_SCALE
    return encoded.join(gains, "row").select(
        "doc_id", "n_tokens", "n_known", "unigram_score", total_score.alias("score")
    )


def _shard_uri(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/trie-{shard:06}.arrow"


def _sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column grouped by the others, returning keys and sums in key order."""
    *keys, values = columns
    groups = ValueGroups(row_keys(*keys))
    unique_indices = groups.examples()
    return [*(key[unique_indices] for key in keys), groups.reduce(np.add, values)]


def _to_counts_table(kind: str, table: pa.Table) -> pa.Table:
    table = table.append_column("kind", pa.repeat(kind, len(table)))
    return pa.concat_tables(
        [_COUNTS_SCHEMA.empty_table(), table], promote_options="default"
    )


def _pack_count_messages(
    kind: str, shard: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    order = parcels.argsort_by_receiver(shard)
    return _to_counts_table(
        kind, parcels.pack_numbers(shard[order], [column[order] for column in columns])
    )


def _build_tally_table(kind: str, tallies: np.ndarray, **keys: np.ndarray) -> pa.Table:
    return _to_counts_table(kind, pa.table(dict(zip(TALLY_COLUMNS, tallies.T)) | keys))


def _count_shard_ngrams(
    trigrams: list[np.ndarray], shard: int, layout: _ShardLayout
) -> pa.Table:
    """Return a shard's trigrams and tallies, plus partial bigram counts for split words.

    Each partial count is addressed to the shard that owns the bigram.
    """
    local_head, _, word, count = trigrams
    local_head, word, bigram_count = _sum_by_key(local_head, word, np.ones_like(word))
    head = layout.head_at(shard, local_head)
    is_split = head < layout.n_split_heads
    head, word = head[is_split], word[is_split]
    owner_shard, _ = layout.locate(layout.owners(head, word))
    tables = [
        _build_tally_table(
            "trigram_tally", tally_counts(count), receiver=np.array([shard], np.int32)
        ),
        _build_tally_table("bigram_tally", tally_counts(bigram_count[~is_split])),
        _pack_count_messages("shares", owner_shard, head, word, bigram_count[is_split]),
    ]
    for start in range(0, len(count), _TRIGRAMS_PER_MESSAGE):
        columns = [column[start : start + _TRIGRAMS_PER_MESSAGE] for column in trigrams]
        tables.append(
            _pack_count_messages("trigrams", np.full_like(columns[0], shard), *columns)
        )
    return pa.concat_tables(tables).combine_chunks()


def _merge_partial_counts(messages: pa.Table, layout: _ShardLayout) -> pa.Table:
    """Sum partial bigram counts and return the totals along with per-word tallies.

    Each total is addressed to the bigram's owner and to every head that contributed to it.
    """
    head, word, partial_count = parcels.unpack_numbers(messages, 3)
    owner = layout.owners(head, word)
    bigrams = ValueGroups(row_keys(owner, word))
    count = bigrams.reduce(np.add, partial_count)
    owner = owner[bigrams.examples()]
    owners = ValueGroups(owner)
    first_head, n_parts = layout.parts(owner[owners.examples()])
    owner_tallies = tally_counts(count, owners.numbers(), len(owners))
    tables = [
        _pack_count_messages(
            "bigrams", *layout.locate(head), word, count[bigrams.numbers()]
        ),
        _pack_count_messages(
            "bigrams", *layout.locate(owner), word[bigrams.examples()], count
        ),
        _build_tally_table(
            "bigram_tally", owner_tallies, head=first_head, parts=n_parts
        ),
    ]
    return pa.concat_tables(tables).combine_chunks()


def _write_tries(counts: DataFrame, layout: _ShardLayout, uri: str) -> None:
    """Aggregate counts across shards, then write each trie from its trigrams and those totals."""
    kind = col("kind")
    sums = [F.sum(name).alias(name) for name in TALLY_COLUMNS]
    merged_counts = parcels.by_receiver(
        counts.where(kind == "shares"), layout.n_shards
    ).applyInArrow(
        lambda messages: _merge_partial_counts(messages, layout), counts.schema
    )
    counts = counts.unionByName(stored(merged_counts))
    tallies_by_order = (
        counts.where(kind.isin("bigram_tally", "trigram_tally"))
        .groupBy(kind)
        .agg(*sums)
    )
    discounts = {
        row.kind: discounts_from_tally(np.array(row[1:]))
        for row in tallies_by_order.collect()
    }
    head = col("head")
    head_tallies = (
        counts.where(head.isNotNull())
        .groupBy(kind, head, "parts")
        .agg(*sums)
        .withColumn("head", explode(sequence(head, head + col("parts") - 1)))
        .withColumn("receiver", (head % layout.n_shards).cast("int"))
    )

    def write_shard(shard_rows: pa.Table) -> pa.Table:
        trigrams, bigrams, heads = (
            shard_rows.filter(pc.equal(shard_rows["kind"], name))
            for name in ("trigrams", "bigrams", "bigram_tally")
        )
        corpus_counts = CorpusCounts(
            discounts["bigram_tally"],
            discounts["trigram_tally"],
            parcels.unpack_numbers(bigrams, 3),
            layout.locate(heads["head"].to_numpy())[1],
            np.column_stack([heads[name].to_numpy() for name in TALLY_COLUMNS]),
        )
        columns = parcels.unpack_numbers(trigrams, 4)
        sections = build_trie(
            *columns, layout.heads_per_shard, layout.unigrams.probability, corpus_counts
        )
        save_trie(sections, _shard_uri(uri, parcels.get_receiver_id(shard_rows)))
        return pa.table({"n_trigrams": [len(columns[0])]})

    # Include each shard's own trigram tally so that every shard has at least one row.
    trie_inputs = counts.where(kind.isin("trigrams", "bigrams", "trigram_tally"))
    trie_inputs = trie_inputs.unionByName(head_tallies, allowMissingColumns=True)
    stored(
        parcels.by_receiver(trie_inputs, layout.n_shards).applyInArrow(
            write_shard, "n_trigrams long"
        )
    )


def _split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    starts = run_starts(labels).tolist()
    for start, end in zip(starts, [*starts[1:], len(labels)]):
        yield int(labels[start]), batch[start:end]


def _build_score_requests(
    texts: pa.RecordBatch, block: int, layout: _ShardLayout
) -> pa.Table:
    """Build trigram requests for one block, each tagged with its text's row offset in the block.

    If another head owns a token's bigram, a second request goes to that head. The older word is
    encoded as its id plus one, with 0 reserved for these second requests.
    """
    head, older, word = layout.trigrams(texts)
    row_offset = np.repeat(
        texts["row"].to_numpy() - (block << ROW_BITS), texts["n_tokens"].to_numpy()
    )
    owner = layout.owners(head, word)
    extra_indices = np.flatnonzero(owner != head)
    shard, local_head = layout.locate(
        np.insert(head, extra_indices, owner[extra_indices])
    )
    trigram = (
        local_head,
        np.insert(older + 1, extra_indices, 0),
        np.insert(word, extra_indices, word[extra_indices]),
    )
    row_offset = np.insert(row_offset, extra_indices, row_offset[extra_indices])
    order = parcels.argsort_by_receiver(shard)
    shard = shard[order]
    row_offset = row_offset[order]
    # Store offset + 1 only at the start of each run; the zeros in between take almost no space.
    starts = run_starts(row_keys(shard, row_offset))
    row_markers = np.zeros_like(row_offset)
    row_markers[starts] = row_offset[starts] + 1
    return parcels.pack_numbers(
        shard, [row_markers, *(column[order] for column in trigram)], block
    )


def _score_requests(
    requests: pa.RecordBatch, trie: Trie, layout: _ShardLayout
) -> pa.Table:
    """Compute each requesting text's log-probability gain over the unigram model.

    The bigram's owner contributes the gain over the unigram, and the context's head contributes
    the gain over the bigram.
    """
    (row_markers, local_head, older, word), block = parcels.unpack_numbers_by_sender(
        requests, 4
    )
    sentinel_id = layout.unigrams.n_words + 1
    older = np.where(older > 0, older - 1, sentinel_id)
    log10_unigram = np.log10(layout.unigrams.probability(word))
    log10_bigram, log10_trigram = trie.log10_by_order(
        local_head, older, word, log10_unigram
    )
    head = layout.head_at(parcels.get_receiver_id(requests), local_head)
    gain = log10_trigram - np.where(
        layout.owners(head, word) == head, log10_unigram, log10_bigram
    )
    text_starts = np.flatnonzero(row_markers)
    gain = np.add.reduceat(np.rint(gain * _LOG10_SCALE).astype(np.int64), text_starts)
    zigzag = gain << 1 ^ gain >> 63
    return parcels.pack_numbers(
        block[text_starts], [row_markers[text_starts] - 1, zigzag]
    )


def _sum_gains(answers: pa.Table) -> pa.Table:
    row_offset, zigzag = parcels.unpack_numbers(answers, 2)
    row_offset, gain = _sum_by_key(row_offset, zigzag >> 1 ^ -(zigzag & 1))
    return pa.table(
        {
            "row": (parcels.get_receiver_id(answers) << ROW_BITS) + row_offset,
            "gain": gain,
        }
    )
