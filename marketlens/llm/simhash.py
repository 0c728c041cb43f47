"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Two fingerprints
within Hamming distance r match on at least j of r + j bit blocks. Each combination of j blocks
defines a blocking key (cell), and each cell has its own BK-tree. Cells are hashed into bins. A bin
too large for one task is split into shards, and each shard's trees are replicated to the bin's
other shards. Replication uses a shuffle because a Spark broadcast would collect every fingerprint
on one machine. Each task reduces its matches to a spanning forest, which avoids materializing all
pairs within a duplicate cluster.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from marketlens.llm.arrays import (
    split_batches_by_bytes,
    expand_ranges,
    counts_to_offsets,
)
from marketlens.llm.bk_tree import Forest
from marketlens.llm.components import (
    MAX_EDGES_PER_TASK,
    connected_components,
    union_sets,
)
from marketlens.llm.expressions import document_key, text_or_empty
from marketlens.llm.salting import salted_join
from marketlens.llm.words import split_words
from marketlens.sources.workspace import materialize

SHARD_SIZE = 50_000

_SEED = 42
_BATCH_BYTES = 1 << 20
_TARGET_CELL_SIZE = 256
# Caps the broadcast table of oversized bins at 16 MB.
_MAX_BINS = 1 << 20
_FOREST_SCHEMA = ", ".join(f"{name} array<long>" for name in Forest._fields)


def compute_simhashes(texts: pa.Array, shingle: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    words, word_counts = split_words(texts)
    n_shingles = np.minimum(word_counts, np.maximum(word_counts - shingle + 1, 1))
    text_idx, first_word_idx = expand_ranges(
        counts_to_offsets(word_counts)[:-1], n_shingles
    )
    ends = (
        words.offsets[first_word_idx + np.minimum(word_counts, shingle)[text_idx]] - 1
    )
    slices = map(slice, words.offsets[first_word_idx].tolist(), ends.tolist())
    shingles = map(words.data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word_idx)
    )

    has_words = n_shingles > 0
    starts = counts_to_offsets(n_shingles)[:-1][has_words]
    thresholds = n_shingles[has_words] // 2
    fingerprints = np.zeros(len(word_counts), np.uint64)
    for bit in map(np.uint64, range(64)):
        bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        fingerprints[has_words] |= (bit_counts > thresholds).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (``left``, ``right``) edges that span each cluster of similar fingerprints.

    Fingerprints within Hamming distance ``max_distance`` are connected directly or transitively.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    n_fingerprints = distinct_fingerprints.count()
    masks = cell_masks(n_fingerprints, max_distance)
    n_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_bins = min(
        _MAX_BINS,
        max(n_partitions, math.ceil(2 * n_fingerprints * len(masks) / shard_size)),
    )

    fingerprint_col = col("fingerprint")
    cells = (xxhash64(lit(mask), fingerprint_col.bitwiseAND(mask)) for mask in masks)
    entries = distinct_fingerprints.withColumn(
        "cell", explode(array(*cells))
    ).withColumn("bin", pmod("cell", lit(n_bins)))
    oversized_bins = (
        entries.groupBy("bin")
        .agg(ceil(count("*") / shard_size).alias("n_shards"))
        .filter("n_shards > 1")
    )
    trees = (
        entries.join(broadcast(oversized_bins), "bin", "left")
        .fillna({"n_shards": 1})
        .withColumn("shard", pmod(xxhash64(fingerprint_col), "n_shards"))
        .groupBy("bin", "shard")
        .applyInArrow(
            _build_trees, f"bin long, shard long, n_shards long, {_FOREST_SCHEMA}"
        )
    )
    other_shard = explode(sequence(lit(0), col("n_shards") - 1))
    return (
        trees.withColumn("other", other_shard)
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        .groupBy("bin", "low", "high")
        .applyInArrow(
            lambda shards: _search_trees(shards, max_distance), "left long, right long"
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the cluster.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle``
    words forms a single shingle. Null or blank text has fingerprint 0 and is clustered normally.
    Duplicate rows are preserved. A row with a null id is clustered but does not supply a component
    id. Other columns are ignored. ``shard_size`` and ``max_edges_per_task`` limit memory per task
    and do not affect the result.
    """
    members = _assign_clusters(
        docs, shingle, max_distance, shard_size, max_edges_per_task
    )
    return members.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last. Exact duplicates are also removed.
    """
    members = _assign_clusters(
        docs, shingle, max_distance, shard_size, max_edges_per_task
    )
    canonical_keys = materialize(members.filter("key = first").groupBy("key").count())
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(canonical_keys, "key", "left_semi")
    # dropDuplicates sorts rows with their full text, so only run it when duplicate keys exist.
    if not canonical_keys.filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["key"])
    return deduplicated.select("row.*")


def _assign_clusters(
    docs: DataFrame,
    shingle: int,
    max_distance: int,
    shard_size: int,
    max_edges_per_task: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its cluster's canonical key (``first``)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            hashes = pa.array(compute_simhashes(batch["text"], shingle))
            yield batch.select(["key"]).append_column("fingerprint", hashes)

    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long"
    fingerprints = materialize(texts.mapInArrow(fingerprint_batches, schema))
    edges = link_fingerprints(fingerprints, max_distance, shard_size)
    roots = connected_components(edges, max_edges_per_task).withColumnRenamed(
        "node", "fingerprint"
    )

    sort_key = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    by_fingerprint = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("ranked"), count("*").alias("n_rows"))
        .join(roots, "fingerprint", "left")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_key = F.min("ranked")["key"].alias("first")
    by_root = materialize(
        by_fingerprint.groupBy("root").agg(canonical_key, count("*").alias("n_prints"))
    )
    labels = salted_join(
        by_fingerprint, by_root, "root", "n_prints", col("fingerprint")
    )
    labels = labels.select("fingerprint", "first", "n_rows")
    return salted_join(fingerprints, labels, "fingerprint", "n_rows", col("key"))


def cell_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the fewest bit masks needed to keep cells small.

    Fingerprints within Hamming distance ``max_distance`` match under at least one mask.
    """
    for n_matching in (1, 2, 3):
        n_blocks = max_distance + n_matching
        if n_fingerprints <= _TARGET_CELL_SIZE << (64 * n_matching // n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_trees(entries: pa.Table) -> pa.Table:
    forest = Forest.build(entries["cell"].to_numpy(), entries["fingerprint"].to_numpy())
    shard = entries.select(["bin", "shard", "n_shards"])[:1]
    for name, values in forest._asdict().items():
        shard = shard.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    return shard


def _search_trees(shards: pa.Table, radius: int) -> pa.Table:
    """Probe one shard's BK-trees with fingerprints from another shard or from the same shard."""
    trees, probes = (
        Forest(*(shards[name][row].values.to_numpy() for name in Forest._fields))
        for row in (0, -1)
    )
    values, inverse = np.unique(
        np.concatenate([trees.values, probes.values]), return_inverse=True
    )
    node_ids, probe_ids = np.split(inverse, [len(trees.values)])
    roots = np.arange(len(values))
    for probe, node in trees.within(probes.cells, probes.values, radius):
        union_sets(roots, probe_ids[probe], node_ids[node])
    is_non_root = roots != np.arange(len(values))
    return pa.table({"left": values[is_non_root], "right": values[roots[is_non_root]]})
