"""Approximate nearest neighbour search by inner product over learned partitions.

A router is fitted on a bounded sample and assigns each vector to one partition. A query probes its
most probable partitions, where candidates are ranked exactly. The number of probes needed depends
on how clustered the data is, so it is calibrated against brute force when the index is built.

Input tables have an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Rows
are dropped if the id is null, or if the vector is null, zero or has a null or non-finite component.
Shorter vectors are zero-padded. Results are deduplicated by id, keeping the best score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from marketlens.llm.arrays import ValueGroups, counts_to_offsets
from marketlens.llm.expressions import let
from marketlens.llm.router import Router
from marketlens.sources.workspace import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_TOP_K_SCHEMA = "query_id long, best array<struct<distance:double,vec_id:long>>"
_SAMPLE_ROWS_PER_PARTITION = 32
_SCORES_PER_BATCH = 1 << 21
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their ``partition``, and the ``recall`` measured at ``n_probes``."""

    vectors: DataFrame
    router: Router | None
    dimension: int
    n_probes: int = 1
    recall: float = 1.0


def build_index(
    embeddings: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    n_partitions: int | None = None,
    sample_size: int = 16_384,
    n_calibration_queries: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows, fitting the router on a hash sample of at most ``sample_size`` rows.

    Defaults to about sqrt(n) partitions, if the sample is large enough to learn them. ``n_probes``
    is the smallest value at which a separate sample of ``n_calibration_queries`` rows reaches
    ``target_recall`` against its exact ``k`` nearest neighbours in the full dataset.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    count, dimension = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return VectorIndex(valid_df, None, 0)
    vectors = _pad_embeddings(valid_df, dimension)

    def sample_vectors(n_rows: int, salt: int) -> pa.Table:
        sort_key = xxhash64(lit(seed), lit(salt), "vec_id", "embedding")
        return vectors.orderBy(sort_key).limit(n_rows).toArrow()

    sample = np.unique(
        _to_embedding_matrix(sample_vectors(sample_size, salt=0)), axis=0
    )
    default_partitions = max(
        1, min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_PARTITION)
    )
    router = Router.fit(sample, n_partitions or default_partitions, seed)
    routed_vectors = _route_to_partitions(vectors, router, 1).withColumn(
        "partition", col("partition")[0]
    )
    index = VectorIndex(materialize(routed_vectors), router, dimension)

    recalls = _recall_by_probes(index, sample_vectors(n_calibration_queries, salt=1), k)
    n_probes = min(
        int(np.searchsorted(recalls, target_recall)) + 1, router.n_partitions
    )
    return replace(index, n_probes=n_probes, recall=float(recalls[n_probes - 1]))


def search(
    index: VectorIndex, queries: DataFrame, k: int = 20, block_values: int = 1 << 18
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    A query's own id is excluded. Scores are exact, in double precision, with ties broken by the
    smaller id. Extra partitions are probed if the initial ones hold too few rows. Each partition's
    vectors and queries are compared in blocks of about ``block_values`` values per side, regardless
    of the number of vectors or queries.
    """
    spark = queries.sparkSession
    if index.router is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    partition_sizes = np.zeros(index.router.n_partitions, np.int64)
    for partition, size in index.vectors.groupBy("partition").count().collect():
        partition_sizes[partition] = size
    valid_queries = _pad_embeddings(_filter_valid_embeddings(queries), index.dimension)
    routed_queries = materialize(
        _route_to_partitions(
            valid_queries, index.router, index.n_probes, partition_sizes, min_rows=k + 1
        )
    )
    probes = routed_queries.withColumn("partition", explode("partition"))

    n_blocks = ceil(F.count("*") * index.dimension / block_values)
    # Safe to broadcast: one row per partition, so no larger than the router itself.
    tile_grid = broadcast(
        index.vectors.groupBy("partition")
        .agg(n_blocks.alias("n_columns"))
        .join(probes.groupBy("partition").agg(n_blocks.alias("n_rows")), "partition")
    )

    def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
        return (
            df.join(tile_grid, "partition")
            .withColumn(hash_axis, pmod(xxhash64("vec_id"), f"n_{hash_axis}s"))
            .withColumn(
                replicate_axis,
                explode(sequence(lit(0), col(f"n_{replicate_axis}s") - 1)),
            )
            .select("partition", "row", "column", "vec_id", "embedding")
            .groupBy("partition", "row", "column")
        )

    partial_top_k = (
        group_by_tile(probes, "row", "column")
        .cogroup(group_by_tile(index.vectors, "column", "row"))
        .applyInArrow(
            lambda query_rows, candidate_rows: _top_k_in_tile(
                query_rows, candidate_rows, k
            ),
            _TOP_K_SCHEMA,
        )
    )
    return _merge_top_k(partial_top_k, k)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid_vector = is_finite & exists("embedding", lambda x: x != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_valid_vector)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _pad_embeddings(df: DataFrame, dimension: int) -> DataFrame:
    zero = lit(0).cast(df.schema["embedding"].dataType.elementType)
    padded = concat("embedding", array_repeat(zero, dimension - F.size("embedding")))
    return df.withColumn("embedding", F.slice(padded, 1, dimension))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.chunked_array(rows["embedding"]).combine_chunks().flatten()
    return values.to_numpy().reshape(len(rows), -1).astype(np.float64)


def _route_to_partitions(
    df: DataFrame,
    router: Router,
    n_probes: int,
    partition_sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add a ``partition`` array of the top ``n_probes`` partitions, extended to cover ``min_rows``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _ROWS_PER_BATCH):
                batch = input_batch[start : start + _ROWS_PER_BATCH]
                ranked = router.route(
                    _to_embedding_matrix(batch),
                    router.n_partitions if min_rows else n_probes,
                )
                is_probed = np.broadcast_to(
                    np.arange(ranked.shape[1]) < n_probes, ranked.shape
                )
                if min_rows:
                    is_probed = is_probed | (
                        partition_sizes[ranked].cumsum(1) - partition_sizes[ranked]
                        < min_rows
                    )
                offsets = counts_to_offsets(is_probed.sum(axis=1)).astype(np.int32)
                probed_partitions = pa.ListArray.from_arrays(offsets, ranked[is_probed])
                yield batch.append_column("partition", probed_partitions)

    embedding_type = df.schema["embedding"].dataType.simpleString()
    return df.mapInArrow(
        route_batches, f"vec_id long, embedding {embedding_type}, partition array<long>"
    )


def _recall_by_probes(index: VectorIndex, queries: pa.Table, k: int) -> np.ndarray:
    """Return recall@k of the calibration queries at 1, 2, ... probes."""
    router = index.router

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_tile(queries, batch, k).to_batches()

    ground_truth = _merge_top_k(
        index.vectors.mapInArrow(brute_force_top_k, _TOP_K_SCHEMA), k
    )
    true_neighbours = (
        index.vectors.join(broadcast(ground_truth), "vec_id")
        .drop("embedding")
        .toArrow()
    )
    if not len(true_neighbours):
        return np.ones(router.n_partitions)
    query_ids = queries["vec_id"].to_numpy()
    query_idx = np.argsort(query_ids)[
        np.searchsorted(np.sort(query_ids), true_neighbours["query_id"].to_numpy())
    ]
    partition_ranks = np.argsort(
        router.route(_to_embedding_matrix(queries), router.n_partitions), axis=1
    )
    hit_ranks = partition_ranks[query_idx, true_neighbours["partition"].to_numpy()]
    return np.bincount(hit_ranks, minlength=router.n_partitions).cumsum() / len(
        hit_ranks
    )


def _top_k_in_tile(
    query_rows: pa.Table, candidate_rows: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, using the negated score as the distance."""
    chunks = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    query_ids = query_rows["vec_id"].to_numpy()
    if len(query_rows) and len(candidate_rows):
        queries = _to_embedding_matrix(query_rows)
        ids, vectors = _limit_duplicate_vectors(
            candidate_rows["vec_id"].to_numpy(),
            _to_embedding_matrix(candidate_rows),
            k + 1,
        )
        batch_size = max(1, _SCORES_PER_BATCH // len(ids))
        for start in range(0, len(queries), batch_size):
            block = slice(start, start + batch_size)
            query_idx, distance, neighbour_ids = _find_nearest_neighbours(
                query_ids[block], queries[block], ids, vectors, k
            )
            chunks.append((query_idx + start, distance, neighbour_ids))
    query_idx, distance, neighbour_ids = map(np.concatenate, zip(*chunks))
    offsets = counts_to_offsets(
        np.bincount(query_idx, minlength=len(query_rows))
    ).astype(np.int32)
    top_k = pa.StructArray.from_arrays(
        [distance, neighbour_ids], ["distance", "vec_id"]
    )
    return pa.table(
        {"query_id": query_ids, "best": pa.ListArray.from_arrays(offsets, top_k)}
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest cannot win a tie-break."""
    group_ids = ValueGroups(vectors.view(f"S{vectors.strides[0]}").ravel()).numbers()
    pairs, indices = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_index=True
    )
    indices = indices[
        np.arange(len(indices)) - np.searchsorted(pairs[:, 0], pairs[:, 0]) < max_copies
    ]
    return ids[indices], vectors[indices]


def _find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_not_self = query_ids[:, None] != ids
    scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    n_candidates = min(k + len(ids) - len(np.unique(ids)), len(ids))
    threshold = np.partition(scores, -n_candidates, axis=1)[:, -n_candidates]
    # Rounding in a matrix product depends on position in the block. Rescore candidates that could
    # reach the threshold with a fixed summation order, so identical vectors always tie exactly.
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, vector_idx = np.nonzero(
        is_not_self & (scores >= (threshold - tolerance)[:, None])
    )
    distance = np.zeros(len(query_idx))
    for dim in range(vectors.shape[1]):
        distance -= queries[query_idx, dim] * vectors[vector_idx, dim]
    order = np.lexsort((ids[vector_idx], distance, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < n_candidates
    ]
    return query_idx[order], distance[order], ids[vector_idx[order]]


def _merge_top_k(partial_top_k: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-block results into its overall top ``k``, deduplicated by id."""

    def merge_candidates() -> Column:
        def deduplicate_by_id(sorted_candidates: Column) -> Column:
            def take_first_occurrences(ids: Column) -> Column:
                return transform(
                    F.slice(array_distinct(ids), 1, k),
                    lambda vec_id: element_at(
                        sorted_candidates, array_position(ids, vec_id).cast("int")
                    ),
                )

            return let(sorted_candidates["vec_id"], take_first_occurrences)

        return let(sort_array(flatten(collect_list("best"))), deduplicate_by_id).alias(
            "best"
        )

    top_k = partial_top_k.groupBy("query_id").agg(merge_candidates())
    return top_k.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0.0 - col("col.distance")).alias("score"),
    )
