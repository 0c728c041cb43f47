import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from marketlens.llm import queries
from marketlens.llm.neighbours import build_index, search
from marketlens.llm.router import balanced_partition, build_knn_graph
from tests.llm.corpus import table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    def dot_product(a, b):
        return math.fsum(x * y for x, y in zip(vectors[a], vectors[b]))

    return {
        query: sorted(
            (-dot_product(query, other), other) for other in vectors if other != query
        )[:k]
        for query in query_ids
    }


def group_by_query(result):
    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(actual, expected):
    hits = sum(
        len({i for _, i in actual[query]} & {i for _, i in expected[query]})
        for query in expected
    )
    return hits / sum(map(len, expected.values()))


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(16, 12))[np.arange(n_rows) % 16]
    points += rng.normal(0, 0.2, points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_partitions_are_balanced_with_small_edge_cut():
    vectors = make_clustered_vectors(800).astype(np.float32)
    graph = build_knn_graph(vectors)
    partition_ids = balanced_partition(vectors, graph, 8, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 105
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(1600).tolist()))
    embeddings = table(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, k=10, sample_size=800)
    assert index.vectors.count() == 1600
    assert index.n_probes <= index.router.n_partitions // 4
    actual = group_by_query(search(index, embeddings.filter("vec_id % 41 = 0"), k=10))
    assert recall(actual, brute_force_knn(vectors, range(0, 1600, 41), 10)) >= 0.9


def test_search_handles_invalid_vectors_ties_and_skew_with_small_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=4) * (1 + i % 3)).tolist() for i in range(40)}
    vectors |= {i: [3.0, 0.1, 0.7, 1.3] for i in range(40, 70)} | {-20: [2.0, 1.0]}
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [math.inf, 1.0],
    ]
    edge_cases = [
        *enumerate(invalid, 100),
        (None, [9.0] * 4),
        (3, vectors[3]),
        (41, vectors[41]),
    ]
    embeddings = table(spark, [*vectors.items(), *edge_cases], EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, k=5, n_partitions=3)

    actual = group_by_query(
        search(replace(index, n_probes=3), embeddings, k=5, block_values=64)
    )
    expected = brute_force_knn(vectors, vectors, 5)
    assert actual.keys() == expected.keys()
    for query in expected:
        assert np.array(actual[query]) == pytest.approx(
            np.array(expected[query]), abs=1e-12
        )

    all_neighbours = group_by_query(
        search(replace(index, n_probes=1), embeddings.filter("vec_id = 7"), k=500)
    )
    assert len(all_neighbours[7]) == len(vectors) - 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    assert search(build_index(embeddings), embeddings).collect() == []


def test_report_meets_recall_target(spark, data_dir):
    embeddings = queries.read(spark, data_dir, "embeddings")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    expected = brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = group_by_query(queries.nearest_vectors(spark, data_dir))
    assert {query: len(top_k) for query, top_k in actual.items()} == dict.fromkeys(
        expected, 20
    )
    assert recall(actual, expected) >= 0.9
