import random

import numpy as np
import pytest
import xxhash

from marketlens.llm import queries
from marketlens.llm.bk_tree import Forest
from marketlens.llm.components import connected_components
from marketlens.llm.simhash import (
    cell_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, generate_text, table, sort_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("0" + "".join(majority_bits), 2)


def brute_force_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in clusters:
        for right in clusters:
            if (left ^ right).bit_count() <= 3 and clusters[left] is not clusters[
                right
            ]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = {
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in clusters[fingerprint]
        }
        yield doc_id, fingerprint, min(ids - {None}, default=None)


def test_bk_tree_radius_search_matches_brute_force():
    rng = np.random.default_rng(0)
    values = rng.integers(1 << 12, size=600) << 52
    cells = rng.integers(3, size=600)
    forest = Forest.build(cells[:400], values[:400])
    actual = [
        pair for batch in forest.within(cells + 1, values, 2) for pair in zip(*batch)
    ]
    distances = np.bitwise_count((values[:, None] ^ forest.values).view(np.uint64))
    expected = np.argwhere((distances <= 2) & (cells[:, None] + 1 == forest.cells))
    assert sorted(actual) == list(map(tuple, expected))


@pytest.mark.parametrize("count", [10, 10**9, 10**11])
def test_near_duplicate_fingerprints_share_a_cell_at_any_corpus_size(count):
    rng = random.Random(0)
    masks = cell_masks(count, 3)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flipped_bits & mask for mask in masks)


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(-1, -i) for i in range(2, 40)]
    edges += [(90, 91), (91, 90)]
    roots = connected_components(
        table(spark, edges, "left long, right long"), max_task_links=20
    )
    components = {}
    for node, root in roots.collect():
        components.setdefault(root, []).append(node)
    expected = [list(range(-39, 0)), list(range(61)), [90, 91]]
    assert sorted(map(sorted, components.values())) == expected


def test_connected_components_handles_high_degree_nodes_without_broadcast_join(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    edges = [(i, 0) for i in range(1, 3000)] + [(-1, -i) for i in range(2, 3000)]
    roots = connected_components(
        table(spark, edges, "left long, right long"), max_task_links=3000
    )
    actual = roots.collect()
    assert sorted(node for node, _ in actual) == list(range(-2999, 3000))
    assert len({root for _, root in actual}) == 2
    assert all((node < 0) == (root < 0) for node, root in actual)


def test_clusters_match_brute_force_when_skewed_cell_is_sharded(spark):
    words, rows = generate_text(0, 2000).split(), []
    for i in range(60):
        words[i * 37 % 2000] = f"edit{i}"
        rows.append((100 - i, " ".join(words)))
    rows += [(200 + i, rows[5][1]) for i in range(40)] + [
        (300, generate_text(1, 30_000))
    ]
    rows += [
        (1, None),
        (2, " \n"),
        (3, "One\x0bTWO"),
        (4, "one two"),
        (4, "one two"),
        (5, "É"),
    ]
    rows += [(6, "é"), (None, "é"), (None, "nameless")]
    actual = cluster_near_duplicates(documents(spark, rows), shard_size=25).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))
    assert (
        len({fingerprint for _, fingerprint, component in actual if component == 41})
        > 5
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    unique_rows = [
        (1, generate_text(0, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (3, None),
    ]
    docs = documents(
        spark,
        [
            *unique_rows,
            *unique_rows,
            (2, generate_text(0, 50)),
            (None, generate_text(1, 50)),
            (4, ""),
        ],
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert sort_rows(result.collect()) == sort_rows(
        documents(spark, unique_rows).collect()
    )


def test_report_matches_brute_force(spark, data_dir):
    rows = queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_clusters(rows)
    ]
    assert sort_rows(queries.simhash_classes(spark, data_dir).collect()) == sort_rows(
        expected
    )
