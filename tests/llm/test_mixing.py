import math
from collections import Counter

import pytest

from marketlens.llm import queries
from marketlens.llm.mixing import assign_round_robin_weights, apply_mix_plan, plan_mix
from tests.llm.corpus import documents, generate_text, table, sort_rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_budget_of_small_source_is_redistributed(spark):
    rows = [(i, generate_text(i, 10), "B") for i in range(80)] + [
        (80, "one two", "a"),
        (81, None, "b"),
    ]
    rows += [(82 + i, generate_text(i, 9), None) for i in range(22)]
    docs = documents(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3))).collect()
    # B, a, b and null have weights 1, 2, 3 and 1. Of 1,000 words, a is capped at 6 and b at 0.
    assert {r.row.source: r.target for r in plan} == {
        "B": 497,
        "a": 6,
        "b": 0,
        None: 497,
    }
    for source, epochs in {"B": 0, None: 2}.items():
        remainders = Counter(
            r.taken - epochs * r.size for r in plan if r.row.source == source
        )
        assert remainders == ({10: 49, 7: 1, 0: 30} if source else {9: 11, 2: 1, 0: 10})


def test_mix_matches_budget_with_duplicates_and_edge_cases(spark):
    rows = [(1, " a\tb\n\nc d ", "x")] * 3 + [
        (None, "e f g", "x"),
        (2, "", "x"),
        (3, None, "x"),
    ]
    rows += [
        (4, generate_text(0, 30_000), "y"),
        (5, "left out", "unlisted"),
        (6, "left out", "negative"),
    ]
    docs = documents(spark, rows)
    weights = table(
        spark,
        [("x", 1.0), ("y", 1.0), ("negative", -1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mix = apply_mix_plan(plan_mix(docs, weights, budget=64))
    assert mix.columns == [*docs.columns, "epoch", "n_words"]
    word_counts = Counter()
    for row in mix.collect():
        assert len(row.text.split()) == row.n_words
        assert any(
            text.startswith(row.text)
            for doc_id, text, _ in rows
            if doc_id == row.doc_id
        )
        word_counts[row.source, row.epoch] += row.n_words
    assert word_counts == {("x", 1): 15, ("x", 2): 15, ("x", 3): 2, ("y", 1): 32}


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs = documents(spark, [(i, generate_text(i, 1 + i % 7)) for i in range(200)])
    weights = table(spark, [("web", 1.0)], WEIGHTS_SCHEMA)

    def collect_sample(df, seed):
        plan = plan_mix(df, weights, budget=300, seed=seed)
        return sort_rows(plan.select("row.doc_id", "taken").collect())

    baseline = collect_sample(docs, seed=0)
    configure("spark.sql.shuffle.partitions", 17)
    assert (
        collect_sample(docs.repartition(3), seed=0)
        == baseline
        != collect_sample(docs, seed=1)
    )


def test_round_robin_weights_follow_code_point_order_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 13)
    names = sorted(
        f"{letter}{n}" for letter in "aZé\uff21\U0001f600" for n in range(40)
    ) + [None]
    docs = documents(spark, [(1, "text", name) for name in reversed(names)] * 2)
    weights = assign_round_robin_weights(docs, (1, 2, 3)).collect()
    assert sort_rows(weights) == sort_rows(
        (name, 1.0 + i % 3) for i, name in enumerate(names)
    )


def test_sources_with_null_or_non_finite_weights_are_not_sampled(spark):
    weights = [("sound", 1.0), ("nan", math.nan), ("endless", math.inf), ("null", None)]
    docs = documents(
        spark,
        [(i, generate_text(i, 10), source) for i, (source, _) in enumerate(weights)],
    )
    plan = plan_mix(docs, table(spark, weights, WEIGHTS_SCHEMA), budget=25)
    assert dict(plan.select("row.doc_id", "taken").collect()) == {
        0: 25,
        1: 0,
        2: 0,
        3: 0,
    }


def test_empty_corpus_yields_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        apply_mix_plan(plan_mix(docs, assign_round_robin_weights(docs, (1,)))).collect()
        == []
    )


def test_report_meets_target_for_every_source(spark, data_dir):
    docs = {
        row.doc_id: row for row in queries.read(spark, data_dir, "documents").collect()
    }
    report = queries.source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(docs)
    sampled_words, targets = Counter(), {}
    for row in report:
        assert row.size == len(docs[row.doc_id].text.encode().split())
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[docs[row.doc_id].source] += row.taken
        targets[docs[row.doc_id].source] = row.target
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in report))
