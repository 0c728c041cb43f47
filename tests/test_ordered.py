"""Test ordered operators against plain Python loops, and hot-group splitting for skewed keys."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketlens.operators.ordered import (
    as_of_join,
    running_max,
    latest,
    with_preceding_aggregates,
    total,
    with_position,
)
from marketlens.operators.skew import MIN_HOT_ROWS_SETTING, split_hot_groups
from tests.build import make_timestamp, make_df, collect_sorted_rows

EVENTS_SCHEMA = "key STRING, time TIMESTAMP_NTZ, seq BIGINT, value BIGINT"


def make_skewed_events(seed: int, count: int = 400) -> list[tuple]:
    """Generate events with one hot key that includes many duplicates of a single row."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", f"cold {rng.randrange(40)}"]),
            make_timestamp("10:00") + timedelta(microseconds=rng.randrange(30)),
            seq,
            rng.choice([None, None, rng.randrange(-9, 10)]),
        )
        for seq in range(count)
    ]
    return rows + [("hot", make_timestamp("10:00:00.000015"), -1, 3)] * (count // 2)


def test_preceding_aggregates_use_only_earlier_rows_in_group(either_way, spark):
    rows, expected = make_skewed_events(1), []
    row_counts = Counter(rows)
    for _, group in groupby(sorted(row_counts), key=lambda row: row[0]):
        preceding = []
        for row in group:
            agg_values = (
                (preceding[-1], sum(preceding), max(preceding))
                if preceding
                else (None, None, None)
            )
            expected.append((row[2], row_counts[row], *agg_values))
            preceding += [] if row[3] is None else [row[3]]

    aggregates = {
        "last": latest("value"),
        "sum": total("value"),
        "max": running_max("value"),
    }
    result = with_preceding_aggregates(
        make_df(spark, EVENTS_SCHEMA, rows), ["key"], aggregates, distinct=True
    )
    assert collect_sorted_rows(result, "seq", "copies", *aggregates) == sorted(expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_matches_brute_force(either_way, spark, inclusive):
    history = make_skewed_events(2)
    probes = make_skewed_events(3, count=150)

    def get_value_as_of(key, time):
        cutoff = time + timedelta(microseconds=inclusive)
        candidates = [
            row
            for row in history
            if row[0] == key and row[1] < cutoff and row[3] is not None
        ]
        return max(candidates)[3] if candidates else None

    probes_df = make_df(spark, EVENTS_SCHEMA, probes).drop("value")
    result = as_of_join(
        probes_df, make_df(spark, EVENTS_SCHEMA, history), ["key"], ["value"], inclusive
    )
    actual = Counter()
    for seq, value, copies in collect_sorted_rows(result, "seq", "value", "copies"):
        actual[seq, value] += copies
    assert actual == Counter(
        (seq, get_value_as_of(key, time)) for key, time, seq, _ in probes
    )


def test_positions_are_consecutive_with_many_duplicates(either_way, spark):
    rows = (
        make_skewed_events(4)
        + [("hot", make_timestamp("10:00:00.000007"), -2, None)] * 12_345
    )
    expected = [
        (key, position, row[2])
        for key, group in groupby(sorted(rows), key=lambda row: row[0])
        for position, row in enumerate(group, start=1)
    ]
    result = with_position(
        make_df(spark, EVENTS_SCHEMA, rows), ["key"], ["time", "seq"]
    )
    assert collect_sorted_rows(result, "key", "position", "seq") == expected


def test_hot_group_is_split_evenly_despite_identical_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(90_000).select(key.alias("key"), lit(0).alias("time"), "id")
    regular_df, hot_groups = split_hot_groups(df, ["key"])
    assert (regular_df.count(), hot_groups.n_rows) == (60_000, 30_000)

    slices = hot_groups.with_slices(hot_groups.rows, ["key", "time", "id"]).groupBy(
        "_slice"
    )
    slice_stats = collect_sorted_rows(
        slices.agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert max(size for *_, size in slice_stats) < 30_000 / 6
    assert all(
        previous[2] < current[1]
        for previous, current in zip(slice_stats, slice_stats[1:])
    )


def test_uniformly_distributed_groups_are_not_hot(spark, configure):
    configure(MIN_HOT_ROWS_SETTING, 0)
    df = spark.range(10_000).select((col("id") % 100).alias("key"))
    assert split_hot_groups(df, ["key"]) == (df, None)
