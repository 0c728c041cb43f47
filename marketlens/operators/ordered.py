"""Running aggregates and as-of joins that stay parallel under data skew.

A Spark window processes each group in a single task, so only regular groups use one directly. A
hot group is deduplicated and then range-partitioned into evenly sized slices. Partial aggregates
are computed per slice and accumulated, and each slice starts from a seed row holding the aggregate
of all preceding slices. Both paths produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    last,
    least,
    lit,
    max_by,
    rank,
    row_number,
    sequence,
    struct,
    when,
)

from marketlens.functions.columns import ColumnOrName, as_column
from marketlens.operators.skew import (
    HotGroups,
    HotGroupSizes,
    split_hot_groups,
    get_shuffle_partition_count,
)

TICK_ORDER = ("time", "seq")

_MAX_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression with its per-slice aggregate and its cumulative window function."""

    value: Column
    summarise: Callable[[Column, Column], Column]
    accumulate: Callable[[Column], Column]


def latest(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate for the last non-null value."""
    return RunningAggregate(
        as_column(value),
        lambda column, order: max_by(column, when(column.isNotNull(), order)),
        lambda column: last(column, ignorenulls=True),
    )


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate for the sum."""
    return RunningAggregate(as_column(value), lambda column, _: F.sum(column), F.sum)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate for the maximum."""
    return RunningAggregate(as_column(value), lambda column, _: F.max(column), F.max)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    order: Sequence[str] = TICK_ORDER,
    distinct: bool = False,
    hot_sizes: HotGroupSizes | None = None,
) -> DataFrame:
    """Add each named aggregate over the group's strictly preceding rows, or null if there are none.

    Only exact duplicates may tie in ``order``. All groups are deduplicated if ``distinct`` is set,
    otherwise only hot groups are; the added ``copies`` column counts the input rows per output row.
    ``hot_sizes`` is passed to :func:`split_hot_groups`.
    """
    regular_df, hot_groups = split_hot_groups(df, keys, hot_sizes)
    if distinct:
        regular_df = _deduplicate_adjacent(regular_df, keys, order)
    else:
        regular_df = regular_df.withColumn("copies", lit(1).cast("bigint"))
    result = _accumulate(
        _with_aggregate_inputs(regular_df, aggregates), keys, order, aggregates
    )
    if hot_groups is None:
        return result
    return result.unionByName(
        _aggregate_preceding_in_slices(hot_groups, keys, aggregates, order)
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    inclusive: bool = True,
    hot_sizes: HotGroupSizes | None = None,
) -> DataFrame:
    """Join each probe row to the last non-null values among earlier events with the same keys.

    Each of ``value_columns`` is resolved independently. Both sides require ``time`` and ``seq``.
    Events at the probe's timestamp also match if ``inclusive`` is set. The sides are unioned and
    scanned once in order, which avoids join fan-out. Duplicate probes are collapsed into one row
    and counted in ``copies``.
    """
    timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
        events.select(
            *keys, *TICK_ORDER, *value_columns, lit(False).alias("_is_probe")
        ),
        allowMissingColumns=True,
    )
    timeline = timeline.withColumn("_goes_last", col("_is_probe") == inclusive)
    aggregates = {name: latest(name) for name in value_columns}
    order = ("time", "_goes_last", "seq")

    regular_df, hot_groups = split_hot_groups(timeline, keys, hot_sizes)
    matched_df = _accumulate(regular_df, keys, order, aggregates).filter("_is_probe")
    matched_df = _deduplicate_adjacent(matched_df, keys, order)
    if hot_groups is not None:
        hot_result = _aggregate_preceding_in_slices(hot_groups, keys, aggregates, order)
        matched_df = matched_df.unionByName(hot_result.filter("_is_probe"))
    return matched_df.drop("_is_probe", "_goes_last")


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. Duplicates get consecutive numbers."""
    regular_df, hot_groups = split_hot_groups(df, keys)
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    result = regular_df.withColumn("position", position.cast("bigint"))
    if hot_groups is None:
        return result

    deduplicated_df = _aggregate_preceding_in_slices(
        hot_groups, keys, {"_before": total("copies")}, order
    )
    offset = coalesce("_before", lit(0))
    last_position = offset + col("copies")
    chunk_starts = sequence(offset + 1, last_position, lit(_MAX_COPIES_PER_CHUNK))
    chunk_positions = sequence(
        "_start", least(col("_start") + _MAX_COPIES_PER_CHUNK - 1, last_position)
    )
    # Restore duplicates in chunks so that no single task explodes a very large number of them.
    exploded_df = (
        deduplicated_df.withColumn("_start", explode(chunk_starts))
        .repartition(get_shuffle_partition_count(df), *keys, "_start")
        .select(*df.columns, explode(chunk_positions).alias("position"))
    )
    return result.unionByName(exploded_df)


def _aggregate_preceding_in_slices(
    hot_groups: HotGroups,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    order: Sequence[str],
) -> DataFrame:
    sliced_df = _with_aggregate_inputs(
        hot_groups.with_slices(
            _deduplicate_with_counts(hot_groups.rows), [*keys, *order]
        ),
        aggregates,
    )
    sort_key = struct(*order)
    # Both passes read the same deduplicated columns, so Spark reuses the deduplication shuffle.
    partial_aggregates = sliced_df.groupBy("_slice", *keys).agg(
        F.sum("copies").alias("copies"),
        *(
            agg.summarise(col(name), sort_key).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    seed_rows = _accumulate(
        partial_aggregates, keys, ["_slice"], aggregates
    ).withColumn("_is_row", lit(False))
    seeded_df = sliced_df.withColumn("_is_row", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        _accumulate(seeded_df, ["_slice", *keys], ["_is_row", *order], aggregates)
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _deduplicate_adjacent(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Collapse and count adjacent duplicates, reusing the sort that the running aggregates need."""
    window = Window.partitionBy(*keys).orderBy(*order)
    copies = count("*").over(window) - col("_rank") + 1
    return (
        df.withColumns(
            {"_rank": rank().over(window), "_row": row_number().over(window)}
        )
        .withColumn("copies", copies)
        .filter(col("_row") == col("_rank"))
        .drop("_rank", "_row")
    )


def _with_aggregate_inputs(
    df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns({name: agg.value for name, agg in aggregates.items()})


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.accumulate(col(name)).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )
