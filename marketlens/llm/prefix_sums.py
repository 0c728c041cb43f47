"""Distributed prefix sums over groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from marketlens.sources.workspace import materialize


def with_prefix_sum(
    df: DataFrame,
    totals: DataFrame,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each group.

    Each group is ordered by ``bucket_col``, then by ``order_by``. ``group_col`` and ``bucket_col``
    must not be null. ``totals`` holds the sum of ``value_col`` per group and bucket. Each bucket is
    sorted independently and offset by the totals of the preceding buckets, so a window partition
    holds either a single bucket or one row per bucket.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(group_col).orderBy(bucket_col).rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    offsets = totals.select(
        group_col, bucket_col, F.sum(value_col).over(bucket_window).alias("before")
    )
    return df.join(offsets, [group_col, bucket_col]).withColumn(
        "before", zeroifnull("before") + zeroifnull(F.sum(value_col).over(row_window))
    )


def with_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``rank``, the zero-based global row number by ``order_by``, using range partitioning."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"whole": lit(True), "range": spark_partition_id(), "one": lit(1)}
        )
    )
    totals = partitioned.groupBy("whole", "range").agg(F.sum("one").alias("one"))
    ranked = with_prefix_sum(partitioned, totals, "whole", "range", order_by, "one")
    return ranked.select(*df.columns, col("before").alias("rank"))
