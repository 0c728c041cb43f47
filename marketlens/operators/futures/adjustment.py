"""From labelled contracts to gap-free series with roll flags and back-adjusted prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lag,
    last,
    lead,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from marketlens.operators.frames import fill_defaults
from marketlens.operators.futures.panel import PRODUCT_DAY_KEY

ADJUSTMENT_METHODS = ("last_return", "roll_gap")
SERIES_KEY = ("fut_code", "series", "trade_date")


def series_window() -> WindowSpec:
    """One continuous series, oldest date first."""
    return Window.partitionBy("fut_code", "series").orderBy("trade_date")


def forward_fill(labelled: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One row per date of a product and label it ever has, with ``ts_code`` and ``px`` carried.

    Contract and price carry separately, and rows before a series' first value stay null. The grid
    is unfolded from one row per date, so it takes no join.
    """

    def cell(label: str) -> Column:
        pick = F.max(when(col("series") == label, struct("ts_code", "close")))
        return struct(lit(label).alias("series"), pick.alias("pick"))

    so_far = series_window().rowsBetween(Window.unboundedPreceding, 0)
    ever = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        labelled.groupBy(*PRODUCT_DAY_KEY)
        .agg(array(*map(cell, labels)).alias("cells"))
        .select(*PRODUCT_DAY_KEY, inline("cells"))
        .select(
            *SERIES_KEY,
            last("pick.ts_code", ignorenulls=True).over(so_far).alias("ts_code"),
            last("pick.close", ignorenulls=True).over(so_far).alias("px"),
            count("pick.ts_code").over(ever).alias("n_picks"),
        )
        .filter(col("n_picks") > 0)
        .drop("n_picks")
    )


def with_roll_flags(series: DataFrame) -> DataFrame:
    """Add ``is_roll``: true unless the row has the same, known contract as the row before."""
    changed = col("ts_code") != lag("ts_code").over(series_window())
    return fill_defaults(series.withColumn("is_roll", changed), {"is_roll": True})


def with_pre_roll_flags(series: DataFrame) -> DataFrame:
    """Add ``is_pre_roll``: true on the last row before a roll."""
    return series.withColumn(
        "is_pre_roll", lead("is_roll", 1, False).over(series_window())
    )


def with_roll_ratio(series: DataFrame, method: str = "last_return") -> DataFrame:
    """Add ``ratio`` on each row before a roll; null if a price is missing or the divisor zero.

    ``last_return`` is the row's price over the previous row's. It is the established convention
    of these series, but leaves the jump at the roll in place. ``roll_gap`` is the next row's price
    over this row's, which removes it.
    """
    if method not in ADJUSTMENT_METHODS:
        raise ValueError(f"method must be one of {ADJUSTMENT_METHODS}, got {method!r}")
    if method == "last_return":
        ratio = try_divide("px", lag("px").over(series_window()))
    else:
        ratio = try_divide(lead("px").over(series_window()), "px")
    return series.withColumn("ratio", when(col("is_pre_roll"), ratio))


def with_reverse_cumprod(series: DataFrame) -> DataFrame:
    """Add ``mult``: the product of this and all later ratios, null if there is none."""
    # A frame that runs to the end is recomputed for every row; one that grows backwards is not.
    newest_first = series_window().orderBy(desc("trade_date"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("mult", product("ratio").over(later))


def with_adjustment_factor(series: DataFrame) -> DataFrame:
    """Add ``mult`` to every row; it is 1 from the last roll on."""
    return fill_defaults(with_reverse_cumprod(series), {"mult": 1.0})


def back_adjust(series: DataFrame, method: str = "last_return") -> DataFrame:
    """Flag the rolls of filled series and scale each price by every later roll's ratio."""
    scaled = with_adjustment_factor(
        with_roll_ratio(with_pre_roll_flags(with_roll_flags(series)), method)
    )
    px_adj = col("px") * col("mult")
    return scaled.select(
        *SERIES_KEY, "ts_code", "px", "is_roll", "mult", px_adj.alias("px_adj")
    )
