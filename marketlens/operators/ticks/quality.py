"""Data quality checks for the tick feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from marketlens.functions.columns import relative_change
from marketlens.functions.temporal import micros_between
from marketlens.operators.frames import replace_nan_with_null
from marketlens.operators.ordered import running_max, with_preceding_aggregates, total
from marketlens.operators.ticks.selection import (
    QUOTE_VALUE_COLUMNS,
    SESSION_KEY,
    TRADE_VALUE_COLUMNS,
    filter_priced_trades,
)

_TRADES_PER_BLOCK = 4096


def compute_feed_quality(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count duplicate, null-timestamp, incomplete, invalid and late ticks per feed and symbol.

    A tick is late if it arrived after one with a later timestamp. Issues are counted once per
    distinct tick.
    """
    is_crossed = col("bid_price") > col("ask_price")
    ticks = _flag_quality_issues(
        trades, "trades", TRADE_VALUE_COLUMNS, lit(False)
    ).unionByName(
        _flag_quality_issues(quotes, "quotes", QUOTE_VALUE_COLUMNS, is_crossed)
    )
    ticks_with_max_time = with_preceding_aggregates(
        ticks,
        ["symbol", "feed"],
        {"newest": running_max("time")},
        order=["seq"],
        distinct=True,
    )
    lateness = when(col("time") < col("newest"), micros_between("time", "newest"))
    return ticks_with_max_time.groupBy("feed", "symbol").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(col("copies") - 1).alias("n_repeats"),
        count_if(col("time").isNull()).alias("n_untimed"),
        count_if("incomplete").alias("n_incomplete"),
        count_if("not_positive").alias("n_not_positive"),
        count_if("crossed").alias("n_crossed"),
        count(lateness).alias("n_late"),
        coalesce(F.max(lateness), lit(0)).alias("max_late_micros"),
    )


def _flag_quality_issues(
    ticks: DataFrame, feed: str, value_columns: Sequence[str], is_crossed: Column
) -> DataFrame:
    return replace_nan_with_null(ticks).select(
        lit(feed).alias("feed"),
        "symbol",
        "seq",
        "time",
        greatest(*(col(name).isNull() for name in value_columns)).alias("incomplete"),
        (least(*value_columns) <= 0).alias("not_positive"),
        is_crossed.alias("crossed"),
    )


def bad_prints(
    trades: DataFrame,
    radius: int = 10,
    tolerance: float = 0.05,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find trades whose price deviates from their neighbours' median by more than ``tolerance``.

    The neighbours are up to ``radius`` distinct trades on either side, within the same session.
    Sessions are partitioned into blocks of consecutive trades, each padded with ``radius`` trades
    from the adjacent blocks.
    """
    block_size = max(_TRADES_PER_BLOCK, radius)
    position = col("position")
    block_ids = sequence(
        floor((position - radius) / block_size), floor((position + radius) / block_size)
    )
    block_trades = (
        with_preceding_aggregates(
            filter_priced_trades(trades),
            SESSION_KEY,
            {"position": total(lit(1))},
            distinct=True,
        )
        .fillna({"position": 0})
        .withColumn("block", explode(block_ids))
    )

    block_window = Window.partitionBy(*SESSION_KEY, "block").orderBy("position")
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    neighbour_prices = array(
        *(lag("price", offset).over(block_window) for offset in offsets)
    )
    prices = col("prices")
    n_neighbours = col("n_neighbours")
    middle_prices = (
        get(prices, ((n_neighbours - shift) / 2).cast("int")) for shift in (1, 0)
    )
    deviation = relative_change("price", "median_price")
    # The median lies between the min and max, so most trades can be ruled out without sorting.
    is_candidate = (relative_change("price", array_min(prices)) > tolerance) | (
        relative_change("price", array_max(prices)) < -tolerance
    )
    return (
        block_trades.withColumn("prices", neighbour_prices)
        .filter((col("block") == floor(position / block_size)) & is_candidate)
        .withColumn("prices", sort_array(array_compact(prices)))
        .withColumn("n_neighbours", size(prices))
        .withColumn("median_price", sum(middle_prices) / 2)
        .filter((n_neighbours >= min_neighbours) & (F.abs(deviation) > tolerance))
        .select("seq", "symbol", "time", "price", "median_price", "n_neighbours")
        .withColumn("deviation", deviation)
    )
