"""Time bars: trade statistics and the closing quote per symbol and time bucket."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from marketlens.functions.temporal import BAR_WIDTH, bucket_date, minute_of_day
from marketlens.operators.frames import union_all
from marketlens.operators.ticks.selection import (
    BUCKET_KEY,
    QUOTE_VALUE_COLUMNS,
    SESSION_KEY,
    time_bucket,
    filter_timestamped,
)
from marketlens.operators.ticks.totals import (
    merge_totals,
    merge_within_sessions,
    compute_partial_quote_totals,
    compute_trade_sums,
    compute_partial_trade_totals,
    with_closing_quote,
    with_mean_prices,
    with_trade_statistics,
)

TRADE_COLUMNS = ("open", "high", "low", "close", "volume", "vwap", "twap", "n_trd")
QUOTE_COLUMNS = (*QUOTE_VALUE_COLUMNS, "n_quo")

# Maps each feed's count column to the columns to zero-fill in buckets where it has no ticks.
_ZERO_FILL_COLUMNS = {"n_trd": ("volume", "n_trd"), "n_quo": ("n_quo",)}


def bars(
    trades: DataFrame,
    quotes: DataFrame,
    width: timedelta = BAR_WIDTH,
    dense: bool = True,
) -> DataFrame:
    """Compute trade statistics and the closing quote per bucket; ``dense`` adds empty buckets."""
    partial_totals = union_all(
        [
            compute_partial_trade_totals(trades, width),
            compute_partial_quote_totals(quotes, width),
        ]
    )
    bars_df = with_closing_quote(
        with_trade_statistics(merge_within_sessions(partial_totals))
    ).select(*BUCKET_KEY, "session_date", *TRADE_COLUMNS, *QUOTE_COLUMNS)
    return (fill_empty_buckets(bars_df, width) if dense else bars_df).drop(
        "session_date"
    )


def trade_bars(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute OHLC prices, volume, VWAP, TWAP and trade count for each bucket with trades."""
    totals = merge_totals(compute_partial_trade_totals(trades, width))
    return with_trade_statistics(totals).select(*BUCKET_KEY, *TRADE_COLUMNS)


def build_quote_bars(quotes: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute the closing quote and bid count for each bucket with quotes."""
    totals = merge_totals(compute_partial_quote_totals(quotes, width))
    return with_closing_quote(totals).select(*BUCKET_KEY, *QUOTE_COLUMNS)


def compute_ohlc(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute the open, high, low and close prices per bucket."""
    return trade_bars(trades, width).select(*BUCKET_KEY, "open", "high", "low", "close")


def compute_bar_volume(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute the traded volume per bucket."""
    return compute_trade_sums(trades, width).select(*BUCKET_KEY, "volume")


def vwap(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute the volume-weighted average price per bucket."""
    return with_mean_prices(compute_trade_sums(trades, width)).select(
        *BUCKET_KEY, "vwap"
    )


def twap(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute the unweighted average trade price per bucket."""
    return with_mean_prices(compute_trade_sums(trades, width)).select(
        *BUCKET_KEY, "twap"
    )


def trade_count(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Count the trades with a non-null price in each bucket."""
    return compute_trade_sums(trades, width).select(*BUCKET_KEY, "n_trd")


def last_quote(quotes: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Return the closing quote of each bucket."""
    return build_quote_bars(quotes, width).select(*BUCKET_KEY, *QUOTE_VALUE_COLUMNS)


def quote_count(quotes: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Count the quotes with a non-null bid in each bucket."""
    bucketed_quotes = time_bucket(filter_timestamped(quotes), width)
    return bucketed_quotes.groupBy(*BUCKET_KEY).agg(count("bid_price").alias("n_quo"))


def join_bars(trade_bars_df: DataFrame, quote_bars_df: DataFrame) -> DataFrame:
    """Full outer join trade and quote bars on the bucket key, leaving the unmatched side null."""
    return trade_bars_df.join(quote_bars_df, list(BUCKET_KEY), "full")


def forward_fill_gaps(df: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Forward-fill missing buckets between a session's rows, flagging added rows as ``is_gap``."""
    next_bucket_end = lead("bucket_end").over(
        Window.partitionBy(*SESSION_KEY).orderBy("bucket_end")
    )
    bucket_ends = sequence("bucket_end", "_through", lit(width))
    return (
        df.withColumn("_through", coalesce(next_bucket_end - lit(width), "bucket_end"))
        .withColumn("_end", explode(bucket_ends))
        .withColumns(
            {"is_gap": col("_end") != col("bucket_end"), "bucket_end": col("_end")}
        )
        .drop("_through", "_end")
    )


def fill_empty_buckets(bars_df: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Add the missing buckets between each feed's first and last tick of a session.

    Added buckets have zero sums and counts and null prices. Outside that range all of the feed's
    columns stay null, and gaps between sessions are never filled. Accepts trade bars, quote bars
    or both joined.
    """
    value_columns = [
        name for name in bars_df.columns if name not in (*BUCKET_KEY, *SESSION_KEY)
    ]
    count_columns = [name for name in _ZERO_FILL_COLUMNS if name in value_columns]
    session_window = Window.partitionBy(*SESSION_KEY)

    feed_bounds, zero_fills = {}, {}
    for count_column in count_columns:
        active_bucket_end = when(col(count_column).isNotNull(), col("bucket_end"))
        feed_bounds[f"{count_column}_from"] = F.min(active_bucket_end).over(
            session_window
        )
        feed_bounds[f"{count_column}_to"] = F.max(active_bucket_end).over(
            session_window
        )
        in_bounds = col("bucket_end").between(
            col(f"{count_column}_from"), col(f"{count_column}_to")
        )
        zero_fills |= {
            name: coalesce(name, when(in_bounds, 0))
            for name in _ZERO_FILL_COLUMNS[count_column]
        }

    has_session_date = "session_date" in bars_df.columns
    session_bars = (
        bars_df
        if has_session_date
        else bars_df.withColumn("session_date", bucket_date())
    )
    return (
        forward_fill_gaps(session_bars.withColumns(feed_bounds), width)
        .withColumns({name: when(~col("is_gap"), col(name)) for name in value_columns})
        .withColumns(zero_fills)
        .filter(coalesce(*count_columns).isNotNull())
        .select(*bars_df.columns)
    )


def multi_width_bars(
    trades: DataFrame, minutes: Sequence[int] = (1, 15, 60, 1440)
) -> DataFrame:
    """Build trade bars at several widths by rolling up a single pass over the trades."""
    if any(width <= 0 or 24 * 60 % width for width in minutes):
        raise ValueError(f"every width must divide a day, got {minutes}")
    width = col("width_minutes")
    end_minute = ceil(minute_of_day() / width) * width
    rollup_bucket_end = (
        bucket_date().cast("timestamp_ntz") + lit(timedelta(minutes=1)) * end_minute
    )
    partial_totals = (
        compute_partial_trade_totals(trades, timedelta(minutes=math.gcd(*minutes)))
        .withColumn("width_minutes", explode(lit(sorted(set(minutes)))))
        .withColumn("bucket_end", rollup_bucket_end)
    )
    keys = ("width_minutes", *BUCKET_KEY)
    return with_trade_statistics(merge_totals(partial_totals, keys)).select(
        *keys, *TRADE_COLUMNS
    )
