"""Execution quality: trades measured against the prevailing quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from marketlens.functions.columns import mid_price, weighted_mean
from marketlens.functions.temporal import bucket_end, micros_between
from marketlens.operators.frames import union_all
from marketlens.operators.ordered import as_of_join, latest, with_preceding_aggregates
from marketlens.operators.ticks.selection import (
    QUOTE_VALUE_COLUMNS,
    SESSION_KEY,
    regular_trades,
    sound_quotes,
    filter_timestamped,
    filter_missing_timestamp,
)

# Sort order on equal timestamps: window start, quotes, window end. Both bounds are thus inclusive.
_OPENS, _QUOTE, _CLOSES = 0, 1, 2


def join_trades_to_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each distinct trade to its session's last valid quote and add the quote's age.

    All quote fields come from the same quote record.
    """
    trades = trades.select("seq", "symbol", "time", "price")
    valid_quotes = sound_quotes(quotes).withColumn(
        "quote", struct("seq", "time", *QUOTE_VALUE_COLUMNS)
    )
    matched_df = as_of_join(
        filter_timestamped(trades), valid_quotes, SESSION_KEY, ["quote"]
    ).select(
        *trades.columns,
        col("quote.seq").alias("quote_seq"),
        *(col(f"quote.{name}").alias(name) for name in QUOTE_VALUE_COLUMNS),
        micros_between("quote.time", "time").alias("age_micros"),
    )
    return union_all(
        [
            matched_df,
            filter_missing_timestamp(trades).select(*trades.columns).distinct(),
        ]
    )


def compute_execution_costs(
    trades: DataFrame, quotes: DataFrame, horizon: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute volume-weighted execution costs per symbol and session, in basis points of the mid.

    The effective spread is the initiator's cost relative to the mid. It decomposes into price
    impact (the mid's change over ``horizon``) and the realised spread earned by the counterparty.
    """
    is_horizon_probe = col("later")
    probes = (
        regular_trades(trades)
        .withColumn("later", explode(lit([False, True])))
        .withColumn("time", col("time") + lit(horizon) * is_horizon_probe.cast("int"))
    )
    trades_with_mids = (
        as_of_join(
            probes,
            sound_quotes(quotes).withColumn("mid", mid_price()),
            SESSION_KEY,
            ["mid"],
        )
        .groupBy(*SESSION_KEY, "seq", "price", "volume")
        .agg(
            F.max(when(~is_horizon_probe, col("mid"))).alias("mid"),
            F.max(when(is_horizon_probe, col("mid"))).alias("later_mid"),
        )
        .filter(col("mid").isNotNull())
    )
    price = col("price")
    mid = col("mid")
    later_mid = col("later_mid")

    def compute_weighted_bps(difference: Column) -> Column:
        sign = when(price >= mid, 1).otherwise(-1)
        return weighted_mean(20_000 * sign * difference / mid, "volume")

    return trades_with_mids.groupBy(*SESSION_KEY).agg(
        count("*").alias("n_trd"),
        F.sum("volume").alias("volume"),
        compute_weighted_bps(price - mid).alias("effective_bps"),
        compute_weighted_bps(price - later_mid).alias("realized_bps"),
        compute_weighted_bps(later_mid - mid).alias("impact_bps"),
    )


def find_trades_outside_quotes(
    trades: DataFrame, quotes: DataFrame, lookback: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Find trades priced outside every valid quote in effect during the preceding ``lookback``."""
    trades = regular_trades(trades)
    price = col("price")
    lowest_bid = col("lowest_bid")
    highest_ask = col("highest_ask")
    breach = when(price < lowest_bid, "below").when(price > highest_ask, "above")
    return (
        trades.distinct()
        .join(
            _compute_quote_range(trades, sound_quotes(quotes), lookback),
            [*SESSION_KEY, "time"],
        )
        .select("seq", "symbol", "time", "price", "volume", "lowest_bid", "highest_ask")
        .withColumn("breach", breach)
        .filter(col("breach").isNotNull())
    )


def _compute_quote_range(
    trades: DataFrame, quotes: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compute the lowest bid and highest ask in effect during each trade time's lookback window.

    A sliding window frame would rescan each quote for every nearby trade. Instead, time is split
    into blocks of length ``lookback``. Each window is then a suffix of one block plus a prefix of
    the next, and running minima and maxima compute both in linear time.
    """
    role, time = col("role"), col("time")
    is_window_start = role == _OPENS
    window_bounds = trades.select(
        *SESSION_KEY, "seq", "time", explode(lit([_OPENS, _CLOSES])).alias("role")
    ).withColumn("time", when(is_window_start, time - lit(lookback)).otherwise(time))
    timeline = quotes.select(
        *SESSION_KEY, "seq", "time", lit(_QUOTE).alias("role"), "bid_price", "ask_price"
    ).unionByName(window_bounds, allowMissingColumns=True)

    prevailing_quote_aggs = {
        "standing_bid": latest("bid_price"),
        "standing_ask": latest("ask_price"),
    }
    aggregates = {
        **prevailing_quote_aggs,
        "open_until": latest(when(is_window_start, time + lit(lookback))),
    }
    per_timestamp_df = (
        with_preceding_aggregates(
            timeline, SESSION_KEY, aggregates, order=("time", "role", "seq")
        )
        .filter((role != _QUOTE) | (time <= col("open_until")))
        .groupBy(*SESSION_KEY, "time", "role")
        .agg(
            F.min("bid_price").alias("bid"),
            F.max("ask_price").alias("ask"),
            *(F.min(name).alias(name) for name in prevailing_quote_aggs),
        )
        .withColumn("block", bucket_end("time", lookback))
    )

    block_window = Window.partitionBy("block", *SESSION_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy(time, role)
    suffix_window = block_window.orderBy(time.desc(), role.desc())
    suffix_min_bid = least(F.min("bid").over(suffix_window), "standing_bid")
    suffix_max_ask = greatest(F.max("ask").over(suffix_window), "standing_ask")
    partial_ranges = per_timestamp_df.select(
        *SESSION_KEY,
        "role",
        when(is_window_start, time + lit(lookback)).otherwise(time).alias("trade_time"),
        when(is_window_start, suffix_min_bid)
        .otherwise(F.min("bid").over(prefix_window))
        .alias("low"),
        when(is_window_start, suffix_max_ask)
        .otherwise(F.max("ask").over(prefix_window))
        .alias("high"),
    )
    return (
        partial_ranges.filter(role != _QUOTE)
        .groupBy(*SESSION_KEY, col("trade_time").alias("time"))
        .agg(F.min("low").alias("lowest_bid"), F.max("high").alias("highest_ask"))
    )
