"""Traded volume by time and price. Every function uses deduplicated regular trades.

Standard window functions run only on aggregated data: one row per symbol and session or bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    lag,
    lit,
    row_number,
    signum,
    stddev_samp,
    struct,
)

from marketlens.functions.columns import relative_change, integer_divide
from marketlens.functions.temporal import BAR_WIDTH, minute_of_day
from marketlens.operators.ordered import running_max, with_preceding_aggregates, total
from marketlens.operators.skew import find_hot_groups
from marketlens.operators.ticks.selection import (
    BUCKET_KEY,
    SESSION_KEY,
    regular_trades,
    time_bucket,
)
from marketlens.sources.workspace import materialize

_OHLC_COLUMNS = ("open", "high", "low", "close")


def _trade_stat_exprs() -> list[Column]:
    """Return aggregate expressions for regular trades. Spark prunes any that are not selected."""
    trade = struct("time", "seq", "price")
    turnover = F.sum(col("price") * col("volume"))
    return [
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min(trade)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade)["price"].alias("close"),
        F.sum("volume").alias("volume"),
        turnover.alias("turnover"),
        (turnover / F.sum("volume")).alias("vwap"),
        count("*").alias("n_trd"),
    ]


def build_regular_bars(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute prices, volume, turnover and trade count for each bucket with a regular trade."""
    bucketed = time_bucket(regular_trades(trades).distinct(), width)
    return bucketed.groupBy(*SESSION_KEY, "bucket_end").agg(*_trade_stat_exprs())


def build_volume_bars(trades: DataFrame, bar_volume: int = 5000) -> DataFrame:
    """Build bars of roughly equal volume.

    Trades are never split, so a large trade can leave a gap in ``bar_no``.
    """
    with_prior_volume = with_preceding_aggregates(
        regular_trades(trades), SESSION_KEY, {"before": total("volume")}, distinct=True
    )
    bar_no = integer_divide(coalesce("before", lit(0)), bar_volume) + 1
    return (
        with_prior_volume.groupBy(*SESSION_KEY, bar_no.alias("bar_no"))
        .agg(*_trade_stat_exprs())
        .drop("turnover")
    )


def build_daily_summary(trades: DataFrame) -> DataFrame:
    """Summarise each symbol's session, with returns relative to its previous available close."""
    symbol_window = Window.partitionBy("symbol").orderBy("session_date")
    return (
        regular_trades(trades)
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(*_trade_stat_exprs())
        .select(*SESSION_KEY, *_OHLC_COLUMNS, "volume", "turnover", "vwap", "n_trd")
        .withColumn("prev_close", lag("close").over(symbol_window))
        .withColumn("overnight_return", relative_change("open", "prev_close"))
        .withColumn("day_return", relative_change("close", "prev_close"))
    )


def compute_rolling_statistics(trades: DataFrame, minutes: int = 60) -> DataFrame:
    """Return five-minute closes with statistics over the trailing ``minutes`` and session VWAP."""
    cumulative_window = Window.partitionBy(*SESSION_KEY).orderBy("minute")
    rolling_window = cumulative_window.rangeBetween(1 - minutes, 0)
    return (
        build_regular_bars(trades)
        .withColumn("minute", minute_of_day())
        .select(
            *BUCKET_KEY,
            "close",
            count("*").over(rolling_window).cast("int").alias("n_bars"),
            avg("close").over(rolling_window).alias("mean_close"),
            stddev_samp("close").over(rolling_window).alias("sd_close"),
            F.max("high").over(rolling_window).alias("hour_high"),
            F.min("low").over(rolling_window).alias("hour_low"),
            F.sum("volume").over(rolling_window).alias("hour_volume"),
            (
                F.sum("turnover").over(cumulative_window)
                / F.sum("volume").over(cumulative_window)
            ).alias("session_vwap"),
        )
    )


def build_intraday_volume_curve(trades: DataFrame) -> DataFrame:
    """Compute each symbol's mean share of session volume per five-minute slot.

    Sessions are weighted equally. A session with no trades in a slot contributes a share of 0.
    """
    symbol_window = Window.partitionBy("symbol")
    return (
        build_regular_bars(trades)
        .withColumn("day_no", dense_rank().over(symbol_window.orderBy("session_date")))
        .withColumn("n_sessions", F.max("day_no").over(symbol_window))
        .withColumn(
            "share",
            col("volume") / F.sum("volume").over(Window.partitionBy(*SESSION_KEY)),
        )
        .groupBy("symbol", minute_of_day().alias("slot_end_minute"))
        .agg(
            F.sum("volume").alias("volume"),
            count("*").alias("n_days"),
            (F.sum("share") / F.max("n_sessions")).alias("mean_share"),
        )
        .withColumn(
            "cum_share",
            F.sum("mean_share").over(symbol_window.orderBy("slot_end_minute")),
        )
    )


def select_top_symbols(
    trades: DataFrame, n: int = 10, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Return the top ``n`` symbols by volume in each bucket, with their market share.

    The market total is aggregated separately so Spark can apply the top-n limit before the shuffle.
    """
    volumes = build_regular_bars(trades, width).select(*BUCKET_KEY, "volume", "n_trd")
    market_totals = volumes.groupBy("bucket_end").agg(
        F.sum("volume").alias("market_volume")
    )
    rank_window = Window.partitionBy("bucket_end").orderBy(desc("volume"), "symbol")
    return (
        volumes.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n)
        .join(market_totals, "bucket_end")
        .withColumn("market_share", col("volume") / col("market_volume"))
        .select("bucket_end", "rank", "symbol", "volume", "n_trd", "market_share")
    )


def compute_value_area(trades: DataFrame, percent: int = 70) -> DataFrame:
    """Find each session's peak-volume price and the range around it with ``percent`` of the volume.

    The range expands from the peak to the adjacent level with more volume, taking the lower price
    on ties. No iteration is needed: a level's priority is the minimum volume on the path to it from
    the peak, so sorting by that minimum gives the order in which levels are included.
    """
    by_price = regular_trades(trades).distinct().groupBy(*SESSION_KEY, "price")
    volume_profile = materialize(by_price.agg(F.sum("volume").alias("size")))
    price, size = col("price"), col("size")
    peaks = volume_profile.groupBy(*SESSION_KEY).agg(
        F.sum(size).alias("volume"),
        F.min(struct(-size, price))["price"].alias("peak_price"),
    )
    side = signum(price - col("peak_price")).cast("int")
    with_side = volume_profile.join(peaks, list(SESSION_KEY)).withColumns(
        {"side": side, "outward": side * price}
    )

    hot_groups = find_hot_groups(volume_profile, SESSION_KEY)
    with_path_minimum = with_preceding_aggregates(
        with_side, [*SESSION_KEY, "side"], {"thinness": running_max(-size)}, ["outward"]
    )
    ranked = with_path_minimum.withColumn("thinness", greatest("thinness", -size)).drop(
        "copies"
    )
    inclusion_order = ["thinness", "side", "outward"]
    return (
        with_preceding_aggregates(
            ranked,
            SESSION_KEY,
            {"before": total(size)},
            inclusion_order,
            hot_sizes=hot_groups,
        )
        .filter(100 * coalesce("before", lit(0)) < percent * col("volume"))
        .groupBy(*SESSION_KEY, "volume", "peak_price")
        .agg(
            F.min(price).alias("area_low"),
            F.max(price).alias("area_high"),
            F.sum(size).alias("area_volume"),
            count("*").alias("n_levels"),
        )
    )
