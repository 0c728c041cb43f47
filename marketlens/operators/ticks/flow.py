"""Liquidity flow: quoted and traded size, aggregated by bucket and price."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct, try_divide, when

from marketlens.functions.columns import sum_or_zero
from marketlens.functions.temporal import BAR_WIDTH, bucket_date
from marketlens.operators.frames import fill_defaults, union_all
from marketlens.operators.ordered import latest, with_preceding_aggregates
from marketlens.operators.ticks.direction import (
    filter_classified_trades,
    with_prevailing_quote,
    with_trade_direction,
)
from marketlens.operators.ticks.selection import (
    BUCKET_KEY,
    SESSION_KEY,
    time_bucket,
    filter_timestamped,
)

FLOW_SIZE_COLUMNS = ("add_bid_size", "add_ask_size", "take_buy_size", "take_sell_size")


def liquidity_flow(
    trades: DataFrame,
    quotes: DataFrame,
    width: timedelta = BAR_WIDTH,
    tie: str = "quote_first",
    carry_quotes: bool = False,
) -> DataFrame:
    """Sum bid, ask, buy and sell sizes by bucket and price.

    Trades with an unknown direction are excluded. ``tie`` and ``carry_quotes`` are passed to
    :func:`with_prevailing_quote`.
    """
    trades_with_direction = with_trade_direction(
        with_prevailing_quote(trades, quotes, width, tie, carry_quotes)
    )
    return merge_price_ladders(
        _select_displayed_sizes(quotes, width),
        _select_traded_sizes(trades_with_direction),
    )


def compute_liquidity_added(
    quotes: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Sum all displayed sizes by bucket, price and side."""
    return merge_price_ladders(_select_displayed_sizes(quotes, width))


def compute_liquidity_taken(trades_with_direction: DataFrame) -> DataFrame:
    """Sum buy and sell volume by bucket and price."""
    return merge_price_ladders(_select_traded_sizes(trades_with_direction))


def merge_price_ladders(*ladders: DataFrame) -> DataFrame:
    """Sum price ladders by bucket and price in a single aggregation. Missing sizes default to 0."""
    levels = union_all(ladders)
    size_sums = (
        sum_or_zero(name).alias(name)
        for name in FLOW_SIZE_COLUMNS
        if name in levels.columns
    )
    return levels.groupBy(*BUCKET_KEY, "price").agg(*size_sums)


def compute_flow_totals(flow: DataFrame) -> DataFrame:
    """Count the price levels and sum the four size columns of a liquidity flow, per bucket."""
    size_sums = (F.sum(name).alias(name) for name in FLOW_SIZE_COLUMNS)
    return flow.groupBy(*BUCKET_KEY).agg(count("*").alias("n_prices"), *size_sums)


def with_flow_totals(bars: DataFrame, flow: DataFrame) -> DataFrame:
    """Left join :func:`compute_flow_totals` onto the bars, with 0 for buckets that have no flow."""
    joined = bars.join(compute_flow_totals(flow), list(BUCKET_KEY), "left")
    return fill_defaults(joined, dict.fromkeys(("n_prices", *FLOW_SIZE_COLUMNS), 0))


def compute_trade_imbalance(
    trades: DataFrame, quotes: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute the buy/sell volume imbalance per bucket and the session's cumulative net volume."""
    volume_sums = (
        sum_or_zero(_directional_volume(side)).alias(f"{side}_volume")
        for side in ("buy", "sell", "unknown")
    )
    buy_volume = col("buy_volume")
    sell_volume = col("sell_volume")
    cumulative_window = Window.partitionBy("symbol", bucket_date()).orderBy(
        "bucket_end"
    )
    return (
        with_trade_direction(with_prevailing_quote(trades, quotes, width))
        .groupBy(*BUCKET_KEY)
        .agg(*volume_sums)
        .withColumn("net_volume", buy_volume - sell_volume)
        .withColumn("imbalance", try_divide("net_volume", buy_volume + sell_volume))
        .withColumn("cum_net_volume", F.sum("net_volume").over(cumulative_window))
    )


def compute_quote_size_changes(
    quotes: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Infer the size added to and removed from the best bid and ask from consecutive quotes.

    If the price is unchanged, only the size difference counts. A better price adds its full size,
    and a worse price removes the full previous size.
    """
    preceding_aggs, size_sums = {}, []
    for side, improvement_sign in (("bid", 1), ("ask", -1)):
        price = col(f"{side}_price")
        size = col(f"{side}_size")
        prev_quote = col(side)
        is_quoted = (price > 0) & size.isNotNull()
        preceding_aggs[side] = latest(
            when(is_quoted, struct(price.alias("price"), size.alias("size")))
        )

        improvement = when(is_quoted, improvement_sign * (price - prev_quote["price"]))
        size_delta = size - prev_quote["size"]
        added = when(improvement > 0, size).when(
            (improvement == 0) & (size_delta > 0), size_delta
        )
        removed = when(improvement < 0, prev_quote["size"]).when(
            (improvement == 0) & (size_delta < 0), -size_delta
        )
        size_sums += [sum_or_zero(added).alias(f"{side}_added")]
        size_sums += [sum_or_zero(removed).alias(f"{side}_removed")]

    net_bid = col("bid_added") - col("bid_removed")
    net_ask = col("ask_added") - col("ask_removed")
    return (
        time_bucket(
            with_preceding_aggregates(
                filter_timestamped(quotes), SESSION_KEY, preceding_aggs
            ),
            width,
        )
        .groupBy(*SESSION_KEY, "bucket_end")
        .agg(*size_sums)
        .withColumn("imbalance", net_bid - net_ask)
        .drop("session_date")
    )


def _directional_volume(direction: str) -> Column:
    return when(col("direction") == direction, col("volume") * col("copies"))


def _select_displayed_sizes(quotes: DataFrame, width: timedelta) -> DataFrame:
    null_size = lit(None).cast("bigint")
    bid = (col("bid_price"), col("bid_size"), null_size)
    ask = (col("ask_price"), null_size, col("ask_size"))
    sides = stack(lit(2), *bid, *ask).alias("price", "add_bid_size", "add_ask_size")
    return (
        time_bucket(filter_timestamped(quotes), width)
        .select(*BUCKET_KEY, sides)
        .dropna(subset="price")
    )


def _select_traded_sizes(trades_with_direction: DataFrame) -> DataFrame:
    return filter_classified_trades(trades_with_direction).select(
        *BUCKET_KEY,
        "price",
        _directional_volume("buy").alias("take_buy_size"),
        _directional_volume("sell").alias("take_sell_size"),
    )
