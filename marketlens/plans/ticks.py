"""Queries over the ``trades`` and ``quotes`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.functions.temporal import bucket_date
from marketlens.operators.ticks import (
    bars,
    direction,
    execution,
    flow,
    quality,
    quotes,
    returns,
    tape,
    volume,
)
from marketlens.operators.ticks.selection import with_session
from marketlens.plans.inputs import read_returns
from marketlens.sources.inputs import read_table, read_ticks
from marketlens.sources.store import publish_table
from marketlens.sources.workspace import resolve_output_dir


def tick_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish five-minute bars with trade statistics and the closing quote."""
    return publish_table(
        bars.bars(*read_ticks(spark, data_dir)), out_dir, "bars", bucket_date()
    )


def liquidity_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the size quoted, bought and sold per price level and five-minute bucket."""
    flow_df = flow.liquidity_flow(*read_ticks(spark, data_dir))
    return publish_table(flow_df, out_dir, "liquidity_flow", bucket_date())


def liquidity_flow_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity flow, classifying trades by strictly earlier quotes in the session."""
    return flow.liquidity_flow(
        *read_ticks(spark, data_dir), tie="trade_first", carry_quotes=True
    )


def trade_quote_tape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish trades and quotes as one sequentially numbered time series per symbol."""
    return publish_table(
        tape.order_tape(tape.build_tape(*read_ticks(spark, data_dir))), out_dir, "tape"
    )


def trade_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct trade as a buy or sell using the prevailing mid in its bucket."""
    classified_df = direction.with_trade_direction(
        direction.with_prevailing_quote(*read_ticks(spark, data_dir))
    )
    trade_columns = ("seq", "symbol", "time", "bucket_end", "price", "volume")
    quote_columns = ("last_bid_price", "last_ask_price", "last_mid_price")
    return classified_df.select(*trade_columns, *quote_columns, "direction")


def trades_asof_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing two-sided quote and add the quote's age."""
    return execution.join_trades_to_quotes(*read_ticks(spark, data_dir))


def bars_multi_width(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one-minute, fifteen-minute, hourly and daily trade bars."""
    bars_df = bars.multi_width_bars(read_table(spark, data_dir, "trades"))
    return publish_table(bars_df, out_dir, "multi_width_bars", bucket_date())


def time_weighted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average mid price and spread per bucket."""
    return quotes.compute_time_weighted_quotes(read_table(spark, data_dir, "quotes"))


def quote_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity added and removed from the changes between consecutive quotes."""
    return flow.compute_quote_size_changes(read_table(spark, data_dir, "quotes"))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each session's trades into volume bars of about 5000 shares."""
    return volume.build_volume_bars(read_table(spark, data_dir, "trades"))


def tick_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, null-timestamp, incomplete, invalid and late ticks per feed and symbol."""
    return quality.compute_feed_quality(*read_ticks(spark, data_dir))


def bad_prints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return price outliers relative to nearby trades; publish the rest as clean."""
    out_dir = resolve_output_dir(spark, out_dir)
    trades_df = read_table(spark, data_dir, "trades")
    outliers_df = publish_table(quality.bad_prints(trades_df), out_dir, "bad_prints")
    clean_df = with_session(trades_df).distinct().join(outliers_df, "seq", "left_anti")
    publish_table(clean_df, out_dir, "clean_trades", col("session_date"))
    return outliers_df


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's trading day, with overnight and close-to-close returns."""
    return volume.build_daily_summary(read_table(spark, data_dir, "trades"))


def trade_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy/sell volume imbalance per bucket and the session's cumulative net volume."""
    return flow.compute_trade_imbalance(*read_ticks(spark, data_dir))


def execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effective spread, realised spread and five-minute price impact per symbol and day."""
    return execution.compute_execution_costs(*read_ticks(spark, data_dir))


def trades_outside_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced outside the range of all quotes in effect during the preceding second."""
    return execution.find_trades_outside_quotes(*read_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility from five-minute mid returns."""
    return returns.compute_realized_volatility(read_returns(spark, data_dir))


def ewma_bar_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility over each symbol's five-minute returns."""
    return returns.compute_ewma_volatility(read_returns(spark, data_dir))


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's average intraday volume curve, used to schedule large orders."""
    return volume.build_intraday_volume_curve(read_table(spark, data_dir, "trades"))


def top_symbols_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by volume per five-minute bucket, with their market share."""
    return volume.select_top_symbols(read_table(spark, data_dir, "trades"))


def rolling_bar_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute closes with trailing one-hour statistics and the running session VWAP."""
    return volume.compute_rolling_statistics(read_table(spark, data_dir, "trades"))


def volume_value_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's highest-volume price and its 70 percent value area."""
    return volume.compute_value_area(read_table(spark, data_dir, "trades"))


def direction_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three trade classification rules against the audited trade sides."""
    trade_sides_df = read_table(spark, data_dir, "trade_sides")
    return direction.compute_rule_accuracy(*read_ticks(spark, data_dir), trade_sides_df)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail quantiles of the spread, per symbol and market-wide."""
    return quotes.estimate_spread_quantiles(read_table(spark, data_dir, "quotes"))


def approx_price_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of quoted prices per symbol."""
    return quotes.estimate_price_level_counts(read_table(spark, data_dir, "quotes"))


def approx_heavy_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price levels with at least one percent of the displayed size per symbol and side."""
    return quotes.find_heavy_hitter_prices(read_table(spark, data_dir, "quotes"))
