"""Queries that fit models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens.models import (
    bar_volume,
    correlation,
    futures,
    liquidity,
    regressions,
    trade_side,
)
from marketlens.operators.futures.curve import interpolate_constant_maturity_prices
from marketlens.operators.futures.holding import compute_holding_returns
from marketlens.operators.ticks.bars import bars
from marketlens.operators.ticks.flow import (
    compute_flow_totals,
    liquidity_flow,
    compute_trade_imbalance,
)
from marketlens.plans.auctions import auction_yield_curve
from marketlens.plans.inputs import read_panel, read_returns
from marketlens.sources.inputs import read_table, read_ticks
from marketlens.sources.store import publish_table

logger = logging.getLogger(__name__)


def learn_trade_side(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the latest day's trade sides from earlier audits; report accuracy vs. the mid rule."""
    audited_sides = read_table(spark, data_dir, "trade_sides")
    predictions = trade_side.predict_latest_session(
        *read_ticks(spark, data_dir), audited_sides
    )
    _publish_metrics(
        trade_side.compute_side_accuracy(predictions, audited_sides),
        out_dir,
        "trade_side_accuracy",
    )
    return predictions.select("seq", "symbol", "buy_probability", "side")


def learn_bar_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each bar's volume on the latest day; report loss vs. the naive baseline."""
    forecasts = bar_volume.forecast_last_session(read_table(spark, data_dir, "trades"))
    _publish_metrics(bar_volume.forecast_loss(forecasts), out_dir, "bar_volume_loss")
    return forecasts.drop("naive_forecast")


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's mid-price returns on the signed square root of net buy volume."""
    imbalance = compute_trade_imbalance(*read_ticks(spark, data_dir))
    return regressions.price_impact(read_returns(spark, data_dir), imbalance)


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's five-minute returns on the mean return of the other symbols."""
    return regressions.market_beta(read_returns(spark, data_dir))


def correlated_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with correlated five-minute returns across the whole market."""
    return correlation.correlated_pairs(read_returns(spark, data_dir))


def symbol_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-days into four liquidity classes by spread, depth and activity."""
    profiles = liquidity.liquidity_profiles(read_table(spark, data_dir, "quotes"))
    return liquidity.liquidity_clusters(profiles)


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bucket anomaly scores from bars and liquidity flow, for market surveillance."""
    ticks = read_ticks(spark, data_dir)
    return liquidity.anomaly_scores(
        bars(*ticks), compute_flow_totals(liquidity_flow(*ticks))
    )


def futures_curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the level, slope and curvature factors of each product's futures curve."""
    return futures.curve_factors(
        interpolate_constant_maturity_prices(read_panel(spark, data_dir))
    )


def futures_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility clustering model per most-active series and forecast next-day volatility."""
    return futures.fit_volatility_model(
        compute_holding_returns(read_panel(spark, data_dir))
    )


def yield_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth three-factor yield curve to each auction snapshot."""
    return regressions.fit_yield_curves(auction_yield_curve(spark, data_dir))


def _publish_metrics(metrics: DataFrame, out_dir: str | None, name: str) -> None:
    logger.info("%s: %s", name, publish_table(metrics, out_dir, name).first().asDict())
