"""Queries over the ``contracts`` and ``daily_prices`` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlens.jobs.futures import build_product_series, refresh_series, upsert_prices
from marketlens.operators.frames import union_all
from marketlens.operators.futures import (
    audit,
    by_activity,
    by_expiry,
    curve,
    holding,
    panel,
    series,
)
from marketlens.operators.futures.panel import PRODUCT_DAY_KEY
from marketlens.plans.inputs import read_futures, read_panel
from marketlens.sources.archive import split_into_batches
from marketlens.sources.inputs import read_table
from marketlens.sources.store import Table, publish_table
from marketlens.sources.workspace import resolve_output_dir

# Default products, each paired with the contract selection method that suits it.
WATCHED_PRODUCTS = (("IF", "nearest_expiry"), ("P", "most_active"))


def nearest_expiry_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 3
) -> DataFrame:
    """Write series ``c1`` to ``cn`` for each product, with rolls and back-adjusted prices."""
    series_df = series.nearest_expiry_series(read_panel(spark, data_dir), n)
    return publish_table(series_df, out_dir, "nearest_expiry_series")


def most_active_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 3
) -> DataFrame:
    """Write series ``v1`` to ``vn`` for each product, with rolls and back-adjusted prices."""
    series_df = series.most_active_series(read_panel(spark, data_dir), n)
    return publish_table(series_df, out_dir, "most_active_series")


def chosen_product_series(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[str, str]] = WATCHED_PRODUCTS,
    n: int = 3,
) -> DataFrame:
    """Build continuous series for the requested (product, selection method) pairs."""
    contracts, prices = read_futures(spark, data_dir)
    return union_all(
        build_product_series(contracts, prices, *request, n) for request in requests
    )


def daily_prices_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all price deliveries in batches into a table keyed by contract and trade date."""
    out_dir = resolve_output_dir(spark, out_dir)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "daily_prices"), "seq"
    ):
        table = upsert_prices(batch_df, out_dir)
    return table.read()


def series_daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write nearest-expiry series without the latest date, refresh them, and return the diff."""
    contracts, prices = read_futures(spark, data_dir)
    (latest_date,) = prices.agg(F.max("trade_date")).first()
    is_latest_date = col("trade_date") == latest_date
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/nearest_expiry_series")

    prior_panel = panel.contract_panel(
        contracts, panel.latest_prices(prices.filter(~is_latest_date))
    )
    table.overwrite(series.nearest_expiry_series(prior_panel))
    series_before = table.read()
    series_after = refresh_series(
        table, contracts, prices, arrived=prices.filter(is_latest_date)
    )
    return series.diff_series(series_before, series_after)


def contract_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily prices joined to contracts, with positions on each product's expiry curve."""
    contracts, prices = read_futures(spark, data_dir)
    panel_df = panel.with_curve_position(
        panel.contract_panel(contracts, panel.latest_prices(prices))
    )
    return publish_table(panel_df, out_dir, "contract_panel")


def front_contract_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's front contract with its expiry-gap statistics and filter result."""
    scored_df = by_expiry.score_gaps(
        by_expiry.select_front_contract(read_panel(spark, data_dir))
    )
    return scored_df.select(
        *PRODUCT_DAY_KEY, "ts_code", "gap_days", "gap_mean", "gap_sd", "zscore", "kept"
    )


def point_in_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the point-in-time (no look-ahead) and full-history expiry-gap filter results."""
    return by_expiry.flag_point_in_time_outliers(
        by_expiry.select_front_contract(read_panel(spark, data_dir))
    )


def open_interest_ranks_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contracts by open interest with the legacy expiry floor, to reconcile older series."""
    return by_activity.rank_by_open_interest(
        read_panel(spark, data_dir), floor="row_order"
    )


def open_interest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's contracts by open interest until no eligible contract remains."""
    return by_activity.build_open_interest_chain(read_panel(spark, data_dir))


def forward_only_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a most-active series that never rolls back to an earlier expiry."""
    return by_activity.build_forward_only_series(read_panel(spark, data_dir))


def series_matrix(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Pivot all continuous series to wide format, with one row per product and date."""
    series_df = series.continuous_series(read_panel(spark, data_dir), n)
    value_columns = {"code": "ts_code", "px": "px", "adj": "px_adj"}
    return series.pivot_series(series_df, value_columns, series.build_series_labels(n))


def roll_markers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the roll events for each continuous series."""
    return series.find_roll_events(
        series.continuous_series(read_panel(spark, data_dir), n)
    )


def roll_gap_adjusted_series(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Build nearest-expiry series over all dates, adjusted to remove price gaps at rolls."""
    return series.nearest_expiry_series(
        read_panel(spark, data_dir), n, z=None, method="roll_gap"
    )


def difference_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference-adjust the most-active series so that price changes equal the holding P&L."""
    return holding.build_difference_adjusted_series(read_panel(spark, data_dir))


def calendar_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread and annualised carry between adjacent expiries on each daily curve."""
    return curve.compute_calendar_spreads(read_panel(spark, data_dir))


def constant_maturity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate 30-, 90- and 180-day constant-maturity prices from each daily curve."""
    return curve.interpolate_constant_maturity_prices(read_panel(spark, data_dir))


def active_series_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, rolling volatility and drawdowns of each product's most active contract."""
    return holding.with_risk_metrics(
        holding.compute_holding_returns(read_panel(spark, data_dir))
    )


def futures_trend_backtest(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = holding.LOOKBACKS
) -> DataFrame:
    """Backtest trend following on all products' most active contracts, as one portfolio."""
    return holding.run_trend_backtest(
        holding.compute_holding_returns(read_panel(spark, data_dir)), lookbacks
    )


def roll_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's holding period under the nearest-expiry and most-active rules."""
    return holding.compute_roll_timing(read_panel(spark, data_dir))


def futures_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prices with the contract list and report data the series would drop or misuse."""
    return audit.reconcile_prices(*read_futures(spark, data_dir))


def contract_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a contract is missing prices on its product's trading days."""
    return audit.find_price_gaps(read_panel(spark, data_dir))
