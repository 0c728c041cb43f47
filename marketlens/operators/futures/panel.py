"""The contract panel: one price per contract and date, joined to contract reference data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, month, row_number, when

from marketlens.functions.temporal import days_to_expiry, month_offset
from marketlens.operators.frames import replace_nan_with_null
from marketlens.operators.ordered import with_position

PRICE_KEY = ("ts_code", "trade_date")
PRODUCT_DAY_KEY = ("fut_code", "trade_date")
SELECTED_CONTRACT_COLUMNS = ("ts_code", "delist_date", "close", "oi")


def prepare_price_updates(prices: DataFrame) -> DataFrame:
    """Convert raw price updates to the input and output schema of :func:`merge_deliveries`."""
    return replace_nan_with_null(prices).select(
        *PRICE_KEY, "close", "oi", "seq", col("seq").alias("first_seq")
    )


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by contract and date, keeping the values at the highest ``seq``, even if null."""
    return deliveries.groupBy(*PRICE_KEY).agg(
        max_by("close", "seq").alias("close"),
        max_by("oi", "seq").alias("oi"),
        F.max("seq").alias("seq"),
        F.min("first_seq").alias("first_seq"),
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price update for each contract and date."""
    return merge_deliveries(prepare_price_updates(prices))


def contract_panel(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Join deduplicated daily prices to their contracts, dropping unmatched contract codes.

    The contract table grows with the data, so Spark decides from its size whether to broadcast it.
    """
    contract_metadata = contracts.select(
        "ts_code", "fut_code", "list_date", "delist_date"
    ).distinct()
    return prices.join(contract_metadata, "ts_code").select(
        *PRICE_KEY, "fut_code", "list_date", "delist_date", "close", "oi"
    )


def _has_product_and_expiry() -> Column:
    return col("fut_code").isNotNull() & col("delist_date").isNotNull()


def filter_dated_contracts(panel: DataFrame) -> DataFrame:
    """Keep rows with a non-null product and expiry, as required by every series and curve."""
    return panel.filter(_has_product_and_expiry())


def filter_product(df: DataFrame, code: str | None) -> DataFrame:
    """Filter by exact product code, or return all rows if ``code`` is None."""
    return df if code is None else df.filter(col("fut_code") == code)


def build_panel_for_contracts(contracts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the panel for a subset of contracts, excluding those without a product or expiry.

    Prices of other contracts are filtered out before deduplication.
    """
    matching_prices = deliveries.join(contracts, "ts_code", "left_semi")
    return filter_dated_contracts(
        contract_panel(contracts, latest_prices(matching_prices))
    )


def with_curve_position(panel: DataFrame) -> DataFrame:
    """Add days to expiry, and the expiry rank and month offset within each product and date."""
    is_on_curve = _has_product_and_expiry()
    curve_window = Window.partitionBy(
        *PRODUCT_DAY_KEY, when(~is_on_curve, col("ts_code"))
    )
    expiry_window = curve_window.orderBy("delist_date", "ts_code")
    front_month = month(F.min("delist_date").over(expiry_window))
    return panel.withColumns(
        {
            "days_to_expiry": days_to_expiry(),
            "expiry_rank": when(is_on_curve, row_number().over(expiry_window)),
            "month_offset": when(is_on_curve, month_offset("delist_date", front_month)),
        }
    )


def order_panel(
    panel: DataFrame, order: Sequence[str] = ("trade_date", "delist_date")
) -> DataFrame:
    """Add a 1-based row number per product as ``position``, breaking ties by contract code."""
    return with_position(panel, ["fut_code"], [*order, "ts_code"])
