"""Data quality checks for issues that the continuous futures series would otherwise hide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from marketlens.functions.columns import sum_or_zero, varies
from marketlens.operators.frames import replace_nan_with_null
from marketlens.operators.futures.panel import PRODUCT_DAY_KEY, PRICE_KEY


def reconcile_prices(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return a status and restated and invalid price counts for each contract in either table."""

    def is_restated(name: str) -> Column:
        return varies(name) | count(name).between(1, count("*") - 1)

    daily_prices = (
        replace_nan_with_null(prices)
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("n_rows"),
            (is_restated("close") | is_restated("oi")).alias("restated"),
            max_by("close", "seq").alias("close"),
            max_by("oi", "seq").alias("oi"),
        )
    )
    is_incomplete = isnull("fut_code") | isnull("list_date") | isnull("delist_date")
    distinct_contracts = contracts.distinct().withColumn("incomplete", is_incomplete)
    date, close = col("trade_date"), col("close")
    status = (
        when(isnull("incomplete"), "unknown_contract")
        .when(col("incomplete"), "incomplete_contract")
        .when(count(date) == 0, "no_prices")
        .otherwise("ok")
    )
    return (
        daily_prices.join(distinct_contracts, "ts_code", "full")
        .groupBy("ts_code", "fut_code", "incomplete")
        .agg(
            status.alias("status"),
            sum_or_zero("n_rows").alias("n_rows"),
            count(date).alias("n_dates"),
            count_if("restated").alias("n_restated"),
            count_if(date < col("list_date")).alias("n_before_listing"),
            count_if(date > col("delist_date")).alias("n_after_expiry"),
            count_if(date.isNotNull() & (close.isNull() | (close <= 0))).alias(
                "n_bad_close"
            ),
            count_if(date.isNotNull() & isnull("oi")).alias("n_no_oi"),
        )
        .drop("incomplete")
    )


def find_price_gaps(panel: DataFrame) -> DataFrame:
    """Find gaps between a contract's closes, using its product's dates as the trading calendar."""
    product_window = Window.partitionBy("fut_code").orderBy("trade_date")
    calendar = (
        panel.select(*PRODUCT_DAY_KEY)
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(product_window),
                "day_before": lag("trade_date").over(product_window),
                "day_after": lead("trade_date").over(product_window),
            }
        )
    )
    contract_window = Window.partitionBy("ts_code").orderBy("trade_date")
    return (
        panel.filter(col("close").isNotNull())
        .join(calendar, list(PRODUCT_DAY_KEY))
        .select(
            "ts_code",
            lag("day_after").over(contract_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            "fut_code",
            (col("day_no") - lag("day_no").over(contract_window) - 1).alias(
                "n_missing"
            ),
            lag("close").over(contract_window).alias("close_before"),
            col("close").alias("close_after"),
        )
        .filter(col("n_missing") > 0)
    )
