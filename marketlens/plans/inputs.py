"""Preprocessed inputs shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.auctions.records import (
    get_accepted_records,
    audit_runs,
    validate_responses,
)
from marketlens.operators.futures.panel import (
    contract_panel,
    filter_dated_contracts,
    latest_prices,
)
from marketlens.operators.ticks.returns import compute_bucket_returns
from marketlens.sources.inputs import read_documents, read_table


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes and compute five-minute mid-price returns per symbol."""
    return compute_bucket_returns(read_table(spark, data_dir, "quotes"))


def read_futures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the contracts and raw daily prices."""
    return read_table(spark, data_dir, "contracts"), read_table(
        spark, data_dir, "daily_prices"
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each daily price for contracts with a product and an expiry."""
    contracts, prices = read_futures(spark, data_dir)
    return filter_dated_contracts(contract_panel(contracts, latest_prices(prices)))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved auction feed responses."""
    return read_documents(spark, data_dir, "responses")


def read_runs(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Audit auction feed runs, parsing record ``columns`` and keeping the ``carry`` response fields."""
    return audit_runs(
        validate_responses(read_responses(spark, data_dir), columns), carry
    )


def read_results(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read auction results from accepted runs, with CUSIP, issue date and ``columns``."""
    responses = read_responses(spark, data_dir)
    return get_accepted_records(
        responses, ("cusip", "issue_date", *columns), feeds=["auctioned"]
    )
