"""Queries over the ``tick_files`` and ``futures_files`` tables, the archives of delivered CSVs.

The load queries restore archived files to a directory and run the same jobs as for a new delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs import futures, ticks
from marketlens.operators.ticks.flow import with_flow_totals
from marketlens.operators.ticks.revisions import diff_bars
from marketlens.operators.ticks.selection import SESSION_KEY
from marketlens.sources.archive import restore_files
from marketlens.sources.inputs import read_documents
from marketlens.sources.vendor_files import (
    FUTURES_KINDS,
    LAYOUTS,
    TICK_KINDS,
    audit_tick_archive,
)
from marketlens.sources.workspace import resolve_output_dir


def tick_files_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full tick job on the CSV files and return the bars with their order flow totals."""
    delivery_dir = _restore_archive(spark, data_dir, "tick_files", TICK_KINDS)
    return with_flow_totals(
        *ticks.run_tick_job(spark, delivery_dir, resolve_output_dir(spark, out_dir))
    )


def tick_files_redelivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each session's initial files, apply the redeliveries, and return a per-bar diff."""
    out_dir = resolve_output_dir(spark, out_dir)
    archive_df = read_documents(spark, data_dir, "tick_files")
    first_file_ids = archive_df.groupBy(*SESSION_KEY, "kind").agg(
        F.min("file_id").alias("file_id")
    )
    initial_dir, redelivery_dir = (
        restore_files(archive_df.join(first_file_ids, "file_id", join_type), TICK_KINDS)
        for join_type in ("left_semi", "left_anti")
    )
    bars_before = with_flow_totals(*ticks.run_tick_job(spark, initial_dir, out_dir))
    affected_sessions = ticks.apply_tick_delivery(spark, redelivery_dir, out_dir)
    bars_after = with_flow_totals(*ticks.read_bars_and_flow(spark, out_dir))
    return diff_bars(
        bars_before,
        bars_after,
        affected_sessions,
        ("close", "volume", "n_quo", "n_prices"),
    )


def futures_files_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 3
) -> DataFrame:
    """Run the full futures job on the CSV files; return nearest-expiry and most-active series."""
    delivery_dir = _restore_archive(spark, data_dir, "futures_files", FUTURES_KINDS)
    return futures.run_futures_job(
        spark, delivery_dir, resolve_output_dir(spark, out_dir), n
    )


def load_trade_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the trade files into a typed table, preserving row order and quarantining bad files."""
    return _load_ticks(spark, data_dir, out_dir, "trade")


def load_quote_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the quote files into a typed table, preserving row order and quarantining bad files."""
    return _load_ticks(spark, data_dir, out_dir, "quote")


def load_contract_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the contract files into a typed table, keeping the latest record per contract."""
    delivery_dir = _restore_archive(spark, data_dir, "futures_files", ["ref"])
    contracts = futures.load_contract_files(
        spark, f"{delivery_dir}/ref", resolve_output_dir(spark, out_dir)
    )
    return contracts.select(*LAYOUTS["ref"], "file_id")


def load_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the overlapping price files into a typed table, deduplicated by contract and date."""
    delivery_dir = _restore_archive(spark, data_dir, "futures_files", ["price"])
    prices = futures.load_price_files(
        spark, f"{delivery_dir}/price", resolve_output_dir(spark, out_dir)
    )
    return prices.select(*LAYOUTS["price"], "file_id")


def tick_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tick file's status (loaded, replaced or rejected) and first invalid row."""
    return audit_tick_archive(read_documents(spark, data_dir, "tick_files")).select(
        "file_id",
        *SESSION_KEY,
        "kind",
        "status",
        "n_rows",
        "n_bad_rows",
        "first_bad_row",
    )


def _restore_archive(
    spark: SparkSession, data_dir: str, archive: str, kinds: Sequence[str]
) -> str:
    return restore_files(read_documents(spark, data_dir, archive), kinds)


def _load_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str
) -> DataFrame:
    out_dir = resolve_output_dir(spark, out_dir)
    delivery_dir = _restore_archive(spark, data_dir, "tick_files", [kind])
    ticks.load_tick_files(spark, f"{delivery_dir}/{kind}", out_dir, kind)
    return ticks.tick_table(spark, out_dir, kind).read().drop("session_date")
