"""Queries over the ``responses`` table, the archive of the auction feeds."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from marketlens.jobs.auctions import ingest_auctions, snapshot_table, upsert_securities
from marketlens.operators.auctions import fields, history, issuance, records, validation
from marketlens.operators.auctions.feed import VALIDATION_PATTERNS, RESULT_COLUMNS
from marketlens.plans.inputs import read_responses, read_results, read_runs
from marketlens.sources.archive import split_into_batches
from marketlens.sources.inputs import read_table
from marketlens.sources.store import publish_table
from marketlens.sources.workspace import resolve_output_dir

DEFAULT_LOOK_BACK = timedelta(days=7)


def ingest_auction_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each archived run and append its results to the ``auctioned`` table."""
    return _ingest_feed(spark, data_dir, out_dir, "auctioned")


def ingest_upcoming_auctions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each archived run and append its announcements to the ``upcoming`` table."""
    return _ingest_feed(spark, data_dir, out_dir, "upcoming")


def auction_current_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all runs, in batches, into a table with the latest record for each security."""
    out_dir = resolve_output_dir(spark, out_dir)
    for responses in split_into_batches(read_responses(spark, data_dir), "fetched_at"):
        securities = upsert_securities(responses, out_dir)
    return securities.select(
        *issuance.SECURITY_KEY, "version", "first_version", *issuance.SECURITY_COLUMNS
    )


def auction_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's completeness, statuses, JSON, terms and CUSIPs, and report the result."""
    return read_runs(spark, data_dir).drop("responses", "reason")


def auction_invalid_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the terms and CUSIPs that fail run validation, each with its source record."""
    parsed = records.parse_auction_json(
        read_responses(spark, data_dir), tuple(VALIDATION_PATTERNS)
    )
    return publish_table(validation.invalid_values(parsed), out_dir, "invalid_values")


def auction_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted records of the five security types, limiting results to the last 720 days."""
    columns = ["type", "term", "cusip", "auction_date"]
    return records.filter_auction_scope(
        records.get_accepted_records(read_responses(spark, data_dir), columns)
    )


def auction_record_blobs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each record with its record-level JSON and the optional fields extracted from it."""
    record_blobs = records.get_accepted_records(
        read_responses(spark, data_dir), ["cusip"], blob="record"
    )
    return publish_table(
        fields.with_extra_fields(record_blobs), out_dir, "record_blobs"
    )


def auction_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities listed more than once in a snapshot: reopenings, conflicts and duplicates."""
    accepted_records = records.get_accepted_records(
        read_responses(spark, data_dir), validation.KEY_CHECK_COLUMNS
    )
    return validation.key_violations(accepted_records)


def auction_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per period in which an auction's results were unchanged (SCD Type 2)."""
    periods = history.build_change_history(
        read_results(spark, data_dir, *RESULT_COLUMNS)
    )
    return publish_table(periods, out_dir, "auction_history")


def upcoming_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the changes to the auction calendar in each run."""
    runs = read_runs(spark, data_dir, history.CALENDAR_COLUMNS, ["records"])
    return history.detect_calendar_changes(runs)


def auction_results_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Return current results and those as of ``cutoff`` (default: a week before the last run)."""
    as_of_time = cutoff or _get_latest_fetch_time(spark, data_dir) - lit(
        DEFAULT_LOOK_BACK
    )
    return history.get_results_as_of(
        read_results(spark, data_dir, "high_yield", "high_price"), as_of_time
    )


def auction_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data staleness and whether the daily job ran and succeeded, per issuer and day."""
    end_date = _get_latest_fetch_time(spark, data_dir).cast("date")
    return history.compute_daily_coverage(read_runs(spark, data_dir), end_date)


def announced_vs_auctioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile announcements with results: held, pending, dropped or unannounced auctions."""
    columns = ["issue_date", "offering_amount", "high_yield"]
    return history.match_announcements(read_runs(spark, data_dir, columns, ["records"]))


def auction_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's yield curve from the latest auction yield for each term."""
    results = read_results(
        spark, data_dir, "type", "term", "auction_date", "high_yield"
    )
    return issuance.build_yield_curve(results)


def issuance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debt issuance by issuer, type and month, with subtotals."""
    results = read_results(spark, data_dir, "type", "offering_amount", "high_yield")
    return issuance.build_issuance_rollup(results)


def reopening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reopened security's auctions, with the cumulative amount and yield change."""
    results = read_results(spark, data_dir, "term", "offering_amount", "high_yield")
    return issuance.build_reopening_history(results)


def auction_implied_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute note and bond yields from price and coupon to validate the reported yields."""
    columns = ("type", "term", "interest_rate", "high_price", "high_yield")
    return issuance.compute_implied_yields(read_results(spark, data_dir, *columns))


def debt_service_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal and coupon interest due per issuer and month."""
    results = read_results(spark, data_dir, "term", "offering_amount", "interest_rate")
    return issuance.compute_debt_service(results)


def auction_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each feed's JSON fields and when they are added, removed or retyped."""
    runs = read_runs(spark, data_dir, carry=["body"])
    return fields.detect_schema_drift(records.get_accepted_responses(runs))


def _ingest_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: str
) -> DataFrame:
    """Ingest one feed and return its stored table, with each blob replaced by its length."""
    out_dir = resolve_output_dir(spark, out_dir)
    ingest_auctions(read_responses(spark, data_dir), out_dir, feeds=(feed,))
    snapshots = snapshot_table(spark, out_dir, feed).read()
    return snapshots.withColumn("blob_chars", length("blob")).drop("blob")


def _get_latest_fetch_time(spark: SparkSession, data_dir: str) -> Column:
    return read_table(spark, data_dir, "responses").agg(F.max("fetched_at")).scalar()
