"""Change tracking across auction snapshots.

An auction is keyed by issuer, CUSIP and issue date, because a reopening reuses the CUSIP of the
original issue.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from marketlens.functions.temporal import timestamp_ntz_literal
from marketlens.operators.auctions.feed import RESULT_COLUMNS
from marketlens.operators.auctions.records import (
    get_accepted_responses,
    explode_records,
)
from marketlens.operators.ordered import latest, with_preceding_aggregates
from marketlens.sources.workspace import materialize

AUCTION_KEY = ("issuer", "cusip", "issue_date")
_CALENDAR_VALUE_COLUMNS = ("offering_amount", "auction_date")
CALENDAR_COLUMNS = ("cusip", "issue_date", *_CALENDAR_VALUE_COLUMNS)


def drop_null_auction_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null in any auction key column."""
    return records.dropna(subset=list(AUCTION_KEY))


def _recency_struct(*columns: str) -> Column:
    """Wrap ``columns`` in a struct that sorts the latest record last."""
    return struct("version", "request_type", "position", *columns)


def get_latest_records(
    records: DataFrame, columns: Sequence[str], per: Sequence[str] = AUCTION_KEY
) -> DataFrame:
    """Deduplicate on the ``per`` key, taking all ``columns`` from the latest record."""
    latest_records = (
        drop_null_auction_keys(records)
        .groupBy(*per)
        .agg(F.max(_recency_struct(*columns)).alias("newest"))
    )
    return latest_records.select(*per, *(f"newest.{name}" for name in columns))


def build_change_history(results: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per auction and interval of unchanged results.

    A version that omits the auction neither closes nor splits an interval. Intervals are merged
    within each day first, to avoid skew on the auction key for frequently polled issuers.
    """
    intervals = get_latest_records(
        results, RESULT_COLUMNS, per=(*AUCTION_KEY, "version")
    ).withColumns(
        {
            "valid_from": col("version"),
            "last_seen": col("version"),
            "n_versions": lit(1),
        }
    )
    by_day = intervals.withColumn("day", col("version").cast("date"))
    next_start = lead("valid_from").over(
        Window.partitionBy(*AUCTION_KEY).orderBy("valid_from")
    )
    return (
        _merge_unchanged_intervals(
            _merge_unchanged_intervals(by_day, (*AUCTION_KEY, "day")), AUCTION_KEY
        )
        .withColumn("valid_to", next_start)
        .select(
            *AUCTION_KEY,
            "valid_from",
            "valid_to",
            "last_seen",
            "n_versions",
            *RESULT_COLUMNS,
        )
    )


def _merge_unchanged_intervals(
    intervals: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Merge consecutive intervals with identical results."""
    window = Window.partitionBy(*partition_columns).orderBy("valid_from")
    state = struct(*RESULT_COLUMNS)
    return (
        intervals.withColumn("changed", ~state.eqNullSafe(lag(state).over(window)))
        .withColumn("stretch", count_if("changed").over(window))
        .groupBy(*partition_columns, "stretch", *RESULT_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_versions").alias("n_versions"),
        )
    )


def get_results_as_of(results: DataFrame, cutoff: datetime | Column) -> DataFrame:
    """Return each auction's yield and price as of ``cutoff``, flagging those revised since."""
    cutoff = timestamp_ntz_literal(cutoff) if isinstance(cutoff, datetime) else cutoff
    record = _recency_struct("high_yield", "high_price")
    at_cutoff = col("then")
    current = col("now")
    same_yield = at_cutoff["high_yield"].eqNullSafe(current["high_yield"])
    same_price = at_cutoff["high_price"].eqNullSafe(current["high_price"])
    return (
        drop_null_auction_keys(results)
        .withColumn("was_known", col("version") <= cutoff)
        .groupBy(*AUCTION_KEY)
        .agg(
            F.max(when(col("was_known"), record)).alias("then"),
            F.max(record).alias("now"),
        )
        .filter(at_cutoff.isNotNull())
        .select(
            *AUCTION_KEY,
            "then.version",
            "then.high_yield",
            "then.high_price",
            current["high_yield"].alias("high_yield_now"),
            current["high_price"].alias("high_price_now"),
            (~(same_yield & same_price)).alias("revised"),
        )
    )


def detect_calendar_changes(runs: DataFrame) -> DataFrame:
    """Return the upcoming auctions added, removed, resized or rescheduled in each accepted run.

    Expects audited runs whose records include ``CALENDAR_COLUMNS``. Consecutive runs are compared
    even if one of them has an empty calendar.
    """
    calendars = materialize(
        get_accepted_responses(runs).filter(col("feed") == "upcoming")
    )
    version_key = (*AUCTION_KEY, "version")
    listings = get_latest_records(
        explode_records(calendars), _CALENDAR_VALUE_COLUMNS, version_key
    ).select(
        *AUCTION_KEY,
        col("version").alias("listed_in"),
        struct(*_CALENDAR_VALUE_COLUMNS).alias("terms"),
    )

    # Pair each version with its predecessor to form the new and old sides of the diff.
    versions = calendars.select("issuer", "version")
    aggregates = {"prev_version": latest("version")}
    diff_sides = (
        with_preceding_aggregates(
            versions, ["issuer"], aggregates, order=["version"], distinct=True
        )
        .filter(col("prev_version").isNotNull())
        .withColumn("listed_in", explode(array("prev_version", "version")))
    )
    is_new = col("listed_in") == col("version")
    terms = col("terms")
    old = col("old")
    new = col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        listings.join(diff_sides, ["issuer", "listed_in"])
        .groupBy("issuer", "version", "cusip", "issue_date", "prev_version")
        .agg(
            F.max(when(~is_new, terms)).alias("old"),
            F.max(when(is_new, terms)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change": change_type,
                "old_amount": old["offering_amount"],
                "new_amount": new["offering_amount"],
                "old_auction_date": old["auction_date"],
                "new_auction_date": new["auction_date"],
            }
        )
        .drop("old", "new")
    )


def match_announcements(runs: DataFrame) -> DataFrame:
    """Reconcile calendar announcements with auction results.

    Each auction is classified as ``held``, ``unannounced``, ``pending`` or ``vanished`` (removed
    from the calendar without a result). Expects audited runs whose records include CUSIP, issue
    date, amount and yield.
    """
    latest_runs = (
        runs.filter("accepted")
        .groupBy("issuer")
        .agg(F.max("fetched_at").alias("latest"))
    )
    is_upcoming = col("feed") == "upcoming"
    version = col("version")
    has_announced_amount = is_upcoming & col("offering_amount").isNotNull()
    record = _recency_struct("offering_amount", "high_yield")
    status = (
        when(isnull("first_announced"), "unannounced")
        .when(isnotnull("first_result"), "held")
        .when(col("last_seen") == col("latest"), "pending")
        .otherwise("vanished")
    )
    return (
        drop_null_auction_keys(explode_records(get_accepted_responses(runs)))
        .groupBy(*AUCTION_KEY)
        .agg(
            F.min(when(is_upcoming, version)).alias("first_announced"),
            F.min(when(~is_upcoming, version)).alias("first_result"),
            F.max(version).alias("last_seen"),
            F.min(when(has_announced_amount, record)).alias("announcement"),
            F.max(when(~is_upcoming, record)).alias("result"),
        )
        .join(latest_runs, "issuer")
        .select(
            *AUCTION_KEY,
            status.alias("status"),
            "first_announced",
            "first_result",
            col("announcement.offering_amount").alias("announced_amount"),
            col("result.offering_amount").alias("final_amount"),
            "result.high_yield",
        )
    )


def compute_daily_coverage(runs: DataFrame, end_date: Column) -> DataFrame:
    """Return each issuer's daily run status from its first run through ``end_date``.

    ``version`` is the latest accepted run as of that day, and ``stale_days`` is its age.
    """
    daily_runs = runs.groupBy(
        "issuer", col("fetched_at").cast("date").alias("day")
    ).agg(
        count("*").alias("n_runs"),
        count_if("accepted").alias("n_accepted"),
        F.max(when(col("accepted"), col("fetched_at"))).alias("version"),
    )
    issuer_window = Window.partitionBy("issuer").orderBy("day")
    has_run = col("run_date") == col("day")
    status = (
        when(~has_run, "missed").when(col("n_accepted") > 0, "ok").otherwise("failed")
    )
    return (
        daily_runs.withColumn("version", F.max("version").over(issuer_window))
        .withColumn("until", date_sub(lead("day").over(issuer_window), 1))
        .withColumn("until", coalesce("until", end_date))
        .withColumn("offset", explode(sequence(lit(0), datediff("until", "day"))))
        .withColumn("run_date", date_add("day", "offset"))
        .select(
            "issuer",
            "run_date",
            *(
                when(has_run, col(name)).otherwise(0).alias(name)
                for name in ("n_runs", "n_accepted")
            ),
            status.alias("status"),
            "version",
            datediff("run_date", col("version").cast("date")).alias("stale_days"),
        )
    )
