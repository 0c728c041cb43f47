"""Debt issuance and yield analytics based on auction results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    grouping_id,
    lag,
    lit,
    months_between,
    regexp_extract,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from marketlens.functions.bonds import implied_yield, maturity_date, term_years
from marketlens.functions.columns import sum_or_zero, weighted_mean
from marketlens.operators.auctions.history import AUCTION_KEY, get_latest_records

NOMINAL_TYPES = ("Bill", "Note", "Bond")
COUPON_TYPES = ("Note", "Bond", "TIPS")

SECURITY_KEY = ("feed", "issuer", "type", "cusip")
SECURITY_COLUMNS = (
    "term",
    "reopening",
    "auction_date",
    "issue_date",
    "offering_amount",
    "high_yield",
    "high_price",
)


def build_yield_curve(results: DataFrame) -> DataFrame:
    """Return the latest nominal auction yield per snapshot and term, with the term in years."""
    latest = F.max(
        struct("auction_date", "request_type", "position", "cusip", "high_yield")
    )
    return (
        results.filter(col("type").isin(*NOMINAL_TYPES))
        .dropna(subset=["high_yield", "auction_date"])
        .groupBy("issuer", "version", "term")
        .agg(latest.alias("latest"))
        .withColumn("term_years", term_years("term"))
        .filter(col("term_years") > 0)
        .select("*", "latest.cusip", "latest.auction_date", "latest.high_yield")
        .drop("latest")
    )


def build_issuance_rollup(results: DataFrame) -> DataFrame:
    """Aggregate issuance by issuer, type and month with subtotals, counting each auction once.

    ``level`` is the number of dimensions that a row is grouped by.
    """
    amount = col("offering_amount")
    dimensions = ("issuer", "type", "issue_month")
    level = len(dimensions) - bit_count(grouping_id())
    return (
        get_latest_records(results, ["type", "offering_amount", "high_yield"])
        .withColumn("issue_month", trunc(col("issue_date").cast("date"), "month"))
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            count("*").alias("n_auctions"),
            sum_or_zero(amount).alias("total_amount"),
            weighted_mean("high_yield", when(amount > 0, amount)).alias("mean_yield"),
        )
        .select("level", *dimensions, "n_auctions", "total_amount", "mean_yield")
    )


def build_reopening_history(results: DataFrame) -> DataFrame:
    """Return auctions of securities sold more than once, with cumulative amount and yield change."""
    security_window = Window.partitionBy("issuer", "cusip")
    ordered_window = security_window.orderBy("issue_date")
    return (
        get_latest_records(results, ["term", "offering_amount", "high_yield"])
        .withColumn("n_sales", count("*").over(security_window))
        .filter(col("n_sales") > 1)
        .select(
            *AUCTION_KEY,
            row_number().over(ordered_window).alias("sale_no"),
            "term",
            "offering_amount",
            F.sum(coalesce("offering_amount", lit(0)))
            .over(ordered_window)
            .alias("cum_amount"),
            "high_yield",
            (col("high_yield") - lag("high_yield").over(ordered_window)).alias(
                "yield_change"
            ),
        )
    )


def compute_implied_yields(results: DataFrame, max_years: int = 100) -> DataFrame:
    """Compute the yield implied by price and coupon for each auction with a whole-year term."""
    value_columns = ("interest_rate", "high_price", "high_yield")
    years = regexp_extract("term", r"\A(\d+)-Year\z", 1).try_cast("int")
    return (
        get_latest_records(results, ["type", "term", *value_columns])
        .withColumn("years", years)
        .filter(col("type").isin(*COUPON_TYPES) & col("years").between(1, max_years))
        .filter((col("interest_rate") >= 0) & (col("high_price") > 0))
        .select(*AUCTION_KEY, "years", *value_columns)
        .withColumn(
            "implied_yield", implied_yield("high_price", "interest_rate", "years")
        )
    )


def compute_debt_service(results: DataFrame, max_years: int = 100) -> DataFrame:
    """Compute each issuer's monthly principal and coupon payments and its remaining principal.

    Coupons are scheduled every six months back from the maturity month, stopping short of the
    issue month. Floating rates and inflation are not projected.
    """
    amount = col("offering_amount")
    rate = col("interest_rate")
    months_to_maturity = col("months_ahead")
    issue_month = trunc(col("issue_date").cast("date"), "month")
    term_months = months_between("last_month", issue_month).cast("int")
    max_offset = when(rate > 0, greatest(term_months - 1, lit(0))).otherwise(0)
    future_window = (
        Window.partitionBy("issuer")
        .orderBy(desc("pay_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_latest_records(results, ["term", "offering_amount", "interest_rate"])
        .withColumn("years", term_years("term"))
        .filter((amount > 0) & (col("years") > 0) & (col("years") <= max_years))
        .withColumn("last_month", trunc(maturity_date("issue_date", "term"), "month"))
        .withColumn("months_ahead", explode(sequence(lit(0), max_offset, lit(6))))
        .groupBy(
            "issuer", add_months("last_month", -months_to_maturity).alias("pay_month")
        )
        .agg(
            count("*").alias("n_auctions"),
            sum_or_zero(when(months_to_maturity == 0, amount)).alias("principal"),
            F.sum(when(rate > 0, amount * rate / 200).otherwise(0.0)).alias("interest"),
        )
        .withColumn(
            "remaining_principal", zeroifnull(F.sum("principal").over(future_window))
        )
    )


def prepare_security_updates(records: DataFrame) -> DataFrame:
    """Drop records with a null type or CUSIP and add ``first_version`` for :func:`merge_sightings`."""
    return records.dropna(subset=["type", "cusip"]).withColumn(
        "first_version", col("version")
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest record per feed and security, with the version it first appeared in."""
    order_columns = ("version", "issue_date", "request_type", "position")
    record = struct(*dict.fromkeys((*order_columns, *SECURITY_COLUMNS)))
    return (
        sightings.groupBy(*SECURITY_KEY)
        .agg(
            F.max(record).alias("latest"), F.min("first_version").alias("first_version")
        )
        .select(*SECURITY_KEY, "first_version", "latest.*")
    )
