"""Intermediate steps of the three main jobs, exposed as separate tables for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from marketlens.functions import columns, parsing, temporal
from marketlens.jobs import auctions as auction_jobs
from marketlens.operators import frames
from marketlens.operators.auctions import records, validation
from marketlens.operators.futures import (
    adjustment,
    by_activity,
    by_expiry,
    panel,
    series,
)
from marketlens.operators.futures.panel import PRICE_KEY
from marketlens.operators.ticks import bars, direction, flow, selection, tape
from marketlens.plans.inputs import read_panel, read_responses, read_runs
from marketlens.sources.csv_files import parse_lines
from marketlens.sources.inputs import read_documents, read_table, read_ticks
from marketlens.sources.vendor_files import extract_archived_lines
from marketlens.sources.workspace import resolve_output_dir

_TRADE = ("seq", "symbol", "time", "price", "volume")
_ACTIVE_LABELS = series.build_series_labels(kinds="v")


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped trade with the end time of its five-minute bucket."""
    return selection.time_bucket(
        frames.replace_nan_with_null(read_table(spark, data_dir, "trades"))
    )


def ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low and close of each bucket with a trade."""
    return bars.compute_ohlc(read_table(spark, data_dir, "trades"))


def bar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume of each bucket with a trade."""
    return bars.compute_bar_volume(read_table(spark, data_dir, "trades"))


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price of each bucket with a trade."""
    return bars.vwap(read_table(spark, data_dir, "trades"))


def twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted average price of each bucket with a trade."""
    return bars.twap(read_table(spark, data_dir, "trades"))


def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null trade prices in each bucket with a trade."""
    return bars.trade_count(read_table(spark, data_dir, "trades"))


def last_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing quote of each bucket with a quote."""
    return bars.last_quote(read_table(spark, data_dir, "quotes"))


def quote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bids in each bucket with a quote."""
    return bars.quote_count(read_table(spark, data_dir, "quotes"))


def join_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trade bars and quote bars without filling empty buckets."""
    trades, quotes = read_ticks(spark, data_dir)
    return bars.join_bars(bars.trade_bars(trades), bars.build_quote_bars(quotes))


def fill_empty_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill trade bars with the empty buckets between each session's first and last trade."""
    return bars.fill_empty_buckets(
        bars.trade_bars(read_table(spark, data_dir, "trades"))
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null volume and counts in the joined bars with 0 where a feed has no ticks."""
    return frames.fill_defaults(
        join_bars(spark, data_dir), {"volume": 0, "n_trd": 0, "n_quo": 0}
    )


def build_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union timestamped trades and quotes into one table, tagged by type."""
    return tape.build_tape(*read_ticks(spark, data_dir))


def mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mid price of each quote, or null for one-sided quotes."""
    quotes = frames.replace_nan_with_null(read_table(spark, data_dir, "quotes"))
    return quotes.select(
        "seq", "symbol", "time", columns.mid_price().alias("mid_price")
    )


def prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the session's last bid and ask to each distinct trade, forward-filled across buckets."""
    trades_with_quotes = direction.with_prevailing_quote(
        *read_ticks(spark, data_dir), carry_quotes=True
    )
    return trades_with_quotes.select(
        *_TRADE, "session_date", "last_bid_price", "last_ask_price"
    )


def classified_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trades used in the liquidity flow, with their direction."""
    classified_df = direction.filter_classified_trades(
        _read_trades_with_direction(spark, data_dir)
    )
    return classified_df.select(*_TRADE, "bucket_end", "direction")


def liquidity_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidity added by displayed quotes."""
    return flow.compute_liquidity_added(read_table(spark, data_dir, "quotes"))


def liquidity_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidity taken by trades."""
    return flow.compute_liquidity_taken(_read_trades_with_direction(spark, data_dir))


def order_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each product's prices, ordered by date and expiry."""
    return panel.order_panel(_read_futures_curve(spark, data_dir))


def days_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar days to expiry for each price row."""
    days_col = temporal.days_to_expiry().alias("days_to_expiry")
    return read_panel(spark, data_dir).select(*PRICE_KEY, days_col)


def front_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the earliest-expiring contract per product and day."""
    return by_expiry.select_front_contract(read_panel(spark, data_dir))


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of front-contract days to expiry per product."""
    return by_expiry.compute_gap_stats(front_contract(spark, data_dir))


def drop_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the front contracts for dates that pass the expiry-gap outlier filter."""
    return by_expiry.drop_gap_outliers(front_contract(spark, data_dir))


def keep_front_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prices for dates that pass the expiry-gap outlier filter."""
    valid_front_contracts = drop_gap_outliers(spark, data_dir)
    return by_expiry.filter_to_front_dates(
        _read_futures_curve(spark, data_dir), valid_front_contracts
    )


def spread_front_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the expiry month and days to expiry of the day's front contract to each price row."""
    return by_expiry.with_front_month(_read_futures_curve(spark, data_dir))


def month_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price row's expiry month offset from the day's front contract, modulo 12."""
    offset_col = temporal.month_offset("delist_date", "front_month").alias(
        "month_offset"
    )
    return spread_front_month(spark, data_dir).select(*PRICE_KEY, offset_col)


def label_calendar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and label the ``c1`` to ``c3`` contracts for each day."""
    return by_expiry.label_calendar_series(read_panel(spark, data_dir))


def most_active_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the contract with the largest open interest per product and day."""
    return by_activity.select_most_active_contract(read_panel(spark, data_dir))


def spread_expiry_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract that has open interest, with the day's earliest eligible expiry."""
    return by_activity.with_expiry_floor(_read_futures_curve(spark, data_dir))


def rank_by_open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and label the ``v1`` to ``v3`` contracts for each day."""
    return by_activity.rank_by_open_interest(read_panel(spark, data_dir))


def attach_series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each price row with the most-active series that uses it, if any."""
    ranked_contracts = rank_by_open_interest(spark, data_dir)
    return by_activity.attach_series_label(
        _read_futures_curve(spark, data_dir), ranked_contracts
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill contracts and prices in the unadjusted most-active series."""
    return adjustment.forward_fill(
        rank_by_open_interest(spark, data_dir), _ACTIVE_LABELS
    )


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the unadjusted prices of the most-active series to one column per series."""
    return series.pivot_series(
        forward_fill(spark, data_dir), {"px": "px"}, _ACTIVE_LABELS
    )


def roll_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rolls in the forward-filled most-active series."""
    return adjustment.with_roll_flags(forward_fill(spark, data_dir))


def pre_roll_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each roll and the row preceding it in the most-active series."""
    return adjustment.with_pre_roll_flags(roll_flags(spark, data_dir))


def roll_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each roll's adjustment ratio to the most-active series."""
    return adjustment.with_roll_ratio(pre_roll_flags(spark, data_dir))


def reverse_cumprod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reverse cumulative product of the roll ratios to the most-active series."""
    return adjustment.with_reverse_cumprod(roll_ratio(spark, data_dir))


def adjustment_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjustment factor for each price in the most-active series."""
    factors = adjustment.with_adjustment_factor(roll_ratio(spark, data_dir))
    return factors.select(*adjustment.SERIES_KEY, "mult")


def back_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust the most-active series for the price gap at each roll."""
    return adjustment.back_adjust(forward_fill(spark, data_dir), method="roll_gap")


def parse_tick_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed time for each data row in the trade files."""
    raw_df = _read_raw_column(spark, data_dir, "tick_files", "trade", "time")
    return raw_df.withColumn("time", parsing.parse_tick_time("text"))


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for each data row in the price files."""
    raw_df = _read_raw_column(spark, data_dir, "futures_files", "price", "trade_date")
    return raw_df.withColumn("trade_date", parsing.parse_compact_date("text"))


def parse_auction_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed responses into typed records, including those from rejected runs."""
    return records.parse_auction_json(read_responses(spark, data_dir))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses whose status or body causes their run to be rejected."""
    return validation.failed_responses(read_responses(spark, data_dir))


def validate_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose invalid term causes their run to be rejected."""
    return _find_invalid_values(spark, data_dir, "term")


def validate_cusip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose invalid CUSIP causes their run to be rejected."""
    return _find_invalid_values(spark, data_dir, "cusip")


def stamp_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted responses with their versions and record counts."""
    accepted_responses = records.get_accepted_responses(read_runs(spark, data_dir))
    return accepted_responses.select(
        "issuer", "version", "feed", "request_type", "n_records"
    )


def attach_blob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted record with the SHA-256 digest of its stored response text."""
    runs = read_runs(spark, data_dir, carry=["records", "body"])
    responses_with_blob = records.attach_blob(records.get_accepted_responses(runs))
    hashed_df = responses_with_blob.withColumn("blob_sha256", sha2("blob", 256))
    return records.explode_records(hashed_df).select(
        "issuer", "version", "feed", "request_type", "position", "cusip", "blob_sha256"
    )


def project_auction_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows, including blobs, that a load would append to the ``upcoming`` table."""
    responses = read_responses(spark, data_dir)
    accepted_records = records.get_accepted_records(
        responses, feeds=["upcoming"], blob="response"
    )
    return records.project_auction_columns(accepted_records, "upcoming")


def ingest_auctions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both snapshot tables, and return the report of accepted and rejected runs."""
    responses = read_responses(spark, data_dir)
    return auction_jobs.ingest_auctions(responses, resolve_output_dir(spark, out_dir))


def _read_trades_with_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return direction.with_trade_direction(
        direction.with_prevailing_quote(*read_ticks(spark, data_dir))
    )


def _read_futures_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, data_dir).select(
        *panel.PRODUCT_DAY_KEY, "ts_code", "delist_date", "close", "oi"
    )


def _read_raw_column(
    spark: SparkSession, data_dir: str, archive: str, kind: str, name: str
) -> DataFrame:
    layout = {name: columns.as_column}
    lines = extract_archived_lines(
        read_documents(spark, data_dir, archive), kind, layout
    )
    data_lines = parse_lines(lines, layout).filter(col("row_no") > 0)
    return data_lines.select("file_id", "row_no", col(name).alias("text"))


def _find_invalid_values(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    parsed_records = records.parse_auction_json(
        read_responses(spark, data_dir), [field]
    )
    return validation.invalid_values(parsed_records, [field])
