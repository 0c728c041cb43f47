"""Tick filters and grouping keys shared by the analyses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from marketlens.functions.temporal import BAR_WIDTH, bucket_end
from marketlens.operators.frames import replace_nan_with_null

TRADE_VALUE_COLUMNS = ("price", "volume")
QUOTE_VALUE_COLUMNS = ("bid_price", "bid_size", "ask_price", "ask_size")

SESSION_KEY = ("symbol", "session_date")
BUCKET_KEY = ("symbol", "bucket_end")


def with_session(ticks: DataFrame) -> DataFrame:
    """Replace NaN with null and add each tick's date as ``session_date``."""
    return replace_nan_with_null(ticks).withColumn(
        "session_date", col("time").cast("date")
    )


def filter_timestamped(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null timestamp."""
    return with_session(ticks.filter(col("time").isNotNull()))


def filter_missing_timestamp(ticks: DataFrame) -> DataFrame:
    """Return ticks with a null timestamp, which cannot be assigned to a session or bucket."""
    return with_session(ticks.filter(col("time").isNull()))


def time_bucket(ticks: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Add the exclusive ``bucket_end`` of each timestamped tick: 09:35:00 maps to 09:40."""
    return ticks.withColumn("bucket_end", bucket_end("time", width))


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return timestamped trades with a positive price."""
    return filter_timestamped(trades.filter((col("price") > 0) & ~isnan("price")))


def regular_trades(trades: DataFrame) -> DataFrame:
    """Return timestamped trades with a positive price and volume.

    This excludes cancellations. Duplicates are kept.
    """
    return filter_priced_trades(trades).filter(col("volume") > 0)


def sound_quotes(quotes: DataFrame) -> DataFrame:
    """Return valid quotes: timestamped, two-sided, positive and uncrossed. Duplicates are kept."""
    bid, ask = col("bid_price"), col("ask_price")
    return filter_timestamped(quotes.filter((bid > 0) & (bid <= ask) & ~isnan(ask)))
