"""Strict string parsers that return null for malformed input and never raise.

Spark's casts trim whitespace and accept values such as ``1d``, ``Infinity`` or a bare year, so
every cast here is guarded by a regex.
"""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    lit,
    replace,
    try_url_decode,
    when,
)

from marketlens.functions.columns import ColumnOrName, as_column

# Formats used by the vendor files and auction feeds.
DECIMAL_PATTERN = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
INTEGER_PATTERN = r"[-+]?\d+"
TIME_OF_DAY_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}"
COMPACT_DATE_PATTERN = r"(?!0000)\d{8}"
ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?Z?)?)?"

# Default date for time-of-day values whose session date is unknown.
PLACEHOLDER_DATE = date(1900, 1, 1)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(matches_fully(text, pattern), as_column(text).try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Values that overflow are treated as malformed."""
    number = as_column(text).try_cast("double")
    return when(
        (F.abs(number) < math.inf) & matches_fully(text, DECIMAL_PATTERN), number
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an integer in decimal or scientific notation, such as ``75000000000`` or ``7.5E10``."""
    number = _cast_if_matches(text, DECIMAL_PATTERN, "decimal(38,18)")
    return when(number == floor(number), number.try_cast("bigint"))


def parse_tick_time(
    text: ColumnOrName, day: Column | date = PLACEHOLDER_DATE
) -> Column:
    """Parse a time of day such as ``9:30:00.123`` as a timestamp on ``day``."""
    timestamp_str = concat(lit(day).cast("string"), lit(" "), as_column(text))
    return when(
        matches_fully(text, TIME_OF_DAY_PATTERN),
        timestamp_str.try_cast("timestamp_ntz"),
    )


def parse_compact_date(value: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format, such as ``20240119``."""
    text = as_column(value).cast("string")
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(matches_fully(text, COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp such as ``2024-03-07T00:00:00``."""
    return _cast_if_matches(text, ISO_TIMESTAMP_PATTERN, "timestamp_ntz")


def percent_decode(text: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes in a file name, preserving plus signs."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
