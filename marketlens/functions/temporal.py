"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    datediff,
    format_string,
    hour,
    lit,
    month,
    pmod,
    when,
    window,
)

from marketlens.functions.columns import ColumnOrName, as_column

BAR_WIDTH = timedelta(minutes=5)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows."""
    return f"{duration // MICROSECOND} microseconds"


def bucket_end(time: ColumnOrName = "time", width: timedelta = BAR_WIDTH) -> Column:
    """Return the end of the ``[start, end)`` time bucket that contains ``time``.

    Buckets are aligned to midnight, so the width must divide a day evenly. As with any Spark time
    window, selecting this column drops rows with a null timestamp.
    """
    if width <= timedelta(0) or timedelta(days=1) % width:
        raise ValueError(f"a bucket width must divide a day, got {width}")
    return window(time, format_duration(width))["end"]


def bucket_date(end: ColumnOrName = "bucket_end") -> Column:
    """Return a bucket's session date. A bucket ending at midnight belongs to the previous day."""
    return (as_column(end) - lit(MICROSECOND)).cast("date")


def half_hour_label(time: ColumnOrName = "time") -> Column:
    """Return a sortable half-hour bucket label for ``time``, such as ``2024-03-08-0930``."""
    time = as_column(time)
    hhmm = hour(time) * 100 + F.minute(time) - F.minute(time) % 30
    return concat(time.cast("date").cast("string"), format_string("-%04d", hhmm))


def minute_of_day(end: ColumnOrName = "bucket_end") -> Column:
    """Return a bucket's end as minutes since midnight on its session date, up to 1440."""
    minute = hour(end) * 60 + F.minute(end)
    return when(minute == 0, 24 * 60).otherwise(minute)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def days_to_expiry(
    delist_date: ColumnOrName = "delist_date", trade_date: ColumnOrName = "trade_date"
) -> Column:
    """Return the number of calendar days until a contract expires (negative after expiry)."""
    return datediff(delist_date, trade_date)


def month_offset(delist_date: ColumnOrName, front_month: ColumnOrName) -> Column:
    """Return the expiry month's offset from the front month (0 to 11), ignoring the year."""
    return pmod(month(delist_date) - as_column(front_month), lit(12))
