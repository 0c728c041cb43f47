"""Column helpers and aggregate expressions shared by the tick, futures and auction code."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nanvl,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given a column or its name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass ``> 0``."""
    return nanvl(value, lit(None).cast("double"))


def mid_price(
    bid: ColumnOrName = "bid_price", ask: ColumnOrName = "ask_price"
) -> Column:
    """Return the bid-ask midpoint, or null if either side is null."""
    return (as_column(bid) + as_column(ask)) / 2


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``, or null if either input is null or ``old`` is zero."""
    return try_divide(new, old) - 1


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without precision loss over the full 64-bit range."""
    return call_function("div", as_column(dividend), lit(divisor))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of a group's non-null values, or null if their weights sum to 0."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def varies(value: ColumnOrName) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)
