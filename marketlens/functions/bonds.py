"""Term and yield calculations for government securities."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    create_map,
    date_add,
    exp,
    expm1,
    least,
    lit,
    log,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring_index,
    try_divide,
    try_element_at,
    when,
)

from marketlens.functions.columns import ColumnOrName, as_column
from marketlens.functions.parsing import matches_fully

YEARS_PER_UNIT = {"Year": 1.0, "Month": 1 / 12, "Week": 7 / 365, "Day": 1 / 365}
FACE_VALUE = 100.0

_BISECTION_ITERATIONS = 80


def term_years(term: ColumnOrName) -> Column:
    """Convert a term such as ``29-Year 11-Month`` to years, or null if it is malformed."""
    token_pattern = rf"\d+-({'|'.join(YEARS_PER_UNIT)})"
    years_per_unit = create_map(
        *(lit(item) for pair in YEARS_PER_UNIT.items() for item in pair)
    )

    def accumulate_years(acc: Column, token: Column) -> Column:
        count = substring_index(token, "-", 1)
        unit = substring_index(token, "-", -1)
        return acc + count.try_cast("double") * try_element_at(years_per_unit, unit)

    return when(
        matches_fully(term, f"{token_pattern}( {token_pattern})*"),
        aggregate(split(term, " "), lit(0.0), accumulate_years),
    )


def maturity_date(issue_date: ColumnOrName, term: ColumnOrName) -> Column:
    """Add a valid term to the issue date: months first (clamped to month end), then days."""

    def sum_units(unit: str) -> Column:
        counts = regexp_extract_all(term, lit(rf"(\d+)-{unit}")).cast("array<int>")
        return aggregate(counts, lit(0), operator.add)

    shifted_date = add_months(
        as_column(issue_date).cast("date"), 12 * sum_units("Year") + sum_units("Month")
    )
    return date_add(shifted_date, 7 * sum_units("Week") + sum_units("Day"))


def implied_yield(
    price: ColumnOrName, coupon: ColumnOrName, years: ColumnOrName
) -> Column:
    """Compute the yield to maturity, in percent, of a semiannual coupon bond at ``price``.

    Uses bisection on the continuously compounded rate per half-year. Present value decreases as the
    rate rises, and the root is bracketed by the rates implied by receiving all cash flows after the
    first period and after the last.
    """
    price, payment, periods = (
        as_column(price),
        as_column(coupon) / 2,
        as_column(years) * 2,
    )

    def is_rate_too_low(rate: Column) -> Column:
        annuity = coalesce(try_divide(-expm1(-periods * rate), expm1(rate)), periods)
        return payment * annuity + FACE_VALUE * exp(-periods * rate) > price

    def bisect_interval(interval: Column, _: Column) -> Column:
        step = interval["width"] / 2
        low = interval["low"] + when(
            is_rate_too_low(interval["low"] + step), step
        ).otherwise(0.0)
        return struct(low.alias("low"), step.alias("width"))

    first_period_rate = log(payment * periods + FACE_VALUE) - log(price)
    last_period_rate = first_period_rate / periods
    bracket = struct(
        least(first_period_rate, last_period_rate).alias("low"),
        F.abs(first_period_rate - last_period_rate).alias("width"),
    )
    rate = aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), bracket, bisect_interval
    )["low"]
    return 200 * expm1(rate)
