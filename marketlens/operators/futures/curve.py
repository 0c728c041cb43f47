"""Daily futures curves: the close prices of a product's unexpired contracts, ordered by expiry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
)

from marketlens.functions.temporal import days_to_expiry
from marketlens.operators.futures.panel import PRODUCT_DAY_KEY

TENORS = (30, 90, 180)


def _filter_live_contracts(panel: DataFrame) -> DataFrame:
    return panel.withColumn("days", days_to_expiry()).filter(
        (col("close") > 0) & (col("days") >= 0)
    )


def compute_calendar_spreads(panel: DataFrame) -> DataFrame:
    """Compute the spread and annualised carry between adjacent expiries.

    Contracts with the same expiry are deduplicated, keeping the smallest contract code.
    """
    curve_window = Window.partitionBy(*PRODUCT_DAY_KEY).orderBy("days", "ts_code")
    near_close = col("close")
    far_close = col("far_close")
    spread = col("spread")
    shape = (
        when(spread > 0, "contango").when(spread < 0, "backwardation").otherwise("flat")
    )
    return (
        _filter_live_contracts(panel)
        .withColumn("is_repeat", col("days").eqNullSafe(lag("days").over(curve_window)))
        .filter(~col("is_repeat"))
        .withColumns(
            {
                "leg": row_number().over(curve_window),
                "far_code": lead("ts_code").over(curve_window),
                "far_close": lead("close").over(curve_window),
                "days_between": lead("days").over(curve_window) - col("days"),
            }
        )
        .filter(far_close.isNotNull())
        .select(
            *PRODUCT_DAY_KEY,
            "leg",
            col("ts_code").alias("near_code"),
            "far_code",
            "days_between",
            (far_close - near_close).alias("spread"),
            (log(far_close / near_close) * 365 / col("days_between")).alias("carry"),
        )
        .withColumn("shape", shape)
    )


def interpolate_constant_maturity_prices(
    panel: DataFrame, tenors: Sequence[int] = TENORS
) -> DataFrame:
    """Linearly interpolate the price at each tenor, in days, between the bracketing contracts."""
    days = col("days")

    def find_bracketing_contracts(tenor: int) -> Column:
        candidate = struct(F.abs(days - tenor).alias("distance"), "ts_code", "close")
        return struct(
            lit(tenor).alias("tenor_days"),
            F.min(when(days <= tenor, candidate)).alias("near"),
            F.min(when(days >= tenor, candidate)).alias("far"),
        )

    near, far = col("near"), col("far")
    weight = try_divide(near["distance"], near["distance"] + far["distance"])
    price = near["close"] + (far["close"] - near["close"]) * coalesce(weight, lit(0.0))
    return (
        _filter_live_contracts(panel)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(array(*map(find_bracketing_contracts, tenors)).alias("brackets"))
        .select(*PRODUCT_DAY_KEY, inline("brackets"))
        .filter(near.isNotNull() & far.isNotNull())
        .select(
            *PRODUCT_DAY_KEY,
            "tenor_days",
            near["ts_code"].alias("near_code"),
            far["ts_code"].alias("far_code"),
            price.alias("px"),
        )
    )
