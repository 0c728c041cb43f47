"""Returns, risk metrics and roll timing for a position in each product's most active contract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    lag,
    lit,
    product,
    row_number,
    sign,
    stddev_samp,
    struct,
    when,
)

from marketlens.functions.columns import relative_change
from marketlens.operators.futures.by_activity import select_most_active_contract
from marketlens.operators.futures.by_expiry import select_front_contract
from marketlens.operators.futures.panel import PRODUCT_DAY_KEY

LOOKBACKS = (20, 60, 120, 250)

_FLAT_TREND_TOLERANCE = 1e-9


def _product_history_window() -> WindowSpec:
    return Window.partitionBy("fut_code").orderBy("trade_date")


def _get_active_contract_transitions(panel: DataFrame) -> DataFrame:
    """Return each date's most active contract along with the one held from the previous date.

    Includes the held contract's close on both the previous and the current date.
    """
    closes = panel.select(
        col("ts_code").alias("held_code"),
        "trade_date",
        col("close").alias("held_close_now"),
    )
    return (
        select_most_active_contract(panel)
        .withColumn("held_code", lag("ts_code").over(_product_history_window()))
        .withColumn("held_close_then", lag("close").over(_product_history_window()))
        .join(closes, ["held_code", "trade_date"], "left")
    )


def build_difference_adjusted_series(panel: DataFrame) -> DataFrame:
    """Back-adjust the most active contract's closes by adding all subsequent roll gaps.

    Changes in the adjusted price equal the position's P&L. A roll gap is the difference between
    the new and old contracts' closes on the roll date, falling back to the old contract's previous
    close if it has none on that date.
    """
    is_roll = col("ts_code") != col("held_code")
    roll_gap = col("close") - coalesce("held_close_now", "held_close_then")
    later_dates_window = (
        _product_history_window()
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _get_active_contract_transitions(panel.filter(col("close").isNotNull()))
        .withColumn("gap", when(is_roll, roll_gap).otherwise(0.0))
        .select(*PRODUCT_DAY_KEY, "ts_code", col("close").alias("px"), "gap")
        .withColumn("shift", coalesce(F.sum("gap").over(later_dates_window), lit(0.0)))
        .withColumn("px_adj", col("px") + col("shift"))
    )


def compute_holding_returns(panel: DataFrame) -> DataFrame:
    """Compute the daily return on the previous date's most active contract.

    The return is null if that contract has no close on the current date.
    """
    return (
        _get_active_contract_transitions(panel.filter(col("close") > 0))
        .filter(col("held_code").isNotNull())
        .select(
            *PRODUCT_DAY_KEY,
            col("held_code").alias("ts_code"),
            relative_change("held_close_now", "held_close_then").alias("day_return"),
        )
    )


def with_risk_metrics(returns: DataFrame, window_size: int = 20) -> DataFrame:
    """Add compounded growth, drawdown and rolling volatility over ``window_size`` rows."""
    growth = product(1 + coalesce("day_return", lit(0.0))).over(
        _product_history_window()
    )
    peak = greatest(lit(1.0), F.max("growth").over(_product_history_window()))
    rolling_window = _product_history_window().rowsBetween(1 - window_size, 0)
    return (
        returns.withColumn("growth", growth)
        .withColumn("drawdown", 1 - col("growth") / peak)
        .withColumn(
            f"vol_{window_size}", stddev_samp("day_return").over(rolling_window)
        )
    )


def run_trend_backtest(
    returns: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Compute the daily results of an equal-weighted trend-following portfolio for each lookback.

    Each position is the sign of the compounded return over the preceding ``lookback`` rows, which
    avoids look-ahead bias. Portfolio returns are summed without compounding, and transaction costs
    are ignored.
    """
    day_return = coalesce("day_return", lit(0.0))
    position = col("position")

    def build_signal(lookback: int) -> Column:
        trend = (
            product(1 + day_return).over(
                _product_history_window().rowsBetween(-lookback, -1)
            )
            - 1
        )
        return struct(lit(lookback).alias("lookback"), trend.alias("trend"))

    cumulative_window = Window.partitionBy("lookback").orderBy("trade_date")
    peak = greatest(lit(0.0), F.max("cum_return").over(cumulative_window))
    return (
        returns.withColumn(
            "signals", array(*map(build_signal, dict.fromkeys(lookbacks)))
        )
        .withColumn("n_earlier", row_number().over(_product_history_window()) - 1)
        .select("trade_date", "day_return", "n_earlier", inline("signals"))
        .filter(col("n_earlier") >= col("lookback"))
        .withColumn(
            "position",
            when(F.abs("trend") > _FLAT_TREND_TOLERANCE, sign("trend")).otherwise(0),
        )
        .groupBy("lookback", "trade_date")
        .agg(
            count("*").alias("n_products"),
            count_if(position > 0).alias("n_long"),
            count_if(position < 0).alias("n_short"),
            avg(position * day_return).alias("portfolio_return"),
        )
        .withColumn("cum_return", F.sum("portfolio_return").over(cumulative_window))
        .withColumn("drawdown", peak - col("cum_return"))
    )


def compute_roll_timing(panel: DataFrame) -> DataFrame:
    """Count the dates on which each contract was the front contract or the most active one.

    ``days_left`` is the number of days from its last date as the most active contract to expiry.
    """
    contract_key = ("ts_code", "fut_code", "delist_date")
    becomes_most_active = ~col("ts_code").eqNullSafe(
        lag("ts_code").over(_product_history_window())
    )
    front_contracts = select_front_contract(panel).select(
        *contract_key, "trade_date", lit(True).alias("is_front")
    )
    most_active_contracts = select_most_active_contract(panel).select(
        *contract_key, "trade_date", becomes_most_active.alias("takes_lead")
    )
    is_most_active = col("takes_lead").isNotNull()
    most_active_date = when(is_most_active, col("trade_date"))
    return (
        front_contracts.join(
            most_active_contracts, [*contract_key, "trade_date"], "full"
        )
        .groupBy(*contract_key)
        .agg(
            count("is_front").alias("n_front"),
            count_if(is_most_active).alias("n_leader"),
            count_if(is_most_active & col("is_front")).alias("n_both"),
            count_if("takes_lead").alias("n_spells"),
            F.min(most_active_date).alias("first_lead"),
            F.max(most_active_date).alias("last_lead"),
        )
        .withColumn("days_left", datediff("delist_date", "last_lead"))
        .drop("delist_date")
    )
