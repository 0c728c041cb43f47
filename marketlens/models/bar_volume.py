"""Forecast each five-minute bar's volume using only data available at the start of the bar.

A single linear model is fitted across all symbols on ``ln(1 + volume)``. It adjusts each symbol's
baseline for the time of day and for the session's volume so far.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    lag,
    lit,
    log1p,
    sequence,
    try_divide,
    when,
)

from marketlens.functions.temporal import BAR_WIDTH
from marketlens.operators.skew import get_shuffle_partition_count
from marketlens.operators.ticks.selection import BUCKET_KEY, SESSION_KEY
from marketlens.operators.ticks.volume import build_regular_bars
from marketlens.sources.workspace import materialize

SESSION_OPEN = timedelta(hours=9, minutes=30)
SESSION_CLOSE = timedelta(hours=16)
FEATURES = (
    "usual",
    "time_of_day",
    "thin_time_of_day",
    "today",
    "recent",
    "last",
    "silent",
)

# Shrink the session's mean volume surprise as if this many zero-surprise bars preceded the open.
_PRIOR_BARS = 4
_RECENT_BARS = 6


def forecast_last_session(trades: DataFrame) -> DataFrame:
    """Return actual and forecast volume per bar on the latest date, for previously traded symbols.

    ``naive_forecast`` is the symbol's mean log volume over earlier dates, converted back to volume.
    """
    bars = materialize(
        build_regular_bars(trades).select(*SESSION_KEY, "bucket_end", "volume")
    )
    dates = sorted(day for (day,) in bars.select("session_date").distinct().collect())
    last_date = max(dates, default=date.max)
    is_past = col("session_date") < last_date
    examples = materialize(
        _with_features(_build_dense_grid(bars, dates, last_date), last_date)
    )

    correction = lit(0.0)
    if len(dates) > 1:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        estimator = LinearRegression(labelCol="excess", solver="normal", regParam=1e-3)
        model = estimator.fit(assembler.transform(examples.filter(is_past)))
        terms = (
            float(w) * col(name)
            for name, w in zip(FEATURES, model.coefficients.toArray())
        )
        correction = model.intercept + sum(terms)
    return examples.filter(~is_past).select(
        *BUCKET_KEY,
        "volume",
        expm1(greatest(col("usual") + correction, lit(0.0))).alias("forecast"),
        expm1("usual").alias("naive_forecast"),
    )


def forecast_loss(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean squared log error of the model and of the naive forecast."""
    losses = (
        avg((log1p(column) - log1p("volume")) ** 2).alias(name)
        for name, column in (
            ("model_loss", "forecast"),
            ("naive_loss", "naive_forecast"),
        )
    )
    return forecasts.agg(count("*").alias("n_bars"), *losses)


def _build_dense_grid(bars: DataFrame, dates: list[date], last_date: date) -> DataFrame:
    """Build all sessions' bars for symbols traded before ``last_date``, zero-filling volume."""
    slots = sequence(lit(1), lit((SESSION_CLOSE - SESSION_OPEN) // BAR_WIDTH))
    midnight = col("session_date").cast("timestamp_ntz")
    return (
        bars.filter(col("session_date") < last_date)
        .select("symbol")
        .distinct()
        .repartition(get_shuffle_partition_count(bars), "symbol")
        .withColumn("session_date", explode(lit(dates).cast("array<date>")))
        .withColumn("slot", explode(slots))
        .withColumn(
            "bucket_end", midnight + lit(SESSION_OPEN) + lit(BAR_WIDTH) * col("slot")
        )
        .join(bars, [*SESSION_KEY, "bucket_end"], "left")
        .fillna({"volume": 0})
    )


def _with_features(grid: DataFrame, last_date: date) -> DataFrame:
    symbol_window = Window.partitionBy("symbol")
    session_window = Window.partitionBy(*SESSION_KEY)
    preceding_window = session_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_past = col("session_date") < last_date
    log_volume = log1p("volume")
    baseline = col("usual")
    surprise = col("surprise")
    past_log_volume = when(is_past, log_volume)

    # Leave each training session out of its own baseline, as is the case for the forecast session.
    leave_one_out_mean = try_divide(
        F.sum(past_log_volume).over(symbol_window)
        - F.sum(past_log_volume).over(session_window),
        count(past_log_volume).over(symbol_window)
        - count(past_log_volume).over(session_window),
    )
    traded_fraction = avg(when(is_past, (col("volume") > 0).cast("int"))).over(
        symbol_window
    )
    # One row per intraday slot (78 in total), so it is safe to broadcast.
    slot_means = (
        grid.filter(is_past).groupBy("slot").agg(avg(log_volume).alias("slot_level"))
    )
    n_preceding = col("slot") - 1
    return (
        grid.join(broadcast(slot_means), "slot")
        .withColumns(
            {
                "usual": coalesce(
                    leave_one_out_mean, avg(past_log_volume).over(symbol_window)
                ),
                "thinness": 1 - traded_fraction,
                "time_of_day": col("slot_level")
                - avg("slot_level").over(session_window),
            }
        )
        .withColumn("excess", log_volume - baseline)
        .withColumn("surprise", col("excess") - col("time_of_day"))
        .withColumns(
            {
                "thin_time_of_day": col("thinness") * col("time_of_day"),
                "today": F.sum(surprise).over(preceding_window)
                / (n_preceding + _PRIOR_BARS),
                "recent": avg(surprise).over(
                    preceding_window.rowsBetween(-_RECENT_BARS, -1)
                ),
                "last": lag(surprise).over(session_window.orderBy("slot")),
                "silent": when(
                    F.max("volume").over(preceding_window) == 0,
                    baseline * n_preceding / (n_preceding + _PRIOR_BARS),
                ),
            }
        )
        .fillna(0.0, list(FEATURES))
        .select(*SESSION_KEY, "bucket_end", "volume", "excess", *FEATURES)
    )
