"""Mid-price returns and their volatility.

Quotes are first aggregated to one mid price per bucket, so a symbol has at most 288 five-minute
rows per day regardless of its quote count.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    log,
    row_number,
    sqrt,
    when,
)

from marketlens.functions.columns import mid_price, sum_or_zero, integer_divide
from marketlens.functions.temporal import BAR_WIDTH
from marketlens.operators.ticks.selection import BUCKET_KEY, SESSION_KEY, sound_quotes
from marketlens.operators.ticks.totals import (
    PartialBucketAggregator,
    merge_within_sessions,
)

_BLOCK_DECAY = 1e-100


def compute_bucket_returns(
    quotes: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute log returns between the last valid mid prices of successive buckets in a session."""
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("bucket_end")
    aggregator = PartialBucketAggregator(sound_quotes(quotes), width)
    return (
        merge_within_sessions(aggregator.agg(last_mid=aggregator.last(mid_price())))
        .withColumn("mid", col("last_mid.value"))
        .withColumn("log_return", log(col("mid") / lag("mid").over(session_window)))
        .filter(col("log_return").isNotNull())
        .select(*SESSION_KEY, "bucket_end", "log_return")
    )


def compute_realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute realized and downside volatility per session, not annualised."""
    log_return = col("log_return")
    return returns.groupBy(*SESSION_KEY).agg(
        count("*").alias("n_returns"),
        sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
        sqrt(sum_or_zero(when(log_return < 0, log_return * log_return))).alias(
            "downside_vol"
        ),
        F.max(F.abs(log_return)).alias("max_abs_return"),
    )


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted volatility over each symbol's full return history.

    The variance is seeded with the first squared return, and each new one has weight ``1 - decay``.
    The recurrence is evaluated as a running sum of terms scaled by powers of ``decay``. The scale
    resets in each block to avoid overflow. Blocks are long enough that anything older than the
    previous block is negligible at double precision.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay}")
    block_size = math.ceil(math.log(_BLOCK_DECAY) / math.log(decay))
    symbol_window = Window.partitionBy("symbol").orderBy("bucket_end")
    block_window = Window.partitionBy("symbol", "block").orderBy("bucket_end")
    index = col("index")
    block_offset = col("index") % block_size

    scale = F.pow(lit(decay), block_offset)
    term = when(index == 0, 1.0).otherwise(1 - decay) * col("log_return") ** 2
    prev_block_variance = last(
        when(block_offset == block_size - 1, col("own")), ignorenulls=True
    ).over(symbol_window.rowsBetween(Window.unboundedPreceding, -1))
    variance = col("own") + decay * scale * coalesce(prev_block_variance, lit(0.0))
    return (
        returns.withColumn("index", row_number().over(symbol_window) - 1)
        .withColumn("block", integer_divide(index, block_size))
        .withColumn("own", scale * F.sum(term / scale).over(block_window))
        .select(*BUCKET_KEY, "log_return", sqrt(variance).alias("ewma_vol"))
    )
