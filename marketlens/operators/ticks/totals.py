"""Bucket totals: the intermediate aggregates used to build bars, mergeable in any order.

The same totals are used for the batch job, for resampling to wider bars and for correcting stored
bars with late ticks. The functions that read ticks return *partial aggregates*, usually one per
bucket, which :func:`merge_totals` combines.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from marketlens.functions.columns import ColumnOrName, as_column, sum_or_zero
from marketlens.functions.temporal import (
    BAR_WIDTH,
    MICROSECOND,
    bucket_date,
    micros_between,
)
from marketlens.operators.ticks.selection import (
    BUCKET_KEY,
    QUOTE_VALUE_COLUMNS,
    SESSION_KEY,
    time_bucket,
    filter_timestamped,
)

# The aggregate function that merges each column of the partial totals.
_MERGE_AGGREGATES = {
    "first_trade": F.min,
    "last_trade": F.max,
    "high": F.max,
    "low": F.min,
    "volume": F.sum,
    "turnover": F.sum,
    "price_sum": F.sum,
    "n_trd": F.sum,
    "incomplete": F.max,
    "last_seq": F.max,
    **{f"last_{name}": F.max for name in QUOTE_VALUE_COLUMNS},
    "n_quo": F.sum,
    "last_quote": F.max,
    "last_mid": F.max,
}


class PartialBucketAggregator:
    """Aggregates ticks by bucket, including first and last values, without sorting them.

    Spark falls back to sort-based aggregation for a two-column ordering such as time and ``seq``.
    To avoid that, the time offset within the bucket and the low bits of ``seq`` are packed into one
    integer, and the high bits of ``seq`` are added to the grouping key. A bucket produces one
    partial aggregate for each distinct value of the high bits.
    """

    def __init__(self, timestamped_ticks: DataFrame, width: timedelta = BAR_WIDTH):
        self._bits = 63 - (width // MICROSECOND).bit_length()
        offset = micros_between("bucket_end", "time")
        self._ticks = time_bucket(timestamped_ticks, width).withColumns(
            {
                "_seq_base": col("seq") - self._low_bits(col("seq")),
                "_place": shiftleft(offset, self._bits) + self._low_bits(col("seq")),
            }
        )

    def first(self, value: ColumnOrName) -> Column:
        """Aggregate to the first non-null value, as a struct of ``time``, ``seq`` and ``value``."""
        return self._pick(as_column(value), F.min, min_by)

    def last(self, value: ColumnOrName) -> Column:
        """Aggregate to the last non-null value, as a struct of ``time``, ``seq`` and ``value``."""
        return self._pick(as_column(value), F.max, max_by)

    def agg(self, **aggregates: Column) -> DataFrame:
        """Compute the named partial aggregates for each bucket."""
        agg_exprs = (column.alias(name) for name, column in aggregates.items())
        return (
            self._ticks.groupBy(*BUCKET_KEY, "_seq_base")
            .agg(*agg_exprs)
            .drop("_seq_base")
        )

    def _low_bits(self, number: Column) -> Column:
        return number.bitwiseAND(lit((1 << self._bits) - 1).cast("bigint"))

    def _pick(self, value: Column, key_agg: Callable, value_agg: Callable) -> Column:
        sort_key = when(value.isNotNull(), col("_place"))
        selected_key = key_agg(sort_key)
        time = col("bucket_end") + lit(MICROSECOND) * shiftright(
            selected_key, self._bits
        )
        seq = col("_seq_base") + self._low_bits(selected_key)
        selected_value = value_agg(value, sort_key)
        return when(
            selected_key.isNotNull(),
            struct(time.alias("time"), seq.alias("seq"), selected_value.alias("value")),
        )


def compute_partial_trade_totals(
    trades: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute partial trade totals for each bucket."""
    aggregator = PartialBucketAggregator(filter_timestamped(trades), width)
    return aggregator.agg(
        first_trade=aggregator.first("price"),
        last_trade=aggregator.last("price"),
        high=F.max("price"),
        low=F.min("price"),
        last_seq=F.max("seq"),
        **_trade_sum_exprs(),
    )


def compute_trade_sums(trades: DataFrame, width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute only the order-independent trade totals, which yields one row per bucket."""
    agg_exprs = (column.alias(name) for name, column in _trade_sum_exprs().items())
    return (
        time_bucket(filter_timestamped(trades), width)
        .groupBy(*BUCKET_KEY)
        .agg(*agg_exprs)
    )


def _trade_sum_exprs() -> dict[str, Column]:
    price, volume = col("price"), col("volume")
    return {
        "volume": sum_or_zero(volume),
        "turnover": F.sum(price * volume),
        "price_sum": F.sum(price),
        "n_trd": count(price),
        "incomplete": F.max(price.isNull() | volume.isNull()),
    }


def compute_partial_quote_totals(
    quotes: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute partial quote totals for each bucket, keeping the last non-null value per column."""
    aggregator = PartialBucketAggregator(filter_timestamped(quotes), width)
    return aggregator.agg(
        **{f"last_{name}": aggregator.last(name) for name in QUOTE_VALUE_COLUMNS},
        n_quo=count("bid_price"),
        last_quote=aggregator.last("seq").dropFields("value"),
    )


def merge_totals(partials: DataFrame, keys: Sequence[str] = BUCKET_KEY) -> DataFrame:
    """Merge partial trade totals, quote totals or both into one row per key."""
    agg_exprs = (
        _MERGE_AGGREGATES[name](name).alias(name)
        for name in partials.columns
        if name in _MERGE_AGGREGATES
    )
    return partials.groupBy(*keys).agg(*agg_exprs)


def merge_within_sessions(partials: DataFrame) -> DataFrame:
    """Merge partial totals into one row per bucket.

    The result is partitioned by session, so per-session window functions need no further shuffle.
    """
    by_session = partials.withColumn("session_date", bucket_date()).repartition(
        *SESSION_KEY
    )
    return merge_totals(by_session, [*SESSION_KEY, "bucket_end"])


def with_mean_prices(totals: DataFrame) -> DataFrame:
    """Add ``vwap`` and ``twap`` (the unweighted mean price) to merged totals.

    VWAP is null if the volume is 0. It is also null if any trade is missing its price or volume,
    because it would then cover only part of the bucket.
    """
    vwap = when(~col("incomplete"), try_divide("turnover", "volume"))
    return totals.withColumns({"vwap": vwap, "twap": try_divide("price_sum", "n_trd")})


def with_trade_statistics(totals: DataFrame) -> DataFrame:
    """Add ``open``, ``close``, ``vwap`` and ``twap`` to merged totals."""
    open_close = {"open": col("first_trade.value"), "close": col("last_trade.value")}
    return with_mean_prices(totals).withColumns(open_close)


def with_closing_quote(totals: DataFrame) -> DataFrame:
    """Add the closing quote of a bar to its merged totals."""
    return totals.withColumns(
        {name: col(f"last_{name}.value") for name in QUOTE_VALUE_COLUMNS}
    )
