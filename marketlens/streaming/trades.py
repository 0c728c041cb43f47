"""Streaming jobs that deduplicate trades, no matter how late a duplicate arrives.

Duplicates share a timestamp, so each batch is checked only against its own half-hour partitions.
"""

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.temporal import BAR_WIDTH, half_hour_label
from marketlens.operators.ticks.selection import (
    regular_trades,
    filter_timestamped,
    filter_missing_timestamp,
)
from marketlens.operators.ticks.totals import merge_totals, compute_partial_trade_totals
from marketlens.sources.store import Table
from marketlens.streaming.runner import MAX_APPENDS, start, get_window_table

_HALF_HOUR = timedelta(minutes=30)


def start_trade_capture(
    trades: DataFrame, out_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each trade once to ``captured_trades``, or ``untimed_trades`` if it has no timestamp."""
    table = _get_trade_log_table(trades, f"{out_dir}/captured_trades")
    quarantine = Table(trades.sparkSession, f"{out_dir}/untimed_trades")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for target, df in (
            (table, filter_timestamped(batch_df)),
            (quarantine, filter_missing_timestamp(batch_df)),
        ):
            target.insert_missing(df, ["seq"])
            target.compact(MAX_APPENDS)

    return start(trades, process_batch, f"{table.path}/checkpoint", every)


def start_sliding_vwap(
    trades: DataFrame,
    out_dir: str,
    length: timedelta = timedelta(minutes=30),
    slide: timedelta = BAR_WIDTH,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``sliding_vwap`` over windows of duration ``length`` that advance by ``slide``.

    Trades are pre-aggregated per slide, so only the aggregates are exploded into their windows.
    """
    if length < slide or length % slide:
        raise ValueError(
            f"length must be a multiple of slide, got {length} and {slide}"
        )
    seen_table = _get_trade_log_table(trades, f"{out_dir}/sliding_vwap/seen")
    table = get_window_table(
        trades.sparkSession, f"{out_dir}/sliding_vwap", "window_end"
    )
    bucket_end = col("bucket_end")
    window_ends = sequence(bucket_end, bucket_end + lit(length - slide), lit(slide))

    def merge_partials(partials: DataFrame) -> DataFrame:
        return _with_vwap(merge_totals(partials, ["symbol", "window_end"]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials = (
            compute_partial_trade_totals(
                _deduplicate_across_batches(batch_df, seen_table, batch_id), slide
            )
            .withColumn("window_end", explode(window_ends))
            .select(
                "symbol", "window_end", "n_trd", "volume", "turnover", "high", "low"
            )
        )
        table.merge(partials, merge_partials, batch_id)

    return start(
        regular_trades(trades), process_batch, f"{table.path}/checkpoint", every
    )


def start_trade_bursts(
    trades: DataFrame,
    out_dir: str,
    pause: timedelta = timedelta(seconds=10),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``trade_bursts`` by sessionizing each symbol's trades with a maximum gap of ``pause``.

    Trades in the same tumbling window of that length always belong to one burst, so they are
    pre-aggregated. The partial aggregates are then merged with stored bursts, which they may extend
    or bridge. Bursts are partitioned by start and end half hour, so only nearby partitions are read.
    """
    seen_table = _get_trade_log_table(trades, f"{out_dir}/trade_bursts/seen")
    partition_col = concat_ws(
        "_", half_hour_label("start_time"), half_hour_label("end_time")
    )
    table = Table(trades.sparkSession, f"{out_dir}/trade_bursts", partition_col)
    partial_cols = (
        "symbol",
        "first_trade",
        "last_trade",
        "n_trd",
        "volume",
        "turnover",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials = compute_partial_trade_totals(
            _deduplicate_across_batches(batch_df, seen_table, batch_id), pause
        ).select(*partial_cols)
        affected_partitions = _find_overlapping_extents(
            table.partitions(), batch_df, pause
        )
        if affected_partitions:
            partials = partials.unionByName(
                table.read(affected_partitions).select(*partial_cols)
            )
        table.replace(affected_partitions, merge_bursts(partials, pause), batch_id)

    return start(
        regular_trades(trades), process_batch, f"{table.path}/checkpoint", every
    )


def merge_bursts(partials: DataFrame, pause: timedelta) -> DataFrame:
    """Merge partial trade aggregates whose time ranges overlap or are at most ``pause`` apart.

    Even a heavily traded symbol has only a few such rows per ``pause`` interval. Rows are merged
    within each day first, then only bursts near midnight are merged across days.
    """
    start_time = col("first_trade.time")
    end_time = col("last_trade.time")
    day = start_time.cast("date")
    is_within_day = (start_time - lit(pause)).cast("date") == (
        end_time + lit(pause)
    ).cast("date")
    return _merge_bursts_within_partition(
        _merge_bursts_within_partition(partials, day, pause),
        when(is_within_day, day),
        pause,
    )


def _merge_bursts_within_partition(
    partials: DataFrame, partition_col: Column, pause: timedelta
) -> DataFrame:
    partials = partials.withColumn("stretch", partition_col)
    window = Window.partitionBy("symbol", "stretch").orderBy("first_trade")
    max_prev_end = F.max("last_trade.time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = partials.withColumn(
        "starts_burst", col("first_trade.time") > max_prev_end + lit(pause)
    ).withColumn("burst", count_if("starts_burst").over(window))
    return (
        _with_vwap(merge_totals(sessionized, ["symbol", "stretch", "burst"]))
        .drop("stretch", "burst")
        .withColumns(
            {
                "start_time": col("first_trade.time"),
                "end_time": col("last_trade.time"),
                "first_price": col("first_trade.value"),
                "last_price": col("last_trade.value"),
            }
        )
    )


def _find_overlapping_extents(
    extents: list[str], trades: DataFrame, pause: timedelta
) -> list[str]:
    """Return the ``<first>_<last>`` partitions that cover a half hour within ``pause`` of a trade."""
    offsets = [
        pause,
        *(step * _HALF_HOUR - pause for step in range(2 * pause // _HALF_HOUR + 1)),
    ]
    labels = explode(
        array(*(half_hour_label(col("time") + lit(offset)) for offset in offsets))
    )
    nearby_labels = sorted(
        label for (label,) in trades.select(labels).distinct().collect()
    )

    def overlaps_batch(first: str, last: str) -> bool:
        return bisect_left(nearby_labels, first) < bisect_right(nearby_labels, last)

    return [extent for extent in extents if overlaps_batch(*extent.split("_"))]


def _get_trade_log_table(trades: DataFrame, path: str) -> Table:
    return Table(trades.sparkSession, path, half_hour_label())


def _deduplicate_across_batches(
    batch_df: DataFrame, seen_table: Table, batch_id: int
) -> DataFrame:
    """Return the trades not seen in earlier batches. Replaying a batch returns the same rows."""
    seen_table.insert_missing(batch_df, ["seq"], batch_id)
    seen_table.compact(MAX_APPENDS)
    return seen_table.last_written()


def _with_vwap(totals: DataFrame) -> DataFrame:
    return totals.withColumn("vwap", col("turnover") / col("volume"))
