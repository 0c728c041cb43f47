"""Helpers for starting ``foreachBatch`` queries that update stored tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.temporal import MICROSECOND, format_duration, half_hour_label
from marketlens.sources.store import Table
from marketlens.sources.workspace import scratch_scope

# Compact a partition once this many batches have been appended to it.
MAX_APPENDS = 50


def get_window_table(
    spark: SparkSession, path: str, end_col: str = "bucket_end"
) -> Table:
    """Return a time-window table, partitioned by half hour to keep per-batch cost constant."""
    return Table(spark, path, half_hour_label(col(end_col) - lit(MICROSECOND)))


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval; if None, the query processes the available data and stops.
    On restart, Spark replays the uncommitted batch with the same rows and batch ID.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_duration(every)}
    )
    writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_dir).start()
