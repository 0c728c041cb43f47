"""Backfills that replay archived tables through the incremental jobs and return their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketlens.jobs.auctions import read_all_snapshots, snapshot_inventory
from marketlens.jobs.parallel import run_in_parallel
from marketlens.jobs.ticks import merge_trades_into_bars
from marketlens.operators.ticks.bars import QUOTE_COLUMNS, TRADE_COLUMNS
from marketlens.operators.ticks.selection import (
    BUCKET_KEY,
    QUOTE_VALUE_COLUMNS,
    SESSION_KEY,
    TRADE_VALUE_COLUMNS,
)
from marketlens.sources.archive import (
    split_into_batches,
    replay_as_stream,
    restore_responses,
)
from marketlens.sources.inputs import read_table
from marketlens.sources.store import Table
from marketlens.sources.workspace import new_scratch_path
from marketlens.streaming.auctions import (
    ingest_auction_files,
    ingest_auctions_incremental,
)
from marketlens.streaming.futures import start_roll_events, start_series_refresh
from marketlens.streaming.ticks import (
    start_bars,
    start_latest_quotes,
    start_liquidity_flow,
)
from marketlens.streaming.trades import (
    start_sliding_vwap,
    start_trade_bursts,
    start_trade_capture,
)


def bars_late_trade_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trade batches into the stored bars in arrival order, updating bars for late trades."""
    out_dir = new_scratch_path(spark, "backfill")
    for batch_id, trades in enumerate(
        split_into_batches(read_table(spark, data_dir, "trades"), "seq")
    ):
        bars = merge_trades_into_bars(trades, out_dir, batch_id)
    return bars.select(*BUCKET_KEY, *TRADE_COLUMNS, "last_seq")


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build five-minute bars with closing quotes from trade and quote streams."""
    out_dir = new_scratch_path(spark, "backfill")
    start_bars(*_replay_ticks(spark, data_dir), out_dir).awaitTermination()
    return _read_output_table(spark, out_dir, "live_bars").select(
        *BUCKET_KEY, *TRADE_COLUMNS, *QUOTE_COLUMNS
    )


def stream_liquidity_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidity flow from trade and quote streams, updating it for late quotes."""
    out_dir = new_scratch_path(spark, "backfill")
    start_liquidity_flow(*_replay_ticks(spark, data_dir), out_dir).awaitTermination()
    return _read_output_table(spark, out_dir, "live_flow")


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream, keeping only trades with a timestamp."""
    out_dir = new_scratch_path(spark, "backfill")
    start_trade_capture(
        _replay_table(spark, data_dir, "trades"), out_dir
    ).awaitTermination()
    return _read_output_table(spark, out_dir, "captured_trades").select(
        "seq", *SESSION_KEY, "time", *TRADE_VALUE_COLUMNS
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bid and ask per symbol from a stream with late and one-sided quotes."""
    out_dir = new_scratch_path(spark, "backfill")
    start_latest_quotes(
        _replay_table(spark, data_dir, "quotes"), out_dir
    ).awaitTermination()
    return _read_output_table(spark, out_dir, "latest_quotes").select(
        "symbol", *QUOTE_VALUE_COLUMNS, "mid_price", "last_time", "last_seq"
    )


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming VWAP per symbol over a thirty-minute window sliding every five minutes."""
    out_dir = new_scratch_path(spark, "backfill")
    start_sliding_vwap(
        _replay_table(spark, data_dir, "trades"), out_dir
    ).awaitTermination()
    return _read_output_table(spark, out_dir, "sliding_vwap").select(
        "symbol", "window_end", "n_trd", "volume", "vwap", "high", "low"
    )


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trades into bursts per symbol, merging bursts that a late trade connects."""
    out_dir = new_scratch_path(spark, "backfill")
    start_trade_bursts(
        _replay_table(spark, data_dir, "trades"), out_dir
    ).awaitTermination()
    return _read_output_table(spark, out_dir, "trade_bursts").select(
        "symbol",
        "start_time",
        "end_time",
        "first_price",
        "last_price",
        "n_trd",
        "volume",
        "vwap",
    )


def stream_roll_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rolls of each product's most active contract in a stream of prices and restatements."""
    out_dir = new_scratch_path(spark, "backfill")
    prices = _replay_table(spark, data_dir, "daily_prices")
    start_roll_events(
        read_table(spark, data_dir, "contracts"), prices, out_dir
    ).awaitTermination()
    return _read_output_table(spark, out_dir, "roll_events")


def stream_series_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh back-adjusted calendar and most-active series from streamed prices and restatements."""
    out_dir = new_scratch_path(spark, "backfill")
    contracts = read_table(spark, data_dir, "contracts")
    prices = _replay_table(spark, data_dir, "daily_prices")
    start_series_refresh(contracts, prices, out_dir).awaitTermination()
    return _read_output_table(spark, out_dir, "live_series")


def stream_auction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest saved responses incrementally and return an inventory of both snapshot tables."""
    out_dir = new_scratch_path(spark, "backfill")
    ingest_auctions_incremental(
        _replay_table(spark, data_dir, "responses"), out_dir
    ).awaitTermination()
    return snapshot_inventory(spark, out_dir)


def auction_files_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily auction job per batch of JSON files; return the union of both snapshot tables."""
    landing_dir = new_scratch_path(spark, "landing")
    out_dir = new_scratch_path(spark, "backfill")
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "responses"), "response_id"
    ):
        restore_responses(batch_df, landing_dir)
        ingest_auction_files(spark, landing_dir, out_dir).awaitTermination()
    return (
        read_all_snapshots(spark, out_dir)
        .withColumn("blob_chars", length("blob"))
        .drop("blob")
    )


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, table), table)


def _replay_ticks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    replay_tasks = (
        partial(_replay_table, spark, data_dir, table) for table in ("trades", "quotes")
    )
    return run_in_parallel(spark, *replay_tasks)


def _read_output_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return Table(spark, f"{out_dir}/{name}").read()
