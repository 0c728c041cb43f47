"""Streaming jobs for bars, liquidity flow and best quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import mid_price
from marketlens.functions.temporal import BAR_WIDTH
from marketlens.operators.frames import fill_defaults, union_all
from marketlens.operators.ticks.flow import liquidity_flow
from marketlens.operators.ticks.selection import BUCKET_KEY, time_bucket
from marketlens.operators.ticks.tape import build_tape, split_tape
from marketlens.operators.ticks.totals import (
    merge_totals,
    compute_partial_quote_totals,
    compute_partial_trade_totals,
    with_closing_quote,
    with_trade_statistics,
)
from marketlens.sources.store import Table
from marketlens.sources.workspace import materialize
from marketlens.streaming.runner import MAX_APPENDS, start, get_window_table


def start_bars(
    trades: DataFrame,
    quotes: DataFrame,
    out_dir: str,
    width: timedelta = BAR_WIDTH,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``live_bars``. Each bar stores its partial aggregates so late ticks can be merged."""
    table = get_window_table(trades.sparkSession, f"{out_dir}/live_bars")

    def merge_partials(partials: DataFrame) -> DataFrame:
        totals = fill_defaults(
            merge_totals(partials), {"volume": 0, "n_trd": 0, "n_quo": 0}
        )
        return with_closing_quote(with_trade_statistics(totals))

    def process_batch(tape: DataFrame, batch_id: int) -> None:
        new_trades, new_quotes = split_tape(tape)
        partials = union_all(
            [
                compute_partial_trade_totals(new_trades, width),
                compute_partial_quote_totals(new_quotes, width),
            ]
        )
        table.merge(partials, merge_partials, batch_id)

    return start(
        build_tape(trades, quotes), process_batch, f"{table.path}/checkpoint", every
    )


def start_liquidity_flow(
    trades: DataFrame,
    quotes: DataFrame,
    out_dir: str,
    width: timedelta = BAR_WIDTH,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``live_flow`` from trade and quote streams.

    A late quote can reclassify a bucket's buys as sells, so ticks are retained in
    ``live_flow/ticks`` and each affected bucket is recomputed from them.
    """
    tick_log = get_window_table(trades.sparkSession, f"{out_dir}/live_flow/ticks")
    table = get_window_table(trades.sparkSession, f"{out_dir}/live_flow")

    def process_batch(tape: DataFrame, batch_id: int) -> None:
        tick_log.append(tape, batch_id)
        tick_log.compact(MAX_APPENDS)
        affected_buckets = materialize(
            tick_log.last_written().select(*BUCKET_KEY).distinct()
        )
        candidate_ticks = tick_log.read(tick_log.partitions_of(affected_buckets))
        ticks = materialize(
            candidate_ticks.join(affected_buckets, list(BUCKET_KEY), "left_semi")
        )
        table.replace_groups(
            affected_buckets, liquidity_flow(*split_tape(ticks), width), batch_id
        )

    stream = time_bucket(build_tape(trades, quotes), width)
    return start(stream, process_batch, f"{table.path}/checkpoint", every)


def start_latest_quotes(
    quotes: DataFrame, out_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain ``latest_quotes`` with the latest non-null value of each column per symbol."""
    table = Table(quotes.sparkSession, f"{out_dir}/latest_quotes")

    def merge_partials(partials: DataFrame) -> DataFrame:
        return with_closing_quote(merge_totals(partials, ["symbol"])).withColumns(
            {
                "mid_price": mid_price(),
                "last_time": col("last_quote.time"),
                "last_seq": col("last_quote.seq"),
            }
        )

    def process_batch(new_quotes: DataFrame, batch_id: int) -> None:
        hourly_totals = compute_partial_quote_totals(new_quotes, timedelta(hours=1))
        table.merge(hourly_totals.drop("bucket_end"), merge_partials, batch_id)

    return start(quotes, process_batch, f"{table.path}/checkpoint", every)
