"""Ingest tick files into the trade, quote, bar and liquidity flow tables."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.functions.parsing import PLACEHOLDER_DATE
from marketlens.functions.temporal import BAR_WIDTH, bucket_date
from marketlens.jobs.ledger import (
    file_ledger_table,
    get_ledger_partitions,
    merge_with_ledger,
)
from marketlens.jobs.parallel import run_in_parallel
from marketlens.operators.ticks.bars import bars
from marketlens.operators.ticks.flow import liquidity_flow
from marketlens.operators.ticks.selection import SESSION_KEY
from marketlens.operators.ticks.totals import (
    merge_totals,
    compute_partial_trade_totals,
    with_trade_statistics,
)
from marketlens.sources.store import Table
from marketlens.sources.vendor_files import (
    LAYOUTS,
    TICK_KINDS,
    combine_time_and_date,
    read_delivery,
    read_quotes,
    read_session_files,
    read_trades,
    with_tick_status,
)
from marketlens.sources.workspace import cached, materialize


def tick_table(spark: SparkSession, out_dir: str, kind: str) -> Table:
    """Return the ``trades`` or ``quotes`` table, partitioned by session date."""
    return Table(spark, f"{out_dir}/{kind}s", col("session_date"))


def bucket_table(spark: SparkSession, out_dir: str, name: str) -> Table:
    """Return a table partitioned by the session date of its ``bucket_end`` column."""
    return Table(spark, f"{out_dir}/{name}", bucket_date())


def load_tick_files(
    spark: SparkSession, folder: str, out_dir: str, kind: str
) -> DataFrame:
    """Load a folder of trade or quote files and return the symbols and dates they replace.

    Any validation error quarantines the entire file. For each symbol and session, only the
    accepted file with the highest id across this and earlier deliveries is used.
    """
    files, lines = read_delivery(spark, folder, kind)
    table = tick_table(spark, out_dir, kind)
    ledger = file_ledger_table(spark, out_dir, kind)
    with cached(files.withColumn("kind", lit(kind))) as files:
        ledger_partitions = get_ledger_partitions(files, ledger)
        with cached(
            with_tick_status(merge_with_ledger(files, ledger, ledger_partitions))
        ) as ledger_entries:
            loaded = ledger_entries.filter(col("status") == "loaded").join(
                files, "file_name", "left_semi"
            )
            ticks = (
                lines.join(loaded, "file_name")
                .withColumn(
                    "time", combine_time_and_date(col("time"), col("session_date"))
                )
                .select("file_id", "row_no", *SESSION_KEY, *LAYOUTS[kind])
            )
            table.replace_groups(loaded.select(*SESSION_KEY), ticks)
            ledger.replace(ledger_partitions, ledger_entries)
    loaded = ledger.last_written().filter(col("status") == "loaded")
    return loaded.join(files, "file_name", "left_semi").select(*SESSION_KEY)


def run_tick_job(
    spark: SparkSession, in_dir: str, out_dir: str, width: timedelta = BAR_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Ingest the delivery in ``in_dir`` and return the stored bars and liquidity flow."""
    apply_tick_delivery(spark, in_dir, out_dir, width)
    return read_bars_and_flow(spark, out_dir)


def apply_tick_delivery(
    spark: SparkSession, in_dir: str, out_dir: str, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Load ``<in_dir>/trade`` and ``<in_dir>/quote`` and return the affected symbols and dates.

    Bars and liquidity flow are recomputed only for those sessions, or rebuilt in full if either
    result table is missing.
    """
    trade_sessions, quote_sessions = run_in_parallel(
        spark,
        lambda: load_tick_files(spark, f"{in_dir}/trade", out_dir, "trade"),
        lambda: load_tick_files(spark, f"{in_dir}/quote", out_dir, "quote"),
    )
    affected_sessions = trade_sessions.unionByName(quote_sessions).distinct()
    tick_tables = [tick_table(spark, out_dir, kind) for kind in TICK_KINDS]
    if not all(table.exists() for table in _result_tables(spark, out_dir)):
        _write_bars_and_flow(
            *(_to_tick_feed(table.read()) for table in tick_tables), out_dir, width
        )
        return affected_sessions
    affected_sessions = materialize(affected_sessions)
    dates = tick_tables[0].partitions_of(affected_sessions)
    ticks = (
        table.read(dates).join(affected_sessions, list(SESSION_KEY), "left_semi")
        for table in tick_tables
    )
    _write_bars_and_flow(*map(_to_tick_feed, ticks), out_dir, width, affected_sessions)
    return affected_sessions


def run_plain_tick_job(
    spark: SparkSession,
    trade_path: str,
    quote_path: str,
    out_dir: str,
    symbol: str = "",
    day: date = PLACEHOLDER_DATE,
    by_folder: bool = False,
    width: timedelta = BAR_WIDTH,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild and return the stored bars and liquidity flow from plain CSV files of any name.

    With ``by_folder``, the paths are globs such as ``ticks/*/trade.csv``, and each pair's folder
    is named ``<date>_<symbol>``. Any malformed line fails the job before output is written.
    """

    def read_ticks(kind: str, path: str) -> DataFrame:
        if by_folder:
            return materialize(read_session_files(spark, path, kind))
        reader = read_trades if kind == "trade" else read_quotes
        return materialize(reader(spark, path, symbol, day))

    read_tasks = (
        partial(read_ticks, "trade", trade_path),
        partial(read_ticks, "quote", quote_path),
    )
    _write_bars_and_flow(*run_in_parallel(spark, *read_tasks), out_dir, width)
    return read_bars_and_flow(spark, out_dir)


def read_bars_and_flow(
    spark: SparkSession, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current ``bars`` and ``liquidity_flow`` tables."""
    bar_table, flow_table = _result_tables(spark, out_dir)
    return bar_table.read(), flow_table.read()


def _result_tables(spark: SparkSession, out_dir: str) -> tuple[Table, Table]:
    return bucket_table(spark, out_dir, "bars"), bucket_table(
        spark, out_dir, "liquidity_flow"
    )


def _to_tick_feed(loaded: DataFrame) -> DataFrame:
    """Use line numbers as sequence numbers, since each symbol's session comes from one file."""
    return loaded.withColumnRenamed("row_no", "seq")


def _write_bars_and_flow(
    trades: DataFrame,
    quotes: DataFrame,
    out_dir: str,
    width: timedelta,
    sessions: DataFrame | None = None,
) -> None:
    """Overwrite bars and liquidity flow for ``sessions``, or both tables in full if it is None."""
    spark = trades.sparkSession

    def write_table(table: Table, compute: Callable[..., DataFrame]) -> None:
        new_rows = compute(trades, quotes, width)
        if sessions is None:
            return table.overwrite(new_rows)
        dates = tick_table(spark, out_dir, "trade").partitions_of(sessions)
        existing_rows = table.read(dates).withColumn("session_date", bucket_date())
        unchanged_rows = existing_rows.join(
            sessions, list(SESSION_KEY), "left_anti"
        ).drop("session_date")
        return table.replace(dates, new_rows.unionByName(unchanged_rows))

    steps = zip(_result_tables(spark, out_dir), (bars, liquidity_flow))
    run_in_parallel(spark, *(partial(write_table, *step) for step in steps))


def merge_trades_into_bars(
    trades: DataFrame, out_dir: str, batch: int, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Merge a numbered batch of trades into ``trade_bars`` and return the updated table.

    Trades may arrive arbitrarily late. Partial aggregates are stored with each bar, so earlier
    trades are never reread.
    """
    table = bucket_table(trades.sparkSession, out_dir, "trade_bars")
    table.merge(
        compute_partial_trade_totals(trades, width),
        lambda totals: with_trade_statistics(merge_totals(totals)),
        batch,
    )
    return table.read()
