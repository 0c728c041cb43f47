"""Command-line interface for running the daily jobs and predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketlens import schemas
from marketlens.functions.parsing import PLACEHOLDER_DATE
from marketlens.jobs.auctions import ingest_auctions
from marketlens.jobs.futures import (
    SERIES_BUILDERS,
    build_product_series,
    run_futures_job,
    run_plain_futures_job,
)
from marketlens.jobs.ledger import quarantined_files
from marketlens.jobs.ticks import run_plain_tick_job, run_tick_job
from marketlens.operators.auctions.records import BLOB_MODES
from marketlens.operators.frames import union_all
from marketlens.plans.catalog import get_all_queries
from marketlens.plans.inputs import read_futures
from marketlens.session import get_session, build_local_conf
from marketlens.sources.inputs import read_stream
from marketlens.sources.response_files import read_response_files
from marketlens.sources.store import Table
from marketlens.sources.vendor_files import FUTURES_KINDS, TICK_KINDS
from marketlens.sources.workspace import scratch_scope
from marketlens.streaming.auctions import (
    ingest_auction_files,
    ingest_auctions_incremental,
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in get_all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    spark_conf = build_local_conf(options.local) if options.local else {}
    spark = get_session(
        spark_conf | dict(setting.split("=", 1) for setting in options.conf)
    )
    with scratch_scope():
        options.run(spark, options)


def _ticks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load IN_DIR/trade and IN_DIR/quote; store bars and liquidity flow."""
    run_tick_job(
        spark, options.in_dir, options.out_dir, timedelta(minutes=options.minutes)
    )
    _show_quarantine(spark, options.out_dir, TICK_KINDS)


def _run_futures(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load IN_DIR/ref and IN_DIR/price; store continuous series and roll dates."""
    run_futures_job(spark, options.in_dir, options.out_dir, options.n)
    _show_quarantine(spark, options.out_dir, FUTURES_KINDS)


def _run_plain_ticks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn your own TRADES and QUOTES files into bars and liquidity flow."""
    paths = (options.trades, options.quotes, options.out_dir)
    bar_width = timedelta(minutes=options.minutes)
    run_plain_tick_job(
        spark, *paths, options.symbol, options.date, options.by_folder, bar_width
    )


def _run_plain_futures(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn your own CONTRACTS and PRICES files into continuous series and roll dates."""
    run_plain_futures_job(
        spark, options.contracts, options.prices, options.out_dir, options.n
    )


def _run_auctions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the saved feed responses in ARCHIVE and append the accepted runs."""
    if options.json:
        responses = read_response_files(spark, options.archive)
    else:
        responses = spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(options.archive)
    runs = ingest_auctions(
        responses, options.out_dir, blob=options.blob, strict=options.strict
    )
    runs.groupBy("accepted", "reason").count().show(truncate=False)


def _run_incremental_auctions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the runs whose responses have arrived in LANDING since the last call."""
    if options.json:
        streaming_query = ingest_auction_files(spark, options.landing, options.out_dir)
    else:
        responses = read_stream(spark, options.landing, "responses")
        streaming_query = ingest_auctions_incremental(responses, options.out_dir)
    streaming_query.awaitTermination()


def _run_series(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one futures product's continuous series."""
    contracts, prices = read_futures(spark, options.data_dir)
    _save_or_show(
        build_product_series(
            contracts, prices, options.product, options.method, options.n
        ),
        options,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on the Parquet tables in DATA_DIR."""
    _save_or_show(get_all_queries()[options.name](spark, options.data_dir), options)


def _table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or export a table that a job has stored."""
    if options.paths:
        print(*Table(spark, options.path).paths(), sep="\n")
    else:
        _save_or_show(Table(spark, options.path).read(), options)


def _show_quarantine(spark: SparkSession, out_dir: str, kinds: Sequence[str]) -> None:
    rejected = union_all(
        quarantined_files(spark, out_dir, kind).withColumn("kind", lit(kind))
        for kind in kinds
    )
    rejected.groupBy("kind", "reason").agg(count("*").alias("quarantined_files")).show()


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketlens", description="Market-data jobs on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional, metavar=positional.upper())
        return command

    ticks = add_command("ticks", _ticks, "in_dir", "out_dir")
    plain_ticks = add_command(
        "plain-ticks", _run_plain_ticks, "trades", "quotes", "out_dir"
    )
    plain_ticks.add_argument(
        "--symbol", default="", help="the instrument of a single pair of files"
    )
    plain_ticks.add_argument(
        "--date", type=date.fromisoformat, default=PLACEHOLDER_DATE, help="its session"
    )
    plain_ticks.add_argument(
        "--by-folder", action="store_true", help="pairs lie in DATE_SYMBOL folders"
    )
    plain_futures = add_command(
        "plain-futures", _run_plain_futures, "contracts", "prices", "out_dir"
    )
    futures = add_command("futures", _run_futures, "in_dir", "out_dir")
    auctions = add_command("auctions", _run_auctions, "archive", "out_dir")
    auctions.add_argument(
        "--blob", choices=BLOB_MODES, default="response", help="JSON kept per row"
    )
    auctions.add_argument(
        "--strict", action="store_true", help="fail on any faulty run"
    )
    new_auctions = add_command(
        "new-auctions", _run_incremental_auctions, "landing", "out_dir"
    )
    series = add_command("series", _run_series, "data_dir", "product")
    series.add_argument("method", choices=SERIES_BUILDERS)
    query = add_command("query", _run_query, "data_dir")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    table = add_command("table", _table, "path")
    table.add_argument(
        "--paths", action="store_true", help="list its current Parquet folders"
    )

    for command in (ticks, plain_ticks):
        command.add_argument("--minutes", type=int, default=5, help="width of a bar")
    for command in (auctions, new_auctions):
        command.add_argument(
            "--json", action="store_true", help="the responses are JSON files"
        )
    for command in (futures, plain_futures, series):
        command.add_argument(
            "-n", type=int, default=3, help="number of series of each kind"
        )
    for command in (series, query, table):
        command.add_argument(
            "--save", metavar="PATH", help="write Parquet to this new folder"
        )
    return parser
