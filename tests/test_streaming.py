"""Streaming results must match batch results despite out-of-order data and mid-batch failures."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marketlens.jobs.auctions import read_all_snapshots, run_table, snapshot_inventory
from marketlens.plans import incremental_sql
from marketlens.schemas import CONTRACTS_SCHEMA
from marketlens.sources.filesystem import Folder, OwnedPath
from marketlens.sources.inputs import read_stream, read_table
from marketlens.sources.store import Table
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
from tests import markets
from tests.build import (
    SESSION_DATE,
    make_timestamp,
    make_run_responses,
    make_fetch_time,
    make_df,
    write_landing_file,
    record,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows, run_sql

# Output table -> (streaming job, input names, SQL for the expected result).
STREAMS = {
    "live_bars": (start_bars, ("trades", "quotes"), incremental_sql.STREAM_TICK_BARS),
    "live_flow": (
        start_liquidity_flow,
        ("trades", "quotes"),
        incremental_sql.LIQUIDITY_FLOW,
    ),
    "latest_quotes": (
        start_latest_quotes,
        ("quotes",),
        incremental_sql.STREAM_LATEST_QUOTES,
    ),
    "captured_trades": (
        start_trade_capture,
        ("trades",),
        incremental_sql.STREAM_TRADE_DEDUP,
    ),
    "sliding_vwap": (
        start_sliding_vwap,
        ("trades",),
        incremental_sql.STREAM_SLIDING_VWAP,
    ),
    "trade_bursts": (
        start_trade_bursts,
        ("trades",),
        incremental_sql.STREAM_TRADE_BURSTS,
    ),
    "roll_events": (
        start_roll_events,
        ("contracts", "daily_prices"),
        incremental_sql.STREAM_ROLL_EVENTS,
    ),
    "live_series": (
        start_series_refresh,
        ("contracts", "daily_prices"),
        incremental_sql.STREAM_SERIES_REFRESH,
    ),
}


@pytest.fixture(scope="module")
def crashes():
    """Map a table path to ``before`` or ``after`` to inject a failure around its next commit."""
    crash_points = {}
    original_commit = Folder.create_text

    def commit_with_failure(folder: Folder, name: str, text: str) -> OwnedPath:
        crash_point = crash_points.pop(Path(folder.path).parent, None)
        file = None if crash_point == "before" else original_commit(folder, name, text)
        if crash_point:
            raise OSError("planned crash")
        return file

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", commit_with_failure)
        yield crash_points


def crash_twice_then_finish(crashes, table_path: Path, start_query) -> None:
    for crash_point in ("before", "after"):
        crashes[table_path] = crash_point
        with pytest.raises(StreamingQueryException, match="planned crash"):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> Path:
    return Path(markets.write_market_data(tmp_path_factory.mktemp("streams")))


@pytest.fixture(scope="module")
def outcomes(spark, market, crashes):
    def run_stream(table: str):
        job, inputs, _ = STREAMS[table]
        job_dir = market / f"job for {table}"
        out_dir = job_dir / "tables"
        job_dir.mkdir()

        def read_input(name: str):
            if name == "contracts":
                return read_table(spark, market, name)
            return read_stream(spark, job_dir / name, name)

        def start_query():
            return job(*map(read_input, inputs), out_dir)

        for batch_index in (0, 1):
            for name in inputs:
                write_landing_file(
                    job_dir, name, getattr(markets, name)()[batch_index::2]
                )
            if batch_index:
                crash_twice_then_finish(crashes, out_dir / table, start_query)
            else:
                start_query().awaitTermination()
        return out_dir

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {table: pool.submit(run_stream, table) for table in STREAMS}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_matches_batch_after_late_data_and_crashes(
    spark, market, outcomes, table
):
    expected = run_sql(STREAMS[table][2], market)
    actual_df = Table(spark, outcomes[table].result() / table).read()
    assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)


def test_trades_without_timestamps_are_quarantined_once(spark, outcomes):
    quarantined_df = Table(
        spark, outcomes["captured_trades"].result() / "untimed_trades"
    ).read()
    expected = {(seq,) for seq, _, time, *_ in markets.trades() if time is None}
    assert collect_sorted_rows(quarantined_df, "seq") == sorted(expected)


def test_late_trade_merges_two_bursts(spark, tmp_path):
    def ingest_and_collect_bursts(*trades):
        write_landing_file(
            tmp_path,
            "trades",
            [(seq, "X", make_timestamp(time_str), 1.0, 1) for seq, time_str in trades],
        )
        stream = read_stream(spark, tmp_path / "trades", "trades")
        start_trade_bursts(stream, tmp_path).awaitTermination()
        return collect_sorted_rows(
            Table(spark, tmp_path / "trade_bursts").read(), "start_time", "n_trd"
        )

    assert ingest_and_collect_bursts((1, "10:00:00"), (2, "10:00:20")) == [
        (make_timestamp("10:00"), 1),
        (make_timestamp("10:00:20"), 1),
    ]
    assert ingest_and_collect_bursts((3, "10:00:10"), (2, "10:00:20")) == [
        (make_timestamp("10:00"), 3)
    ]


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def n_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def track_scanned_files(monkeypatch) -> set[Path]:
    """Patch ``Table._scan`` and return a set that records the files read by subsequent scans."""
    scanned_files, original_scan = set(), Table._scan

    def spy_scan(table, head, folders):
        scanned_files.update(
            file
            for name in folders
            for file in list_parquet_files(f"{table.path}/data/{name}")
        )
        return original_scan(table, head, folders)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    return scanned_files


@pytest.mark.parametrize(
    "table", ["live_flow", "captured_trades", "sliding_vwap", "trade_bursts"]
)
def test_batch_with_week_late_data_avoids_full_scan_and_rewrite(
    spark, tmp_path, monkeypatch, table
):
    job, inputs, _ = STREAMS[table]

    def ingest_batch(first_seq, times):
        ticks = list(enumerate(times, first_seq))
        write_landing_file(
            tmp_path, "trades", [(seq, "X", time, 2.0, 1) for seq, time in ticks]
        )
        write_landing_file(
            tmp_path,
            "quotes",
            [(seq, "X", time, 1.0, 1, 3.0, 1) for seq, time in ticks],
        )
        streams = (read_stream(spark, tmp_path / name, name) for name in inputs)
        job(*streams, tmp_path / "out").awaitTermination()
        return list_parquet_files(tmp_path / "out")

    week_before = make_timestamp("10:00", SESSION_DATE - timedelta(days=7))
    existing_files = ingest_batch(
        0,
        [
            week_before,
            *(make_timestamp("09:30") + timedelta(minutes=n) for n in range(365)),
        ],
    )
    scanned_files = track_scanned_files(monkeypatch)
    new_files = (
        ingest_batch(
            1000, [make_timestamp("15:36"), week_before + timedelta(seconds=5)]
        )
        - existing_files
    )
    assert 0 < n_rows(new_files) < n_rows(existing_files) / 12 > n_rows(scanned_files)


def test_restated_price_reprocesses_only_affected_month(spark, tmp_path, monkeypatch):
    first_day = date(2022, 1, 1)
    restated_day = date(2022, 6, 15)
    contracts = make_df(
        spark,
        CONTRACTS_SCHEMA,
        [(code, "P", first_day, date(2025, 1, 1)) for code in "AB"],
    )

    def ingest_batch(prices):
        write_landing_file(tmp_path, "daily_prices", prices)
        stream = read_stream(spark, tmp_path / "daily_prices", "daily_prices")
        start_roll_events(contracts, stream, tmp_path / "out").awaitTermination()
        return list_parquet_files(tmp_path / "out")

    existing_files = ingest_batch(
        [(n, "A", first_day + timedelta(days=n), 1.0, 5.0) for n in range(730)]
    )
    scanned_files = track_scanned_files(monkeypatch)
    new_files = ingest_batch([(1000, "B", restated_day, 1.0, 9.0)]) - existing_files
    assert 0 < n_rows(new_files) < n_rows(existing_files) / 6 > n_rows(scanned_files)
    assert Table(spark, tmp_path / "out/roll_events").read().count() == 2


def test_new_response_does_not_rescan_pending_runs_from_other_days(
    spark, tmp_path, monkeypatch
):
    runs = [make_run_responses(day, [record()]) for day in range(1, 21)]

    def ingest_batch(responses):
        write_landing_file(tmp_path, "responses", responses)
        stream = read_stream(spark, tmp_path / "responses", "responses")
        ingest_auctions_incremental(stream, tmp_path / "out").awaitTermination()
        return list_parquet_files(tmp_path / "out/pending_responses")

    pending_files = ingest_batch([response for run in runs for response in run[:8]])
    scanned_files = track_scanned_files(monkeypatch)
    new_files = ingest_batch([runs[2][8]]) - pending_files
    assert (
        n_rows(pending_files),
        n_rows(scanned_files & pending_files),
        n_rows(new_files),
    ) == (160, 8, 9)


def test_late_trade_merges_into_multi_hour_burst_spanning_midnight(spark, tmp_path):
    times = [
        make_timestamp("22:50") + timedelta(seconds=10 * step) for step in range(720)
    ]
    for trades in (enumerate(times), [(999, make_timestamp("23:45:01"))]):
        write_landing_file(
            tmp_path, "trades", [(seq, "X", time, 1.0, 1) for seq, time in trades]
        )
        stream = read_stream(spark, tmp_path / "trades", "trades")
        start_trade_bursts(stream, tmp_path).awaitTermination()
    bursts = Table(spark, tmp_path / "trade_bursts").read()
    assert collect_sorted_rows(bursts, "start_time", "end_time", "n_trd") == [
        (times[0], times[-1], 721)
    ]


def test_restart_with_new_checkpoint_is_rejected(spark, tmp_path):
    def run_stream():
        stream = read_stream(spark, tmp_path / "quotes", "quotes")
        start_latest_quotes(stream, tmp_path).awaitTermination()

    write_landing_file(
        tmp_path, "quotes", [(1, "X", make_timestamp("10:00"), 1.0, 1, 3.0, 1)]
    )
    run_stream()
    (tmp_path / "latest_quotes/checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="another stream"):
        run_stream()


def test_running_stream_ingests_and_compacts_new_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marketlens.streaming.trades.MAX_APPENDS", 1)
    trades = [(seq, "X", make_timestamp("10:00"), 1.0, 1) for seq in range(3)]
    write_landing_file(tmp_path, "trades", trades[:1])
    stream = read_stream(spark, tmp_path / "trades", "trades")
    query = start_sliding_vwap(stream, tmp_path, every=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "trades", trades)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_sorted_rows(Table(spark, tmp_path / "sliding_vwap").read(), "n_trd")
        == [(3,)] * 6
    )
    assert len(Table(spark, tmp_path / "sliding_vwap/seen").read().inputFiles()) == 1


def test_run_is_buffered_until_complete_and_written_exactly_once(
    spark, tmp_path, crashes
):
    split_run = make_run_responses(1, [record()] * 2, [record()])
    complete_run = make_run_responses(2, [record()])
    rejected_run = make_run_responses(3, [record(cusip="")])
    incomplete_run = make_run_responses(4, [record()])[:9]

    def start_query():
        stream = read_stream(spark, tmp_path / "responses", "responses")
        return ingest_auctions_incremental(stream, tmp_path)

    def collect_inventory():
        return collect_sorted_rows(
            snapshot_inventory(spark, tmp_path), "version", "target", "n_rows"
        )

    write_landing_file(
        tmp_path,
        "responses",
        split_run[:6] * 2 + complete_run + rejected_run + incomplete_run,
    )
    start_query().awaitTermination()
    assert collect_inventory() == [(make_fetch_time(2), "auctioned", 1)]

    write_landing_file(
        tmp_path, "responses", split_run[5:] + complete_run + rejected_run[:3]
    )
    crash_twice_then_finish(crashes, tmp_path / "upcoming", start_query)
    assert collect_inventory() == [
        (make_fetch_time(1), "auctioned", 2),
        (make_fetch_time(1), "upcoming", 1),
        (make_fetch_time(2), "auctioned", 1),
    ]
    reasons = collect_sorted_rows(
        run_table(spark, tmp_path).read(), "fetched_at", "reason"
    )
    assert [reason for _, reason in reasons] == [None, None, "bad_cusip", "incomplete"]
    pending_df = Table(spark, tmp_path / "pending_responses").read()
    assert collect_sorted_rows(pending_df, "fetched_at") == [(make_fetch_time(4),)] * 9


def test_json_files_are_read_once_without_per_file_checkpoint_entries(spark, tmp_path):
    # The response body and the text used to corrupt already ingested files are synthetic.
    body = '[\r\n{"cusip": "TEST00AA1", "notice": "é📌"}\n]\n'
    run_dir = tmp_path / "landing/2024/March/A+B 100%/20240308T060000"
    out_dir = tmp_path / "out"
    run_dir.mkdir(parents=True)
    for responses in (make_run_responses(1, body)[:6], make_run_responses(1, body)[6:]):
        for file in run_dir.iterdir():
            file.write_text("spoilt")
        for *_, feed, kind, _, text in responses:
            (run_dir / f"{feed}_{kind}.json").write_bytes(text.encode())
        ingest_auction_files(spark, tmp_path / "landing", out_dir).awaitTermination()

    assert collect_sorted_rows(
        read_all_snapshots(spark, out_dir), "issuer", "blob"
    ) == [("A+B 100%", body)]
    source_logs = list(out_dir.glob("pending_responses/checkpoint/sources/*/[0-9]*"))
    assert source_logs and not any(".json" in log.read_text() for log in source_logs)


def test_write_to_two_month_partitions_does_not_sort_blobs(
    spark, tmp_path, monkeypatch
):
    partitioned_write_columns = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        partitioned_write_columns.append(set(writer._df.columns))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    responses = make_run_responses(1, [record()] * 2)
    write_landing_file(
        tmp_path,
        "responses",
        responses
        + [(*row[:2], make_timestamp("06:00"), *row[3:]) for row in responses],
    )
    stream = read_stream(spark, tmp_path / "responses", "responses")
    ingest_auctions_incremental(stream, tmp_path).awaitTermination()

    table = Table(spark, tmp_path / "auctioned")
    versions_by_month = {
        month: collect_sorted_rows(table.read([month]), "version")
        for month in table.partitions()
    }
    assert versions_by_month == {
        "2023-11-01": [(make_fetch_time(1),)] * 2,
        "2024-03-01": [(make_timestamp("06:00"),)] * 2,
    }
    assert not any(
        {"position", "blob"} <= columns for columns in partitioned_write_columns
    )


def test_large_batch_with_duplicate_run_is_split_into_small_partitions(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    runs = [
        make_run_responses(1, [record(), record(cusip=None)], issuer=f"{n:02}")
        for n in range(80)
    ]
    max_partition_sizes = {}

    def get_max_partition_size(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    def track_partition_sizes(method_name, df_arg_index):
        original_write = getattr(Table, method_name)

        def spy_write(table, *args):
            max_partition_sizes[Path(table.path).name] = get_max_partition_size(
                args[df_arg_index]
            )
            original_write(table, *args)

        monkeypatch.setattr(Table, method_name, spy_write)

    def ingest_batch(batch_runs):
        write_landing_file(
            tmp_path, "responses", [response for run in batch_runs for response in run]
        )
        stream = read_stream(spark, tmp_path / "responses", "responses")
        ingest_auctions_incremental(stream, tmp_path).awaitTermination()

    ingest_batch(runs[:1])
    track_partition_sizes("append_unpacked", 0)
    track_partition_sizes("replace_groups", 1)
    ingest_batch(runs[:40] + [run[:1] for run in runs[40:]])

    inventory = snapshot_inventory(spark, tmp_path)
    assert collect_sorted_rows(inventory, "n_rows", "n_cusips") == [(2, 1)] * 40
    assert Table(spark, tmp_path / "pending_responses").read().count() == 40
    assert (
        max(
            max_partition_sizes["auctioned"],
            max_partition_sizes["pending_responses"],
            get_max_partition_size(inventory),
        )
        <= 15
    )
