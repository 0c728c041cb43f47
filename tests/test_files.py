"""Tests for vendor CSV ingestion. All test data, including the corrupt files, is synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from marketlens.functions import parsing
from marketlens.jobs import futures
from marketlens.jobs.futures import load_contract_files, run_futures_job
from marketlens.jobs.ledger import file_ledger_table, quarantined_files
from marketlens.jobs.ticks import load_tick_files, run_tick_job, tick_table
from marketlens.operators.futures.panel import latest_prices
from marketlens.operators.ticks.flow import compute_flow_totals, liquidity_flow
from marketlens.schemas import QUOTES_SCHEMA, TICK_FILES_SCHEMA
from marketlens.sources import csv_records, vendor_files
from marketlens.sources.archive import restore_files
from marketlens.sources.csv_files import (
    LINE_NUMBER_BITS,
    MAX_WHOLE_FILE_BYTES_KEY,
    read_lines,
)
from marketlens.sources.store import Table
from tests.build import SESSION_DATE, make_timestamp, make_df, collect_sorted_rows

BOM = "\N{BYTE ORDER MARK}"
HEADER = "time,price,volume\n"
QUOTE_HEADER = "time,bid_price,bid_size,ask_price,ask_size\n"


def write_delivery_files(directory: Path, files: dict[str, str]) -> Path:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return directory


@pytest.fixture(params=["whole files", "blocks"])
def either_reader(request, configure):
    if request.param == "blocks":
        configure(MAX_WHOLE_FILE_BYTES_KEY, 0)
        configure("spark.sql.files.maxPartitionBytes", 64)


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parsing.parse_decimal,
            {"-1.5": -1.5, "7": 7.0, "1e-05": 0.00001},
            [" 1", "1\n", "1d", "Infinity", "1.2.3", "--", "１", "1e999"],
        ),
        (
            parsing.parse_integer,
            {"-5": -5, str(2**63 - 1): 2**63 - 1},
            ["1.0", "5 ", str(2**63)],
        ),
        (
            parsing.parse_compact_date,
            {"20240229": date(2024, 2, 29)},
            ["20230229", "20241301", "00000101", "2024-01-17", "2024011"],
        ),
        (
            lambda text: parsing.parse_tick_time(text, SESSION_DATE),
            {
                "9:30:00.5": make_timestamp("09:30:00.5"),
                "23:59:59.999999": make_timestamp("23:59:59.999999"),
            },
            [
                "09:30:00",
                "24:00:00.0",
                "09:60:00.0",
                "09:30:60.0",
                "9:3:00.0",
                "09:30:00.1234567",
            ],
        ),
    ],
)
def test_strict_parsers_return_null_for_invalid_values(spark, parse, good, bad):
    input_df = make_df(spark, "text STRING", [(text,) for text in (*good, *bad)])
    assert dict(
        collect_sorted_rows(input_df.withColumn("value", parse("text")))
    ) == good | dict.fromkeys(bad)


def test_csv_dialects_parse_to_same_rows(either_reader, spark, tmp_path):
    dialects = {
        "plain.csv": f"{HEADER}09:30:00.1,1.5,10\n09:29:00.0,,\n",
        "windows.csv": f"{BOM}\r\nvolume,time,price\r\n\r\n10,09:30:00.1,1.5\r\nNaN,09:29:00.0",
        "lone return.csv": "note,time,price,volume\na\rb,09:30:00.1,1.5,10\n\r,09:29:00.0\r",
        "quoted.csv": ',"price",note,"time",volume\n0,"1.5","a, ""b""",9:30:00.100,"10"\n'
        '1,"",é,"09:29:00.0","NaN",surplus\n',
        "wrapped 100%.csv": 'note,time,price,volume\n"two\n\nlines",09:30:00.1,1.5,10\n'
        '5" pipe,09:29:00.0\n',
    }
    trades_df = vendor_files.read_trades(
        spark, write_delivery_files(tmp_path, dialects), day=SESSION_DATE
    )
    rows = [
        (1, make_timestamp("09:30:00.1"), 1.5, 10),
        (2, make_timestamp("09:29"), None, None),
    ]
    expected = [
        (Path(name).stem, (file_index << LINE_NUMBER_BITS) + row_number, *values)
        for file_index, name in enumerate(sorted(dialects))
        for row_number, *values in rows
    ]
    assert (
        collect_sorted_rows(trades_df, "symbol", "seq", "time", "price", "volume")
        == expected
    )


def test_csv_writer_output_round_trips(either_reader, spark, tmp_path):
    codes = [
        "a,b",
        '"',
        'say ""',
        " padded ",
        "合成",
        "line\nbreak",
        "back\\slash",
        "#1",
    ]
    buffer = io.StringIO()
    header = ("fut_code", "list_date", "ts_code", "delist_date")
    csv.writer(buffer).writerows(
        [header, *((code, "", code, "20240119") for code in codes)]
    )
    contracts_df = vendor_files.read_contracts(
        spark, write_delivery_files(tmp_path, {"c.csv": buffer.getvalue()})
    )
    assert collect_sorted_rows(contracts_df) == [
        (code, code, None, date(2024, 1, 19)) for code in sorted(codes)
    ]


def test_row_numbers_follow_file_order_across_splits(spark, tmp_path, configure):
    configure(MAX_WHOLE_FILE_BYTES_KEY, 1000)
    configure("spark.sql.files.maxPartitionBytes", 3000)
    lines = "".join(f"{row_number},A,20240102,1\n\n" for row_number in range(1, 2001))
    write_delivery_files(tmp_path, {"p.csv": f"close,ts_code,trade_date,oi\n{lines}"})
    prices_df = vendor_files.read_daily_prices(spark, tmp_path / "p.csv")
    assert collect_sorted_rows(prices_df, "seq", "close") == [
        (row_number, row_number) for row_number in range(1, 2001)
    ]


def test_block_and_whole_file_readers_return_same_lines(spark, tmp_path, configure):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "\r", "a", "é"]
    files = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randint(1, 45)))
        for i in range(25)
    }
    write_delivery_files(
        tmp_path, files | {"blank.csv": "\n\r\n", "stray.csv": 'a\n"b\n' + "c\n" * 30}
    )
    layout = vendor_files.LAYOUTS["trade"]
    whole_file_rows = collect_sorted_rows(
        read_lines(spark, tmp_path, layout), "file_name", "row_no", "line"
    )
    configure(MAX_WHOLE_FILE_BYTES_KEY, 0)
    configure("spark.sql.files.maxPartitionBytes", 16)
    assert (
        collect_sorted_rows(
            read_lines(spark, tmp_path, layout), "file_name", "row_no", "line"
        )
        == whole_file_rows
    )


def test_no_rows_are_lost_when_split_size_changes_during_load(
    spark, tmp_path, configure, monkeypatch
):
    split_sizes = iter(range(3000, 90_000, 1700))
    original_materialize = csv_records.materialize
    task_counts = []

    def materialize_and_change_split_size(df):
        materialized_df = original_materialize(df)
        task_counts.append(len(materialized_df.inputFiles()))
        configure("spark.sql.files.maxPartitionBytes", next(split_sizes))
        return materialized_df

    configure(MAX_WHOLE_FILE_BYTES_KEY, 1000)
    configure("spark.sql.files.maxPartitionBytes", next(split_sizes))
    monkeypatch.setattr(csv_records, "materialize", materialize_and_change_split_size)
    lines = "".join(
        f'09:30:00.0,1,{row_number},"two\nlines"\n' for row_number in range(1, 501)
    )
    write_delivery_files(tmp_path / "in", {"1_2024-03-08_X.csv": HEADER + lines})
    load_tick_files(spark, tmp_path / "in", tmp_path, "trade")
    stored_df = tick_table(spark, tmp_path, "trade").read()
    assert collect_sorted_rows(stored_df, "row_no", "volume") == [
        (row_number, row_number) for row_number in range(1, 501)
    ]
    assert task_counts[0] > 3


def test_session_reader_uses_fewer_tasks_than_directories(spark, tmp_path, configure):
    configure(MAX_WHOLE_FILE_BYTES_KEY, 60)
    format_line = "09:30:00.0,1,{}\n".format
    n_dirs = 200
    for n in range(n_dirs):
        write_delivery_files(
            tmp_path / f"2024-03-08_S{n:03}",
            {"trade.csv": HEADER + format_line(n), "quote.csv": "x"},
        )
    write_delivery_files(
        tmp_path / "2024-03-08_S000*%2F+", {"trade.csv": HEADER + format_line(-1) * 5}
    )
    write_delivery_files(tmp_path / "2024-03-08_EMPTY", {"trade.csv": ""})

    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    trades_df = vendor_files.read_session_files(
        spark, f"{tmp_path}/2*/trade.{{csv,txt}}", "trade"
    )
    assert [
        row[1:] for row in collect_sorted_rows(trades_df, "seq", "symbol", "volume")
    ] == [
        *[("S000*/ ", -1)] * 5,
        *((f"S{n:03}", n) for n in range(n_dirs)),
    ]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < n_dirs


def test_later_file_supersedes_earlier_prices(spark, tmp_path):
    header = "ts_code,trade_date,close,oi\n"
    earlier_lines = "B,20240102,1,1\nA,20240102,100,1\n"
    later_lines = "A,20240102,200,1\n"
    write_delivery_files(
        tmp_path, {"1.csv": header + earlier_lines, "2.csv": header + later_lines}
    )
    prices_df = latest_prices(vendor_files.read_daily_prices(spark, tmp_path))
    assert collect_sorted_rows(prices_df, "ts_code", "close") == [("A", 200), ("B", 1)]


def test_trades_with_same_file_name_and_timestamp_remain_distinct(
    either_way, spark, tmp_path
):
    write_delivery_files(
        tmp_path / "a", {"trade.csv": f"{HEADER}09:31:00.0,10.5,100\n"}
    )
    write_delivery_files(tmp_path / "b", {"trade.csv": f"{HEADER}09:31:00.0,9.5,7\n"})
    trades_df = vendor_files.read_trades(spark, tmp_path / "*", "X", SESSION_DATE)
    quotes_df = make_df(
        spark, QUOTES_SCHEMA, [(1, "X", make_timestamp("09:30"), 9.0, 1, 11.0, 1)]
    )
    totals_df = compute_flow_totals(liquidity_flow(trades_df, quotes_df))
    assert collect_sorted_rows(totals_df, "take_buy_size", "take_sell_size") == [
        (100, 7)
    ]


def test_plain_reader_error_includes_file_and_row_number(spark, tmp_path):
    write_delivery_files(
        tmp_path, {"q.csv": f"{QUOTE_HEADER}09:30:00.0,1,1,2,1\n09:30:01.0,1,1,2x,1\n"}
    )
    with pytest.raises(SparkRuntimeException, match=r"row 2 of .*q\.csv"):
        vendor_files.read_quotes(spark, tmp_path, symbol="X").select("time").collect()


def test_invalid_files_are_fully_quarantined_with_reason(
    either_reader, spark, tmp_path
):
    valid_csv = f"{HEADER}09:30:00.0,1,1\n"
    files = {
        "1_2024-03-08_X.csv": valid_csv,
        "2_2024-03-08_X.csv": f"{valid_csv}\n09:30:01.0,1,1.5\nnoon,1,1\n",
        "3_2024-03-08_X.csv": valid_csv.replace("time", "TIME"),
        "4_2024-03-08_X.csv": "",
        "notes.csv": valid_csv,
    }
    load_tick_files(
        spark, write_delivery_files(tmp_path / "in", files), tmp_path, "trade"
    )
    stored_df = tick_table(spark, tmp_path, "trade").read()
    assert collect_sorted_rows(stored_df, "file_id", "time") == [
        (1, make_timestamp("09:30"))
    ]
    quarantined_df = quarantined_files(spark, tmp_path, "trade")
    assert collect_sorted_rows(
        quarantined_df, "file_id", "reason", "n_rows", "n_bad_rows", "first_bad_row"
    ) == [
        (2, "bad_cells", 3, 2, 2),
        (3, "bad_header", None, None, None),
        (4, "no_content", None, None, None),
        (None, "bad_name", 1, 0, None),
    ]


def test_keeps_latest_file_per_session_across_deliveries(spark, tmp_path):
    def make_trades_csv(price):
        return f"{HEADER}09:30:00.0,{price},1\n"

    deliveries = [
        {
            "5_2024-03-07_A.csv": make_trades_csv(1),
            "6_2024-03-08_A.csv": make_trades_csv(2),
        }
        | {
            "7_2024-03-08_B.csv": make_trades_csv(3),
            "8_2024-03-08_C.csv": make_trades_csv(4),
        },
        {
            "1_2024-03-08_A.csv": make_trades_csv(5),
            "10_2024-03-08_B.csv": make_trades_csv(6),
        }
        | {"11_2024-03-08_C.csv": HEADER},
    ]
    for index in (0, 1, 1):
        write_delivery_files(tmp_path / f"in{index}/trade", deliveries[index])
        write_delivery_files(tmp_path / f"in{index}/quote", {})
        bars_df, _ = run_tick_job(spark, tmp_path / f"in{index}", tmp_path)
    assert collect_sorted_rows(bars_df, "symbol", "close", "n_trd") == [
        ("A", 1, 1),
        ("A", 2, 1),
        ("B", 6, 1),
    ]
    replaced_df = (
        file_ledger_table(spark, tmp_path, "trade")
        .read()
        .filter(col("status") == "replaced")
    )
    assert collect_sorted_rows(replaced_df, "file_id") == [(1,), (7,), (8,)]


def test_symbols_round_trip_through_file_names(spark, tmp_path):
    symbols = ["", "A/B", "_x", "a b+c%20", "é:*[1]"]
    content = f"{HEADER}09:30:00.0,1,1"
    files = [
        (-i, symbol, SESSION_DATE, "trade", content) for i, symbol in enumerate(symbols)
    ]
    restored_dir = restore_files(make_df(spark, TICK_FILES_SCHEMA, files), ["trade"])
    load_tick_files(spark, f"{restored_dir}/trade", tmp_path, "trade")
    assert collect_sorted_rows(
        tick_table(spark, tmp_path, "trade").read(), "symbol"
    ) == [(s,) for s in symbols]


def test_archive_audit_reports_file_status_and_row_count(either_reader, spark):
    contents = [None, "", BOM, "\n", HEADER, f"{HEADER},,\n", f"{HEADER} \n"]
    files = [
        (i, "X", SESSION_DATE, "trade", content) for i, content in enumerate(contents)
    ]
    audit_df = vendor_files.audit_tick_archive(make_df(spark, TICK_FILES_SCHEMA, files))
    assert [
        row[1:] for row in collect_sorted_rows(audit_df, "file_id", "status", "n_rows")
    ] == [
        *[("no_content", None)] * 2,
        *[("bad_header", None)] * 2,
        ("replaced", 0),
        ("loaded", 1),
        ("bad_cells", 1),
    ]


def test_contract_upsert_keeps_entire_last_row_from_latest_file(spark, tmp_path):
    header = "ts_code,fut_code,list_date,delist_date\n"
    newer_files = {"2.csv": f"{header}A,X,20240101,20240301\nA,Y,,\n,Z,,\n"}
    older_files = {
        "1.csv": f"{header}A,W,20230101,20230301\nB,W,,\n",
        "3.csv": f"{header}B,V,,20240230",
    }
    for name, files in (("newer", newer_files), ("older", older_files)):
        contracts_df = load_contract_files(
            spark, write_delivery_files(tmp_path / name, files), tmp_path
        )
    stored_rows = collect_sorted_rows(
        contracts_df, "ts_code", "fut_code", "delist_date", "file_id"
    )
    assert stored_rows == [("A", "Y", None, 2), ("B", "W", None, 1)]


def test_futures_job_is_idempotent(spark, tmp_path):
    contracts_csv = (
        "ts_code,fut_code,list_date,delist_date\nA,X,,20240102\nB,X,,20240202\n"
    )
    prices_csv = "ts_code,trade_date,close,oi\nA,20240101,10,1\nA,20240102,11,1\nB,20240103,12,1\n"
    write_delivery_files(tmp_path / "ref", {"1.csv": contracts_csv})
    write_delivery_files(tmp_path / "price", {"2.csv": prices_csv})
    for _ in range(2):
        series_df = run_futures_job(spark, tmp_path, tmp_path / "out", n=1)
    assert series_df.count() == 6
    rolls = collect_sorted_rows(
        Table(spark, tmp_path / "out/roll_dates").read(), "series", "ts_code", "px_adj"
    )
    assert rolls == [("c1", "A", 11), ("c1", "B", 12), ("v1", "A", 11), ("v1", "B", 12)]


def test_delivery_rewrites_only_affected_ledger_partitions(spark, tmp_path):
    valid_csv = f"{HEADER}09:30:00.0,1,1\n"
    initial_files = {
        "1_2024-03-07_A.csv": valid_csv,
        "2_2024-03-07_B.csv": "",
        "3_2024-03-08_A.csv": "",
    }
    for name, files in (
        ("first", initial_files),
        ("mended", {"3_2024-03-08_A.csv": valid_csv}),
    ):
        load_tick_files(
            spark, write_delivery_files(tmp_path / name, files), tmp_path, "trade"
        )
    ledger = file_ledger_table(spark, tmp_path, "trade")
    assert collect_sorted_rows(ledger.last_written(), "file_id", "status") == [
        (3, "loaded")
    ]
    assert collect_sorted_rows(ledger.read(), "file_id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        quarantined_files(spark, tmp_path, "trade"), "file_id"
    ) == [(2,)]


def test_only_changed_products_are_rebuilt_even_after_crash(
    spark, tmp_path, monkeypatch
):
    header = "ts_code,fut_code,list_date,delist_date\n"
    products_per_call = []
    original_continuous_series = futures.continuous_series

    def crash_once(panel, n):
        products_per_call.append(
            collect_sorted_rows(panel.select("fut_code").distinct())
        )
        if len(products_per_call) == 1:
            raise OSError("planned crash")
        return original_continuous_series(panel, n)

    contract_lines = "".join(
        f"{code},{product},,20240202\n" for code, product in ("AX", "BY", "CZ")
    )
    prices_csv = (
        "ts_code,trade_date,close,oi\nA,20240101,1,1\nB,20240101,2,1\nC,20240101,3,1\n"
    )
    write_delivery_files(tmp_path / "ref", {"1.csv": header + contract_lines})
    write_delivery_files(tmp_path / "price", {"2.csv": prices_csv})
    run_futures_job(spark, tmp_path, tmp_path / "out", n=1)

    write_delivery_files(tmp_path / "ref", {"3.csv": f"{header}A,W,,20240202\n"})
    write_delivery_files(
        tmp_path / "price", {"4.csv": prices_csv.replace(",2,", ",20,")}
    )
    monkeypatch.setattr(futures, "continuous_series", crash_once)
    with pytest.raises(OSError, match="planned crash"):
        run_futures_job(spark, tmp_path, tmp_path / "out", n=1)
    series_df = run_futures_job(spark, tmp_path, tmp_path / "out", n=1)
    assert products_per_call == [[("W",), ("Y",)]] * 2
    for stored_df in (series_df, Table(spark, tmp_path / "out/roll_dates").read()):
        most_active_df = stored_df.filter("series = 'v1'")
        assert collect_sorted_rows(most_active_df, "fut_code", "px") == [
            ("W", 1),
            ("Y", 20),
            ("Z", 3),
        ]
