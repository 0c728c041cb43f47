"""Tests for the command-line interface."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from marketlens.cli import main
from marketlens.plans.catalog import get_all_queries
from marketlens.sources.store import Table
from tests.build import (
    make_timestamp,
    make_run_responses,
    write_landing_file,
    record,
    collect_sorted_rows,
)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_saved_query_result_is_readable_after_scratch_cleanup(
    spark, data_dir, tmp_path
):
    main(["query", data_dir, "auction_invalid_values", "--save", f"{tmp_path}/saved"])
    assert spark.read.parquet(f"{tmp_path}/saved").count() > 0


def test_series_builds_only_requested_product_and_method(spark, data_dir, tmp_path):
    main(
        [
            "series",
            data_dir,
            "P",
            "most_active",
            "-n",
            "2",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    labels_df = (
        spark.read.parquet(f"{tmp_path}/saved").select("fut_code", "series").distinct()
    )
    assert collect_sorted_rows(labels_df) == [("P", "v1"), ("P", "v2")]


def test_auctions_ingests_archived_json_files(spark, tmp_path):
    run_dir = tmp_path / "archive" / "Test Office" / "20240308T060000"
    run_dir.mkdir(parents=True)
    for *_, feed, security_type, _, body in make_run_responses(1, [record()]):
        (run_dir / f"{feed}_{security_type}.json").write_text(body)
    (run_dir / "download_log.json").write_text("{}")
    main(["auctions", f"{tmp_path}/archive", str(tmp_path), "--json", "--strict"])
    stored_rows = collect_sorted_rows(
        Table(spark, tmp_path / "auctioned").read(), "issuer", "version", "blob"
    )
    assert stored_rows == [
        ("Test Office", make_timestamp("06:00"), json.dumps([record()]))
    ]


def test_table_prints_newly_ingested_auctions(spark, tmp_path, capsys):
    write_landing_file(
        tmp_path, "responses", make_run_responses(1, upcoming=[record()])
    )
    main(["new-auctions", f"{tmp_path}/responses", str(tmp_path)])
    main(["table", f"{tmp_path}/upcoming"])
    assert "TEST00AA1" in capsys.readouterr().out


def test_ticks_reports_quarantined_files(spark, tmp_path, capsys):
    for kind, content in (
        ("trade", "time,price,volume\n09:30:00.0,1,1"),
        ("quote", "made up"),
    ):
        (tmp_path / kind).mkdir()
        (tmp_path / kind / "1_2024-03-08_X.csv").write_text(content)
    main(["ticks", str(tmp_path), f"{tmp_path}/out", "--minutes", "15"])
    assert "quote|bad_header" in capsys.readouterr().out
    assert collect_sorted_rows(
        Table(spark, tmp_path / "out/bars").read(), "bucket_end"
    ) == [(make_timestamp("09:45"),)]


def test_new_auctions_ingests_json_files_once_and_reports_errors(spark, tmp_path):
    for run_timestamp, status_suffix in (
        ("20240308T060000", ""),
        ("20240309T060000.25", ".503"),
    ):
        run_dir = tmp_path / "landing" / "issuer=_A%2FB" / run_timestamp
        run_dir.mkdir(parents=True)
        for *_, feed, security_type, _, body in make_run_responses(1, [record()]):
            (run_dir / f"{feed}_{security_type}{status_suffix}.json").write_text(body)
        main(["new-auctions", f"{tmp_path}/landing", str(tmp_path), "--json"])
    assert collect_sorted_rows(
        Table(spark, tmp_path / "auctioned").read(), "issuer"
    ) == [("_A/B",)]
    assert collect_sorted_rows(
        Table(spark, tmp_path / "runs").read(), "fetched_at", "reason"
    ) == [
        (make_timestamp("06:00"), None),
        (make_timestamp("06:00:00.25", date(2024, 3, 9)), "bad_status"),
    ]


def test_plain_ticks_builds_bars_and_rejects_malformed_input(spark, tmp_path):
    (tmp_path / "trade.csv").write_text(
        "time,price,volume\n09:31:00.0,2,5\n09:31:00.0,1,7\n"
    )
    quotes_csv = "time,bid_price,bid_size,ask_price,ask_size\n09:30:00.0,1,1,2,1\n"
    command = [
        "plain-ticks",
        f"{tmp_path}/trade.csv",
        f"{tmp_path}/quote.csv",
        f"{tmp_path}/out",
    ]
    (tmp_path / "quote.csv").write_text(f"{quotes_csv}noon,1,1,2,1\n")
    with pytest.raises(PySparkException, match="cannot read row 2"):
        main(command)
    assert not (tmp_path / "out").exists()

    (tmp_path / "quote.csv").write_text(quotes_csv)
    main(command)
    bars = collect_sorted_rows(
        Table(spark, tmp_path / "out/bars").read(), "bucket_end", "close", "n_quo"
    )
    assert bars == [(make_timestamp("09:35", date(1900, 1, 1)), 1, 1)]


def test_plain_futures_builds_series_from_csv_files(spark, tmp_path):
    (tmp_path / "c.csv").write_text(
        "ts_code,fut_code,list_date,delist_date\nA,X,,20240202\n"
    )
    (tmp_path / "p.csv").write_text(
        "ts_code,trade_date,close,oi\nA,20240102,1,1\nA,20240102,2,1\n"
    )
    main(
        [
            "plain-futures",
            f"{tmp_path}/c.csv",
            f"{tmp_path}/p.csv",
            f"{tmp_path}/out",
            "-n",
            "1",
        ]
    )
    rolls_df = Table(spark, tmp_path / "out/roll_dates").read()
    assert collect_sorted_rows(rolls_df, "series", "px_adj") == [("v1", 2)]
