"""Test table storage and the shared workspace directory."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from marketlens.sources import store, workspace
from marketlens.sources.archive import split_into_batches
from marketlens.sources.filesystem import Folder
from marketlens.sources.retention import RETAINED_COMMITS_KEY
from marketlens.sources.store import Table
from tests.build import make_df, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path, col("day"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "day STRING, key INT, amount BIGINT", values)


def add_up(parts):
    return parts.groupBy("day", "key").agg(F.sum("amount").alias("amount"))


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", 1, 1)))
    failing_df = table.read().withColumn(
        "amount", raise_error("stopped").cast("bigint")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1, 1)]


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.merge(rows(("a", 1, 1), ("b", 1, 1), (None, 1, 1)), add_up)
    untouched_files = table.read(["a"]).inputFiles()
    table.merge(rows(("b", 1, 2), ("b", 2, 5), (None, 1, 1)), add_up)
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 1),
        ("b", 1, 3),
        ("b", 2, 5),
        (None, 1, 2),
    ]
    assert table.read(["a"]).inputFiles() == untouched_files


def test_merge_is_idempotent_per_batch_id(table, rows):
    for batch_id in (0, 0, 1, 0, 1):
        table.merge(rows(("a", 1, 1)), add_up, batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1, 2)]


def test_merge_applies_out_of_order_batches(table, rows):
    for batch_id in (3, 1, 3, 1):
        table.merge(rows(("a", 1, 10**batch_id)), add_up, batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1, 1010)]
    assert [table.has_applied(batch_id) for batch_id in range(5)] == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_retention_deletes_only_superseded_files_from_current_job(
    table, rows, tmp_path, configure
):
    configure(RETAINED_COMMITS_KEY, 2)
    table.overwrite(rows(("a", 0, 0)))
    earlier_run_df = table.read()
    store._write_trackers.pop(table.path)
    table.overwrite(rows(("a", 1, 1), ("b", 1, 1)))
    for batch_id in range(6):
        previous_df = table.read()
        table.merge(rows(("a", 1, 1)), add_up, batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1, 7), ("b", 1, 1)]
    assert (previous_df.count(), earlier_run_df.count()) == (2, 1)
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 4
    assert len(list(tmp_path.glob("commits/*.json"))) == 3


def test_external_reader_finds_current_rows_via_latest_commit(table, rows, tmp_path):
    for _ in range(2):
        table.overwrite(rows(("a", 1, 1), ("b", 2, 1)))
    folders = json.loads(max(tmp_path.glob("commits/*.json")).read_text())["folders"]
    paths = [f"{tmp_path}/data/{name}" for names in folders.values() for name in names]
    assert [
        key for path in paths for key in pq.read_table(path)["key"].to_pylist()
    ] == [1, 2]
    assert table.paths() == paths


def test_legacy_format_table_is_readable_but_rejects_merge(table, rows, tmp_path):
    table.overwrite(rows(("a", 1, 1)))
    commit = json.loads(max(tmp_path.glob("commits/*.json")).read_text())
    del commit["format"]
    (tmp_path / "commits/0000000002.json").write_text(
        json.dumps(commit | {"number": 2})
    )
    with pytest.raises(ValueError, match="older format"):
        table.merge(rows(("b", 1, 1)), add_up)
    assert collect_sorted_rows(table.read()) == [("a", 1, 1)]


def test_replace_groups_drops_emptied_partition(table, rows):
    table.overwrite(rows(("a", 1, 1), ("b", 1, 1), ("b", 2, 1)))
    table.replace_groups(
        rows(("a", 1, 0), ("b", 1, 0)).drop("amount"), rows(("b", 1, 9))
    )
    assert collect_sorted_rows(table.read()) == [("b", 1, 9), ("b", 2, 1)]
    assert table.partitions() == ["b"]


def test_only_missing_rows_are_inserted(table, rows):
    table.insert_missing(rows(("a", 1, 1), ("a", 1, 1)), ["key"])
    table.insert_missing(rows(("a", 1, 1), ("a", 2, 1)), ["key"])
    assert collect_sorted_rows(table.last_written()) == [("a", 2, 1)]
    assert table.read().count() == 2


def test_compaction_changes_only_file_layout(table, rows):
    table.append(rows(("a", 1, 1), ("b", 1, 1)), batch=0)
    table.append(rows(("a", 2, 1)), batch=1)
    rows_before = collect_sorted_rows(table.read())
    untouched_files = table.read(["b"]).inputFiles()
    table.compact()
    assert (collect_sorted_rows(table.read()), table.read(["b"]).inputFiles()) == (
        rows_before,
        untouched_files,
    )
    assert len(table.read(["a"]).inputFiles()) == 1
    assert collect_sorted_rows(table.last_written()) == [("a", 2, 1)]
    assert table.has_applied(1) and not table.has_applied(2)


def test_empty_write_preserves_schema(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(rows())
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_overwrite_keeps_existing_files_and_reports_unused_folders(
    table, rows, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table.overwrite(rows(("a", 1, 1)))
    previous_df = table.read()
    table.overwrite(rows(("b", 2, 2)))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [("a", 1, 1)],
        [("b", 2, 2)],
    )
    (unused_folder,) = table.unused_folders()
    assert unused_folder in previous_df.inputFiles()[0]
    assert (tmp_path / "notes.txt").exists()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_batches_are_ordered_and_contain_each_row_once(spark):
    df = spark.range(90).select((col("id") % 30 + 2**60).alias("seq"))
    batches = [collect_sorted_rows(batch) for batch in split_into_batches(df, "seq")]
    assert len(batches) == 3 and all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(df)


def make_stub_session(master: str, **settings: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_shared_folder():
    configured_session = make_stub_session(
        "yarn", **{workspace.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.shared_folder(make_stub_session("yarn"))


def test_scratch_scope_removes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(workspace.materialize(spark.range(1)).inputFiles()[0]).path
        )

    outer_file = write_scratch_file()
    with workspace.scratch_scope():
        inner_file = write_scratch_file()
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
