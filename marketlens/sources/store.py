"""Parquet output tables with atomic, idempotent writes.

Spark's built-in overwrite deletes before it writes, and its append can leave partial output. Here
every write goes to a new directory under ``data/`` and is committed by a small JSON file under
``commits/`` that lists the current directories. A failed job leaves the previous state intact, an
update rewrites only the affected partitions, and a job deletes its own superseded files after a
few more commits. A table supports only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from marketlens.sources.filesystem import Folder, ScratchFolder
from marketlens.sources.retention import (
    DEFAULT_RETAINED_COMMITS,
    RETAINED_COMMITS_KEY,
    WriteTracker,
)
from marketlens.sources.workspace import materialize_partitions, resolve_output_dir

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
# Format version 1 uses coarser partitions, so updating such a table would miss existing rows.
_FORMAT_VERSION = 2
# Spark sets this property to the stream's checkpointed query ID while it runs a micro-batch.
_QUERY_ID_KEY = "sql.streaming.queryId"

_write_trackers: dict[str, WriteTracker] = defaultdict(WriteTracker)


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    last_batch: int = -1
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    newest: list[str] = field(default_factory=list)
    format: int = 1
    stream: str | None = None
    # Inclusive ranges of batch IDs below ``last_batch`` that have not been applied yet.
    awaited: list[list[int]] = field(default_factory=list)

    def has_applied(self, batch: int) -> bool:
        return batch <= self.last_batch and not any(
            lo <= batch <= hi for lo, hi in self.awaited
        )

    def with_batch(self, batch: int, query_id: str | None) -> "_Commit":
        gaps = [*self.awaited, [self.last_batch + 1, batch]]
        split_gaps = (
            gap
            for lo, hi in gaps
            for gap in ([lo, min(hi, batch - 1)], [max(lo, batch + 1), hi])
        )
        pending = [[lo, hi] for lo, hi in split_gaps if lo <= hi]
        return replace(
            self,
            last_batch=max(self.last_batch, batch),
            stream=query_id,
            awaited=pending,
        )


class Table:
    """A stored table, optionally partitioned by a date or a simple string value.

    ``partition`` is only required for writes. Writes that take a ``batch`` ID apply each ID once,
    in any order, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = str(path)
        self._partition = partition
        self._commits = Folder(spark, f"{path}/commits")

    def exists(self) -> bool:
        """Return whether the table has any commits, even if it has no rows."""
        return bool(self._commits.names())

    def has_applied(self, batch: int | None) -> bool:
        """Return whether ``batch`` is committed. Raise if another stream wrote earlier batches."""
        if batch is None:
            return False
        head = self._head()
        if head.last_batch >= 0 and head.stream != self._stream():
            raise ValueError(
                f"{self.path} holds the batches of another stream; restore that one's checkpoint"
                " or write to a new table"
            )
        return head.has_applied(batch)

    def paths(self) -> list[str]:
        """Return the Parquet directories of the current snapshot, for external readers."""
        return [
            f"{self.path}/data/{name}" for name in chain(*self._head().folders.values())
        ]

    def partitions(self) -> list[str]:
        """Return the values of the partitions that contain data."""
        return sorted(self._head().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``; the date range bounds their count."""
        if self._partition is None:
            return [_DEFAULT_PARTITION]
        return sorted(
            partition for (partition,) in df.select(self._label()).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        head = self._head()
        selected = head.folders if partitions is None else partitions
        return self._scan(
            head,
            [
                name
                for partition in selected
                for name in head.folders.get(partition, [])
            ],
        )

    def last_written(self) -> DataFrame:
        """Read the rows stored by the latest write, ignoring compactions."""
        head = self._head()
        return self._scan(head, head.newest)

    def unused_folders(self) -> list[str]:
        """Return the unreferenced data directories, for a retention policy to delete."""
        head = self._head()
        active_dirs = {
            name.split("/")[0] for name in chain(head.newest, *head.folders.values())
        }
        data_dir = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in active_dirs
        ]

    def overwrite(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(self.partitions(), df, batch)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, (), batch)

    def append_unpacked(
        self,
        packed_df: DataFrame,
        unpack: Callable[[DataFrame], DataFrame],
        options: Mapping[str, object],
    ) -> None:
        """Append ``unpack(packed_df)`` to a partitioned table, with the given Parquet options.

        Use this for rows too wide to shuffle or sort. Spark sorts every partitioned write, so the
        packed rows are partitioned first and each partition is unpacked directly to its directory.
        """

        def write_partitions(path: str) -> None:
            partition_dfs = materialize_partitions(
                packed_df, self._label(), options.get("compression")
            )
            for partition, df in partition_dfs.items():
                unpack(df).write.options(**options).parquet(
                    f"{path}/{_PARTITION_COLUMN}={partition}"
                )

        self._write(unpack(packed_df), (), batch=None, save=write_partitions)

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch: int | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``."""
        self._write(df, partitions, batch)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition that spans more than ``max_folders`` directories."""
        partition_dirs = self._head().folders
        fragmented = [
            partition
            for partition in partition_dirs
            if len(partition_dirs[partition]) > max_folders
        ]
        if fragmented:
            self._write(
                self.read(fragmented), fragmented, batch=None, has_new_rows=False
            )

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Upsert ``updates``; ``combine`` reduces the new and existing rows to one row per key."""
        if self.has_applied(batch):
            return
        affected_partitions = []
        if self.exists():
            affected_partitions = self.partitions_of(updates)
            updates = (
                self.read(affected_partitions)
                .select(*updates.columns)
                .unionByName(updates)
            )
        self.replace(affected_partitions, combine(updates), batch)

    def replace_groups(
        self, groups: DataFrame, df: DataFrame, batch: int | None = None
    ) -> None:
        """Atomically delete the existing rows that match a key in ``groups`` and append ``df``."""
        if self.has_applied(batch):
            return
        affected_partitions = []
        if self.exists():
            affected_partitions = self.partitions_of(groups)
            df = df.unionByName(
                self.read(affected_partitions).join(groups, groups.columns, "left_anti")
            )
        self.replace(affected_partitions, df, batch)

    def insert_missing(
        self, df: DataFrame, key_cols: Sequence[str], batch: int | None = None
    ) -> None:
        """Append the distinct rows whose keys do not already exist in their partition."""
        if self.has_applied(batch):
            return
        new_df = df.distinct()
        if self.exists():
            new_df = new_df.join(
                self.read(self.partitions_of(df)), list(key_cols), "left_anti"
            )
        self.append(new_df.select(*df.columns), batch)

    def _stream(self) -> str | None:
        return self.spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)

    def _label(self) -> Column:
        return coalesce(self._partition.cast("string"), lit("none"))

    def _head(self) -> _Commit:
        names = self._commits.names()
        return (
            _Commit(**json.loads(self._commits.read_text(names[-1])))
            if names
            else _Commit()
        )

    def _scan(self, head: _Commit, data_dirs: list[str]) -> DataFrame:
        if head.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(head.schema)
        if not data_dirs:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        paths = (f"{self.path}/data/{name}" for name in data_dirs)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        dropped_partitions: Collection[str],
        batch: int | None,
        *,
        save: Callable[[str], None] | None = None,
        has_new_rows: bool = True,
    ) -> None:
        if self.has_applied(batch):
            return
        head = self._head()
        version = head.number + 1
        partition_dirs = {
            partition: names
            for partition, names in head.folders.items()
            if partition not in dropped_partitions
        }
        if (
            partition_dirs
            and self._partition is not None
            and head.format != _FORMAT_VERSION
        ):
            raise ValueError(
                f"{self.path} has an older format; it can be read, but not updated"
            )
        target_dir = ScratchFolder(self.spark, f"{self.path}/data", f"{version:010}")
        written_dirs = self._write_files(df, target_dir, save)
        for partition, name in written_dirs.items():
            partition_dirs[partition] = [*partition_dirs.get(partition, []), name]
        latest_dirs = list(written_dirs.values()) if has_new_rows else head.newest
        head = head if batch is None else head.with_batch(batch, self._stream())
        head = replace(head, format=_FORMAT_VERSION, schema=df.schema.jsonValue())
        commit = replace(
            head, number=version, folders=partition_dirs, newest=latest_dirs
        )
        commit_file = self._commits.create_text(
            f"{version:010}.json", json.dumps(asdict(commit))
        )

        retained_commits = int(
            self.spark.conf.get(RETAINED_COMMITS_KEY, str(DEFAULT_RETAINED_COMMITS))
        )
        _write_trackers[self.path].add(
            version, commit_file, target_dir, written_dirs.values()
        )
        _write_trackers[self.path].retire(
            version, set(chain(latest_dirs, *partition_dirs.values())), retained_commits
        )

    def _write_files(
        self,
        df: DataFrame,
        target_dir: ScratchFolder,
        save: Callable[[str], None] | None,
    ) -> dict[str, str]:
        name = target_dir.name
        if self._partition is None:
            df.write.parquet(target_dir.path)
            return {_DEFAULT_PARTITION: name}
        if save:
            save(target_dir.path)
        else:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.withColumn(_PARTITION_COLUMN, self._label()).hint(
                "rebalance", _PARTITION_COLUMN
            )
            df.write.partitionBy(_PARTITION_COLUMN).parquet(target_dir.path)
        return {
            subdir.removeprefix(f"{_PARTITION_COLUMN}="): f"{name}/{subdir}"
            for subdir in target_dir.names()
        }


def publish_table(
    df: DataFrame, out_dir: str | None, name: str, partition: Column | None = None
) -> DataFrame:
    """Overwrite the table ``<out_dir>/<name>`` with ``df`` and return the stored rows."""
    spark = df.sparkSession
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/{name}", partition)
    table.overwrite(df)
    return table.read()
