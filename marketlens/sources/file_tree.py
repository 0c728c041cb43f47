"""List and read large numbers of small files on the executors.

Spark's file sources hold every path in driver memory and expand globs on the driver, one directory
at a time. This module keeps file names in a DataFrame instead. Tasks access the files through
PyArrow.
"""

import re
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    replace,
    substring_index,
    url_encode,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from marketlens.functions.parsing import matches_fully
from marketlens.sources.filesystem import Folder, glob_to_regex

LISTING_SCHEMA = "name STRING, size BIGINT"

_GLOB_CHARS_PATTERN = re.compile(r"[*?\[\]{}\\]")
# File names that Spark's built-in file sources ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


def has_directory_wildcard(pattern: str) -> bool:
    """Return whether a path has a wildcard before its last segment, as in ``ticks/*/trade.csv``."""
    return bool(_GLOB_CHARS_PATTERN.search(str(pattern).rstrip("/").rpartition("/")[0]))


class FileTree:
    """The files at a path or glob, named relative to the last directory before any wildcard."""

    def __init__(self, spark: SparkSession, pattern: str):
        self.spark = spark
        segments = str(pattern).split("/")
        root_segments = list(
            takewhile(lambda segment: not _GLOB_CHARS_PATTERN.search(segment), segments)
        )
        self._root = "".join(f"{segment}/" for segment in root_segments) or "./"
        self._uri = Folder(spark, self._root).uri.removesuffix("/") + "/"
        self._steps = [segment for segment in segments[len(root_segments) :] if segment]

    def files(self, recursive: bool = False) -> DataFrame:
        """List the ``name`` and ``size`` of matching files and of files in matching directories."""
        root_cols = (lit("").alias("name"), lit(None).cast("bigint").alias("size"))
        entries = self.spark.range(1, numPartitions=1).select(*root_cols)
        base_name = substring_index("name", "/", -1)
        for segment in self._steps:
            children = self._open_folders(entries.filter(isnull("size")))
            entries = self._spread(
                children.filter(
                    matches_fully(base_name, glob_to_regex(self.spark, segment))
                )
            )
        entries = self._open_folders(entries)
        if recursive:
            entries = self._open_folders(self._spread(entries))
            entries = self._open_folders(self._spread(entries), recursive=True)
        return entries.filter(isnotnull("size"))

    def with_content(self, files: DataFrame) -> DataFrame:
        """Add each file's full text as ``content`` to a batch or streaming DataFrame."""
        uri = self._uri

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = pyarrow.fs.FileSystem.from_uri(uri)
            for batch in batches:
                buffer, n_bytes = [], 0
                for end, name in enumerate(batch["name"].to_pylist(), 1):
                    with filesystem.open_input_stream(
                        f"{base_path.rstrip('/')}/{name}"
                    ) as file:
                        buffer.append(file.read())
                    n_bytes += len(buffer[-1])
                    if n_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
                        rows = batch.slice(end - len(buffer), len(buffer))
                        yield rows.append_column(
                            "content", pa.array(buffer, pa.binary())
                        )
                        buffer, n_bytes = [], 0

        schema = StructType([*files.schema, StructField("content", BinaryType())])
        contents = self._spread(files).mapInArrow(read_contents, schema)
        return contents.withColumn("content", col("content").cast("string"))

    def file_path(self) -> Column:
        """Build each file's URI from the ``name`` column."""
        encoded_name = replace(url_encode("name"), lit("+"), lit("%20"))
        return concat(lit(self._uri), replace(encoded_name, lit("%2F"), lit("/")))

    def path(self, name: str) -> str:
        """Return a file's path with glob characters escaped, so Spark reads exactly that file."""
        return self._root + _GLOB_CHARS_PATTERN.sub(r"\\\g<0>", name)

    def _spread(self, entries: DataFrame) -> DataFrame:
        """Repartition to a fixed count so Spark cannot coalesce these small but costly tasks."""
        return entries.repartition(self.spark.sparkContext.defaultParallelism, "name")

    def _open_folders(self, entries: DataFrame, recursive: bool = False) -> DataFrame:
        """Replace each directory (an entry with a null size) with its children."""
        uri = self._uri

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = pyarrow.fs.FileSystem.from_uri(uri)
            schema = pa.schema({"name": pa.string(), "size": pa.int64()})

            def list_children(directory: str) -> Iterator[dict]:
                selector = pyarrow.fs.FileSelector(
                    f"{base_path.rstrip('/')}/{directory}"
                )
                for child in filesystem.get_file_info(selector):
                    name = f"{directory}/{child.base_name}".removeprefix("/")
                    if _HIDDEN_FILE_PATTERN.fullmatch(child.base_name):
                        continue
                    if child.is_file:
                        yield {"name": name, "size": child.size}
                    elif child.type == pyarrow.fs.FileType.Directory:
                        yield from (
                            list_children(name) if recursive else [{"name": name}]
                        )

            buffer = []
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                for child in (
                    list_children(entry["name"]) if entry["size"] is None else [entry]
                ):
                    buffer.append(child)
                    if len(buffer) == _NAMES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer = []
            yield pa.RecordBatch.from_pylist(buffer, schema)

        return entries.mapInArrow(list_entries, LISTING_SCHEMA)
