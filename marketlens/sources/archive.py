"""Backfill helpers that replay archived tables through the incremental ingestion jobs."""

import math
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    xxhash64,
)

from marketlens.sources.filesystem import Folder
from marketlens.sources.inputs import read_stream
from marketlens.sources.response_files import build_response_path
from marketlens.sources.vendor_files import build_delivery_file_name
from marketlens.sources.workspace import new_scratch_path

BACKFILL_BATCHES = 3

_BUFFER_BYTES = 1 << 16
_ROWS_PER_FILE = 100_000
_SAMPLES_PER_BATCH = 100


def restore_files(archive_df: DataFrame, kinds: Sequence[str]) -> str:
    """Restore archived files to a new shared folder, one subfolder per kind, and return its path."""
    root = new_scratch_path(archive_df.sparkSession, "delivery")
    for kind in kinds:
        Folder(archive_df.sparkSession, f"{root}/{kind}").create()
    relative_path = concat_ws("/", "kind", build_delivery_file_name(archive_df))
    write_files(
        archive_df.filter(col("kind").isin(*kinds)).withColumn("name", relative_path),
        root,
    )
    return root


def restore_responses(responses_df: DataFrame, out_dir: str) -> None:
    """Restore archived responses as the JSON files that a downloader would have saved."""
    files_df = responses_df.select(
        build_response_path().alias("name"), col("body").alias("content")
    )
    write_files(files_df.distinct(), out_dir)


def write_files(chunks_df: DataFrame, out_dir: str) -> None:
    """Concatenate the ``content`` of consecutive rows with the same ``name`` into that file.

    Executors write each file atomically, so failed or retried tasks are safe.
    """
    root = Folder(chunks_df.sparkSession, out_dir)
    root.create()
    uri = root.uri

    def concat_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        name_runs = pc.run_end_encode(batch["name"])
        contents = batch["content"]
        chunk_lists = pa.ListArray.from_arrays(
            [0, *name_runs.run_ends.to_pylist()], contents
        )
        concatenated = pc.binary_join(chunk_lists, pa.scalar(b"", contents.type))
        return zip(name_runs.values.to_pylist(), concatenated.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        chunks = (chunk for batch in batches for chunk in concat_chunks(batch))
        for name, file_chunks in groupby(chunks, itemgetter(0)):
            temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
            target_path = f"{base_path}/{name}"
            with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
                file.writelines(content for _, content in file_chunks)
            filesystem.create_dir(target_path.rpartition("/")[0])
            filesystem.move(temp_path, target_path)
        yield from ()

    content = coalesce("content", lit("")).cast("binary").alias("content")
    chunks_df.select("name", content).mapInArrow(write_partition, "name STRING").count()


def replay_as_stream(
    df: DataFrame, table: str, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay rows of the named input table as a stream of at least ``n_batches`` micro-batches.

    Batches are ordered by the arrival sequence in the first column, so each touches few partitions.
    """
    spark = df.sparkSession
    landing_dir = Folder(spark, new_scratch_path(spark, "landing"))
    for batch_df in split_into_batches(df, df.columns[0], n_batches):
        batch_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            landing_dir.path, "append"
        )
    n_files = len(landing_dir.names())
    # Size batches evenly, but round down if rounding up would produce fewer than n_batches.
    files_per_batch = math.ceil(n_files / n_batches)
    if files_per_batch * (n_batches - 1) >= n_files:
        files_per_batch = max(1, n_files // n_batches)
    return read_stream(spark, landing_dir.path, table, files_per_batch)


def split_into_batches(
    df: DataFrame, sort_key: str, n_batches: int = BACKFILL_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by ascending ``sort_key``; equal keys share a batch.

    Range boundaries come from a fixed-size sample, and every row falls into exactly one batch.
    """
    column = col(sort_key)
    data_type = df.schema[sort_key].dataType
    sample_df = (
        df.select(sort_key)
        .orderBy(xxhash64(sort_key))
        .limit(_SAMPLES_PER_BATCH * n_batches)
    )
    (samples,) = sample_df.agg(
        sort_array(collect_list(sort_key)).cast("array<string>")
    ).first()
    batches = []
    for batch_no in range(1, n_batches if samples else 1):
        is_below_boundary = column < lit(
            samples[batch_no * len(samples) // n_batches]
        ).cast(data_type)
        batches.append(df.filter(is_below_boundary))
        df = df.filter(~is_below_boundary)
    return [*batches, df]
