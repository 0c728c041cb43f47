"""Shared storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from marketlens.sources.filesystem import Folder, ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir`` or on the SparkContext.

    Only local mode may leave it unset, in which case a temporary directory is created and then
    removed at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="marketlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    scratch_dir = ScratchFolder(
        spark, f"{shared_folder(spark).rstrip('/')}/marketlens", purpose
    )
    _scratch_scope.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories allocated by :func:`new_scratch_path` inside the block.

    DataFrames are lazy and may read from those directories, so consume or save them before exit.
    """
    scratch_dirs = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory: ``out_dir`` if given, otherwise a new scratch path."""
    return new_scratch_path(spark, "output") if out_dir is None else str(out_dir)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to the shared directory.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size stats.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_col: Column, compression: str | None = None
) -> dict[str, DataFrame]:
    """Materialize ``rows`` by a low-cardinality column and return one DataFrame per partition."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.withColumn("part", partition_col).write.partitionBy("part").parquet(
        path, compression=compression
    )
    return {
        name.removeprefix("part="): spark.read.schema(rows.schema).parquet(
            f"{path}/{name}"
        )
        for name in Folder(spark, path).names()
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
