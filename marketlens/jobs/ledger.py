"""Ingestion ledger that tracks accepted and quarantined files, with rejection reasons.

The partition key is derived from the file name, so a delivery only reads and rewrites the affected
partitions. Tick files, which supersede one another within a session, are partitioned by session
date. Futures files are partitioned by file id range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
)

from marketlens.sources.store import Table
from marketlens.sources.vendor_files import TICK_KINDS

ACCEPTED, QUARANTINE = "accepted", "quarantine"

_ID_RANGE_BITS = 12
_NUM_ID_PARTITIONS = 256


def file_ledger_table(spark: SparkSession, out_dir: str, kind: str) -> Table:
    """Return the ``<kind>_files`` table, which stores rejected files in separate partitions."""
    status = when(isnull("reason"), ACCEPTED).otherwise(QUARANTINE)
    id_bucket = pmod(shiftright("file_id", _ID_RANGE_BITS), lit(_NUM_ID_PARTITIONS))
    partition_key = col("session_date") if kind in TICK_KINDS else id_bucket
    return Table(
        spark, f"{out_dir}/{kind}_files", concat_ws("-", status, partition_key)
    )


def quarantined_files(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Return quarantined files of the given kind with their rejection reason and first bad row."""
    ledger = file_ledger_table(spark, out_dir, kind)
    return ledger.read(
        [label for label in ledger.partitions() if label.startswith(QUARANTINE)]
    )


def get_ledger_partitions(files: DataFrame, ledger: Table) -> list[str]:
    """Return the ledger partitions that may already contain these files, under either status."""
    if not ledger.exists():
        return []
    with_both_statuses = files.withColumn(
        "reason", explode(array(lit(None), lit(QUARANTINE)))
    )
    # The status-only partitions hold files with invalid names, as well as all rows of a ledger that
    # was partitioned by status alone.
    return sorted({ACCEPTED, QUARANTINE, *ledger.partitions_of(with_both_statuses)})


def merge_with_ledger(
    files: DataFrame, ledger: Table, partitions: list[str]
) -> DataFrame:
    """Union a delivery's validated files with ledger entries for other files in ``partitions``."""
    if not partitions:
        return files
    unchanged_files = ledger.read(partitions).join(files, "file_name", "left_anti")
    return files.unionByName(unchanged_files.select(*files.columns))
