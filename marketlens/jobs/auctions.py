"""Ingest saved feed responses into the append-only ``auctioned`` and ``upcoming`` tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    trunc,
    when,
    xxhash64,
)

from marketlens.functions.columns import sum_or_zero
from marketlens.jobs.parallel import run_in_parallel
from marketlens.operators.auctions.feed import (
    FEEDS,
    FIELDS,
    HTTP_OK,
    RESPONSE_KEY,
    RUN_KEY,
)
from marketlens.operators.auctions.issuance import (
    SECURITY_COLUMNS,
    prepare_security_updates,
    merge_sightings,
)
from marketlens.operators.auctions.records import (
    COUNT_COLUMNS,
    get_accepted_records,
    attach_blob,
    audit_runs,
    validate_responses,
    explode_records,
    project_auction_columns,
    with_version,
)
from marketlens.operators.auctions.validation import SNAPSHOT_KEY, validate_runs
from marketlens.operators.frames import union_all
from marketlens.sources.store import Table
from marketlens.sources.workspace import materialize

_TEXT_CODEC = "zstd"
# Records from one response are contiguous and share a blob, which Parquet dictionary-encodes until
# the row group's dictionary is full. Small row groups leave room for 13 KB of JSON per record.
_BLOB_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 10_000,
    "parquet.dictionary.page.size": 128 << 20,
    "parquet.column.statistics.enabled#blob": False,
    "compression": _TEXT_CODEC,
}
_BODY_BYTES_PER_TASK = 32 << 20
_RECORDS_PER_TASK = 250_000


def _truncate_to_month(column: str) -> Column:
    return trunc(col(column).cast("date"), "month")


def snapshot_table(spark: SparkSession, out_dir: str, feed: str) -> Table:
    """Return a feed's append-only snapshot table, partitioned by the month of ``version``."""
    return Table(spark, f"{out_dir}/{feed}", _truncate_to_month("version"))


def run_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the ``runs`` audit table, with each run's acceptance status and rejection reason."""
    return Table(spark, f"{out_dir}/runs", _truncate_to_month("fetched_at"))


def ingest_auctions(
    responses: DataFrame,
    out_dir: str,
    feeds: tuple[str, ...] = FEEDS,
    blob: str = "response",
    strict: bool = False,
) -> DataFrame:
    """Append each accepted run as a versioned snapshot and return the stored run audits.

    Both feeds of a run are validated before any of its records are written. Invalid runs are
    reported without blocking the others; with ``strict``, they raise and nothing is written.
    Existing records are skipped, so an interrupted load can be resumed by rerunning it.
    """
    spark = responses.sparkSession
    staged = _stage_responses(responses, feeds)
    # Deduplicate by digest, keeping one row id per body, so the audit shuffles counts, not bodies.
    deduplicated = staged.groupBy(*RESPONSE_KEY, *COUNT_COLUMNS, "digest").agg(
        F.min("copy").alias("copy")
    )
    runs = materialize(audit_runs(deduplicated, ["copy"], feeds))
    if strict:
        validate_runs(runs.drop("responses"), responses)

    accepted_ids = runs.filter("accepted").select(
        explode("responses.copy").alias("copy")
    )
    accepted = with_version(join_responses(staged, accepted_ids, ["copy"]))
    append_steps = (
        partial(append_snapshots, accepted, out_dir, feed, blob) for feed in feeds
    )
    run_in_parallel(spark, *append_steps)
    audit_table = run_table(spark, out_dir)
    audit_table.merge(runs.drop("responses"), _keep_most_complete_audit)
    return audit_table.read()


def _stage_responses(responses: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Validate and materialize responses without a shuffle, adding a unique row id, ``copy``."""
    validated = validate_responses(responses).select(
        *RESPONSE_KEY,
        *COUNT_COLUMNS,
        when(col("feed").isin(*feeds), col("body")).alias("body"),
        xxhash64("body").alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    return materialize(validated, _TEXT_CODEC)


def _task_count(spark: SparkSession, total: int, per_task: int) -> int:
    return max(spark.sparkContext.defaultParallelism, total // per_task)


def join_responses(
    responses: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a shuffle hash join to avoid sorting bodies, scaling partitions with total body size."""
    (n_bytes,) = responses.agg(sum_or_zero(octet_length("body"))).first()
    n_partitions = _task_count(responses.sparkSession, n_bytes, _BODY_BYTES_PER_TASK)
    responses, other = (
        df.repartition(n_partitions, *join_keys) for df in (responses, other)
    )
    return responses.join(other.hint("shuffle_hash"), list(join_keys), how)


def append_snapshots(
    accepted: DataFrame, out_dir: str, feed: str, blob: str = "response"
) -> None:
    """Append one feed's records from accepted responses, skipping keys that already exist.

    Each response is shuffled as its raw ``body`` and only exploded into records in the write task.
    """
    table = snapshot_table(accepted.sparkSession, out_dir, feed)
    responses = accepted.filter((col("feed") == feed) & (col("n_records") > 0)).select(
        "issuer", "version", "feed", "request_type", "n_records", "body"
    )
    is_new = lit(True)
    if table.exists():
        partition_records = table.read(table.partitions_of(responses))
        existing = partition_records.join(responses, ["issuer", "version"], "left_semi")
        if not existing.isEmpty():
            responses = _with_new_positions(responses, existing)
            is_new = array_contains("new_positions", col("position"))

    def extract_new_records(df: DataFrame) -> DataFrame:
        return project_auction_columns(_parse_records(df, blob).filter(is_new), feed)

    table.append_unpacked(responses, extract_new_records, _BLOB_PARQUET_OPTIONS)


def _parse_records(responses: DataFrame, blob: str = "response") -> DataFrame:
    """Parse accepted, non-empty responses into typed records."""
    parsed = validate_responses(
        responses.withColumn("status_code", lit(HTTP_OK)), FIELDS
    )
    # No response is empty, and filtering for that would make Spark reparse each body several times.
    return explode_records(attach_blob(parsed, blob), keep_empty=True)


def _with_new_positions(responses: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep responses with new record keys, adding those records' positions as ``new_positions``."""
    # Struct join keys make the joins null-safe: null fields compare as equal.
    key = struct(*SNAPSHOT_KEY).alias("key")
    responses = responses.withColumn(
        "response", struct("issuer", "version", "request_type")
    )
    (n_records,) = responses.agg(sum_or_zero("n_records")).first()
    n_partitions = _task_count(responses.sparkSession, n_records, _RECORDS_PER_TASK)
    # Force a sort-merge join: keys compress so well that their size on disk could wrongly trigger
    # a broadcast.
    existing_keys = existing.select(key).repartition(n_partitions, "key").hint("merge")
    new_positions = (
        _parse_records(responses)
        .select(key, "response", "position")
        .repartition(n_partitions, "key")
        .join(existing_keys, "key", "left_anti")
        .repartition(n_partitions, "response")
        .groupBy("response")
        .agg(collect_list("position").alias("new_positions"))
    )
    return join_responses(responses, materialize(new_positions), ["response"]).drop(
        "response"
    )


def resume_load(responses: DataFrame, out_dir: str) -> DataFrame:
    """Resume an interrupted load and return the before, added and after row counts per version."""
    tables = {
        feed: snapshot_table(responses.sparkSession, out_dir, feed) for feed in FEEDS
    }
    states = [
        (feed, "n_before", table.read())
        for feed, table in tables.items()
        if table.exists()
    ]
    ingest_auctions(responses, out_dir)
    for feed, table in tables.items():
        states += [
            (feed, "n_added", table.last_written()),
            (feed, "n_after", table.read()),
        ]

    labeled_rows = union_all(
        df.select(
            lit(feed).alias("target"), "issuer", "version", lit(state).alias("state")
        )
        for feed, state, df in states
    )
    counts = (
        count_if(col("state") == name).alias(name)
        for name in ("n_before", "n_added", "n_after")
    )
    return labeled_rows.groupBy("target", "issuer", "version").agg(*counts)


def _keep_most_complete_audit(audits: DataFrame) -> DataFrame:
    value_columns = (
        name for name in audits.columns if name not in (*RUN_KEY, "n_responses")
    )
    most_complete = F.max(struct("n_responses", *value_columns))
    return (
        audits.groupBy(*RUN_KEY)
        .agg(most_complete.alias("audit"))
        .select(*RUN_KEY, "audit.*")
    )


def upsert_securities(responses: DataFrame, out_dir: str) -> DataFrame:
    """Upsert each security's latest record from complete runs and return the ``securities`` table.

    The highest version takes precedence, so the upsert is idempotent and order-independent.
    """
    table = Table(responses.sparkSession, f"{out_dir}/securities")
    records = get_accepted_records(responses, ("type", "cusip", *SECURITY_COLUMNS))
    table.merge(prepare_security_updates(records), merge_sightings)
    return table.read()


def read_all_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union both snapshot tables, adding each row's table name as ``target``."""
    return union_all(
        snapshot_table(spark, out_dir, feed)
        .read()
        .select(lit(feed).alias("target"), "*")
        for feed in FEEDS
    )


def snapshot_inventory(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count rows, distinct CUSIPs and blob characters per version in both snapshot tables."""
    group_keys = ("target", "issuer", "version")
    snapshots = read_all_snapshots(spark, out_dir)
    blob_sizes = snapshots.select(*group_keys, "cusip", length("blob").alias("size"))
    repartitioned = blob_sizes.repartition(
        _task_count(spark, snapshots.count(), _RECORDS_PER_TASK), *group_keys
    )
    return repartitioned.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        # A snapshot has only five responses, so its CUSIP set is small enough for collect_set.
        size(collect_set("cusip")).cast("bigint").alias("n_cusips"),
        F.sum("size").alias("blob_chars"),
    )
