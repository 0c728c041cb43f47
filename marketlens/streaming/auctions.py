"""Incremental version of the daily auction job."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketlens.jobs.auctions import ingest_auctions, join_responses, run_table
from marketlens.operators.auctions.feed import RESPONSE_KEY, RESPONSES_PER_RUN, RUN_KEY
from marketlens.sources.inputs import repartition_if_needed
from marketlens.sources.response_files import stream_response_files
from marketlens.sources.store import Table
from marketlens.sources.workspace import materialize
from marketlens.streaming.runner import start


def ingest_auctions_incremental(
    responses: DataFrame, out_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each newly saved run to both snapshot tables exactly once.

    A run's responses may be late, duplicated or split across batches. They are buffered in
    ``pending_responses`` until all ten arrive, then the run is permanently stored or rejected.
    The ``runs`` table tracks both complete and incomplete runs. A pending run is reread only when
    a batch contains one of its responses.
    """
    fetch_date = col("fetched_at").cast("date")
    pending_table = Table(
        responses.sparkSession, f"{out_dir}/pending_responses", fetch_date
    )
    runs = run_table(responses.sparkSession, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending_table.has_applied(batch_id):
            return
        batch_df = materialize(batch_df)
        affected_runs = materialize(batch_df.select(*RUN_KEY).distinct())
        if pending_table.exists():
            buffered = pending_table.read(pending_table.partitions_of(affected_runs))
            batch_df = batch_df.unionByName(
                buffered.join(affected_runs, list(RUN_KEY), "left_semi")
            )
        ingest_auctions(repartition_if_needed(batch_df), out_dir)
        complete_runs = runs.last_written().filter(
            col("n_responses") == RESPONSES_PER_RUN
        )
        still_pending = join_responses(
            batch_df, complete_runs, RUN_KEY, "left_anti"
        ).dropDuplicates(list(RESPONSE_KEY))
        pending_table.replace_groups(affected_runs, still_pending, batch_id)

    return start(responses, process_batch, f"{pending_table.path}/checkpoint", every)


def ingest_auction_files(
    spark: SparkSession, landing_dir: str, out_dir: str
) -> StreamingQuery:
    """Ingest the JSON files added to ``landing_dir`` since the query last started, then stop."""
    responses = stream_response_files(spark, landing_dir, f"{out_dir}/arrived_files")
    return ingest_auctions_incremental(responses, out_dir)
