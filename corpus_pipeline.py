"""Build a training mix from raw documents.

The pipeline filters toxic text, deduplicates, removes benchmark contamination, redacts secrets and
mixes sources. Each stage consumes the full output of the previous one. ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables.

Every stage treats null text as an empty string, preserves nulls in other columns, processes text
without truncation, passes through extra columns regardless of name, and returns an empty result for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketlens.llm import (
    decontamination,
    mixing,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from marketlens.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a classifier trained on their labels; duplicates get the same result."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. Rows without secrets are unchanged."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3, returning one row per document and epoch."""
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return mixing.apply_mix_plan(plan).withColumn(
        "n_chars", length("text").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
