"""Report queries over the corpus tables in a data directory, one per operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from marketlens.llm import (
    chats,
    decontamination,
    language_model,
    mixing,
    neighbours,
    repeats,
    secret_scan,
    simhash,
    toxicity,
    vocabulary,
)
from marketlens.llm.expressions import total_span_length
from marketlens.llm.toxicity_model import ToxicityModel

SOURCE_WEIGHTS = (1, 2, 3)
N_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
QUERY_ID_STRIDE = 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing substrings of 50+ bytes seen in earlier documents."""
    return repeats.remove_repeats(
        read(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed")).alias("n_removed"),
        _count(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every twentieth vector id."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.search(neighbours.build_index(embeddings, k=20), queries, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix with round-robin source weights 1, 2, 3."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), keep=["doc_id"]
    )
    return plan.select("row.doc_id", "size", "source_size", "target", "taken")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, plus all spans."""
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secret_scan.scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in known_kinds),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping snapshots and duplicates of others."""
    return chats.format_chats(read(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models.

    The models are trained on four of the five folds.
    """
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(LANGUAGE_MODEL_TEST_FOLD)
    vocab = vocabulary.build_vocabulary(docs.filter(~is_held_out))
    encoded = vocabulary.encode(docs, vocab)
    model = language_model.train(encoded.filter(~is_held_out), vocab)
    return language_model.score(encoded, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocab.unigrams.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity classifier on the labelled documents, holding out one of the five folds."""
    labels = read(spark, data_dir, "labels").filter(~_is_in_fold(TOXICITY_TEST_FOLD))
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is toxic."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_windows",
        "worst_position",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        _count(col("items")).alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its cluster.

    Clusters are the connected components formed by linking fingerprints within Hamming distance 3.
    """
    docs = read(spark, data_dir, "documents")
    return simhash.cluster_near_duplicates(docs, shingle=3, max_distance=3).withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def _count(array: Column) -> Column:
    return size(array).cast("long")
