"""Mix sources according to target weights, with exact word counts.

Each document gets a pseudorandom hash key. A source's documents are sorted within ranges of that
key, and a prefix sum of their sizes across ranges determines the cutoff for the source's budget. A
source smaller than its budget is repeated for as many full epochs as fit, and the cutoff applies to
the last epoch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketlens.llm.expressions import WHITESPACE_CHARS, text_or_empty, word_count
from marketlens.llm.prefix_sums import with_rank, with_prefix_sum
from marketlens.sources.workspace import materialize

_RANGES_PER_PARTITION = 8


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    cycle_index = (col("rank") % len(weight_cycle)).cast("int")
    weight = get(lit([float(weight) for weight in weight_cycle]), cycle_index)
    return with_rank(sources, ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many words to sample from each row of ``docs``.

    ``budget`` defaults to the corpus word count and is allocated in proportion to the ``weight`` of
    each ``source`` in ``weights``. Targets are capped at ``max_epochs`` times the source size, and
    the excess is redistributed. Each source contributes exactly its rounded target.

    Returns ``row`` (a struct of the ``keep`` columns, which may have any names), ``size``,
    ``source_size``, ``target`` and ``taken``. Null is treated as its own source, sources without a
    positive, finite weight contribute nothing, and null texts have zero words. Duplicate rows are
    separate documents, long texts are counted in full, and empty input produces empty output.
    Sampling order depends only on ``seed``, id and text, so results are deterministic regardless
    of input partitioning.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (n_partitions * _RANGES_PER_PARTITION).bit_length()
    keyed_docs = docs.select(
        struct(*keep).alias("row"),
        _source_join_key(),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("key"),
        word_count(text_or_empty()).alias("size"),
    ).withColumn("range", shiftright("key", 64 - range_bits))
    range_totals = materialize(
        keyed_docs.groupBy("pool", "range").agg(F.sum("size").alias("size"))
    )
    targets = _compute_source_targets(range_totals, weights, budget, max_epochs)

    # Join targets by range, like the offsets, so a large source does not become a skewed join key.
    range_targets = range_totals.select("pool", "range").join(targets, "pool")
    docs_with_offsets = with_prefix_sum(
        keyed_docs, range_totals, "pool", "range", ["key", "size"], "size"
    )
    size = col("size")
    target_words = F.round("target").cast("long")
    divisor = greatest("source_size", lit(1))
    last_epoch_words = least(
        size, greatest(target_words % divisor - col("before"), lit(0))
    )
    sampled_words = (
        call_function("div", target_words, divisor) * size + last_epoch_words
    )
    return docs_with_offsets.join(range_targets, ["pool", "range"]).select(
        "row", "size", "source_size", "target", sampled_words.alias("taken")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a plan from :func:`plan_mix` into one row per sampled document and epoch.

    Appends ``epoch`` (1-based) and ``n_words`` to the input columns, replacing any with the same
    names. The one document per source that crosses the budget is truncated at the word limit.
    """
    size = col("size")
    sampled_words = col("taken")
    n_words = col("n_words")
    epochs = sequence(lit(1), ceil(sampled_words / size).cast("int"))
    words = split("row.text", f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    truncated_text = array_join(F.slice(words, 1, n_words.cast("int")), "")
    row = (
        col("row")
        .withField(
            "text", when(n_words < size, truncated_text).otherwise(col("row.text"))
        )
        .withField("epoch", col("epoch"))
        .withField("n_words", n_words)
    )
    return (
        plan.withColumn("epoch", explode(when(sampled_words > 0, epochs)))
        .withColumn("n_words", least(size, sampled_words - (col("epoch") - 1) * size))
        .select(row.alias("row"))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("pool")


def _compute_source_targets(
    range_totals: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute source sizes and targets, raising words per unit weight until the budget is met."""
    weight = col("weight")
    max_words = col("source_size") * max_epochs
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    sources = materialize(
        range_totals.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(_source_join_key()).agg(
                F.max("weight").alias("weight")
            ),
            "pool",
            "left",
        )
        .withColumn("weight", zeroifnull(weight.cast("double")))
    )
    rate = 0.0
    while True:
        is_capped = max_words <= weight * rate
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        required_rate = (
            (corpus_words if budget is None else budget) - (capped_words or 0)
        ) / uncapped_weight
        if required_rate <= rate:
            break
        rate = required_rate
    return sources.select(
        "pool", "source_size", least(weight * rate, max_words).alias("target")
    )
