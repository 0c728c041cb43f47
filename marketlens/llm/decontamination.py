"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Word k-grams in the corpus and benchmark are hashed, keeping the minimum hash per sliding window.
Any shared passage of ``window`` words then shares a fingerprint, so only about two in seven corpus
positions are joined. Each candidate match is expanded to the full passages around it and verified
word for word, so hash collisions add work but never cause false positives.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marketlens.llm.expressions import (
    document_key,
    indices,
    let,
    lower_ascii,
    merge_spans,
    span,
    text_or_empty,
)
from marketlens.sources.workspace import materialize

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_BROADCAST_BYTES = 64 << 20

_ROW_BYTES = 64
_POSITION_BITS = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated ``spans`` and matching ``items``.

    ``benchmark`` has ``item_id`` and ``text``. A passage is ``window`` consecutive words of an
    item, or the entire item if shorter. Matching ignores ASCII case and punctuation. Spans are
    maximal, zero-based, half-open ranges of word positions.

    Null and empty texts on either side have no words. Items with a null id contribute spans but
    are omitted from ``items``; duplicate item ids are listed once. Each row of ``docs`` is checked
    on its own full text, regardless of its id. Other columns are ignored.
    """
    overlaps = _find_overlaps(docs, benchmark, window, gram, max_broadcast_bytes)
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return (
        docs.select(document_key().alias("key"), n_words.alias("n_words"))
        .join(overlaps, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            coalesce("spans", array()).alias("spans"),
            coalesce("items", array()).alias("items"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    # Materialize the keys so the planner knows their size and can avoid shuffling the text.
    keys = materialize(
        _find_overlaps(docs, benchmark, window, gram, max_broadcast_bytes).select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(keys, "key", "left_anti").select("row.*")


def winnow(words: Column, gram: int, guarantee_threshold: int) -> Column:
    """Return (fingerprint, position) of the minimum k-gram hash in each sliding window.

    Each window spans ``guarantee_threshold`` words.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def hash_kgram(i: Column) -> Column:
        # Pack the position into the low bits so that ties resolve to the leftmost k-gram.
        kgram_hash = xxhash64(*(get(words, i + j) for j in range(gram)))
        return kgram_hash.bitwiseAND(~position_mask).bitwiseOR(i.cast("long"))

    def window_minima(hashes: Column) -> Column:
        return transform(
            indices(size(words) - guarantee_threshold + 1),
            lambda i: array_min(
                array(
                    *(get(hashes, i + j) for j in range(guarantee_threshold - gram + 1))
                )
            ),
        )

    min_hashes = array_distinct(
        let(transform(indices(size(words) - gram + 1), hash_kgram), window_minima)
    )
    return transform(
        min_hashes,
        lambda packed: struct(
            shiftright(packed, _POSITION_BITS).alias("fingerprint"),
            packed.bitwiseAND(position_mask).cast("int").alias("position"),
        ),
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(lower_ascii(text_or_empty()), lit(WORD_PATTERN), 0)


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the ``item_id`` and ``words`` of each item's distinct passages."""

    def split_passages(words: Column) -> Column:
        n_passages = least(size(words), greatest(size(words) - window + 1, lit(1)))
        return transform(
            indices(n_passages),
            lambda i: array_compact(array(*(get(words, i + j) for j in range(window)))),
        )

    return benchmark.select(
        "item_id", explode(let(_tokenize_text(), split_passages)).alias("words")
    ).distinct()


def _fingerprints(words: Column, guarantee_thresholds: Mapping[int, int]) -> Column:
    return concat(
        *(
            winnow(words, gram, threshold)
            for gram, threshold in guarantee_thresholds.items()
        )
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    gram: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return ``key``, ``spans`` and ``items`` for documents that contain a benchmark passage."""
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    passages = materialize(_extract_passages(benchmark, window)).withColumns(
        {"passage": array_join("words", " "), "length": size("words")}
    )
    lengths, n_bytes = passages.agg(
        collect_set("length"), F.sum(octet_length("passage") + _ROW_BYTES)
    ).first()
    maybe_broadcast = (
        broadcast if (n_bytes or 0) <= max_broadcast_bytes else lambda df: df
    )
    # Each k-gram size must guarantee a match for the shortest passage that uses it.
    guarantee_thresholds = {
        min(gram, n): n for n in sorted(lengths or [window], reverse=True)
    }
    max_lookback = window - gram

    def fingerprint_with_context(words: Column) -> Column:
        def get_context(position: Column) -> Column:
            return array(
                *(get(words, position + j) for j in range(-max_lookback, window))
            )

        return transform(
            _fingerprints(words, guarantee_thresholds),
            lambda fingerprint: fingerprint.withField(
                "context", get_context(fingerprint["position"])
            ),
        )

    passage_fingerprints = passages.select(
        "length", inline(_fingerprints(col("words"), guarantee_thresholds))
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    matches = keyed_docs.select(
        "key", inline(let(_tokenize_text(), fingerprint_with_context))
    ).join(
        maybe_broadcast(
            passage_fingerprints.select("fingerprint", "length").distinct()
        ),
        "fingerprint",
    )
    length, lookback = col("length"), col("back")
    candidate_passages = matches.withColumn(
        "back", explode(sequence(lit(0), greatest(length - gram, lit(0))))
    ).select(
        "key",
        (col("position") - lookback).alias("start"),
        array_join(
            F.slice("context", max_lookback - lookback + 1, length), " ", ""
        ).alias("passage"),
    )
    spans = merge_spans(collect_set(span(col("start"), col("start") + length)))
    return (
        candidate_passages.join(maybe_broadcast(passages.drop("words")), "passage")
        .groupBy("key")
        .agg(spans.alias("spans"), sort_array(collect_set("item_id")).alias("items"))
    )
