"""Column expressions for text and arrays that use only built-in Spark functions."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# Listed individually so Java's regex engine uses a lookup table instead of chained range checks.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"
SPANS_SCHEMA = "array<struct<start:long,end:long>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("digest"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in lambdas."""
    return transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count``, excluding ``count``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's running sums or maxima in O(n log n); repeated appends would be O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        n_steps = ceil(log2(size(array) + 1)).cast("int")
        return aggregate(indices(n_steps), array, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open range [start, end)."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            return (i == 0) | (get(sorted_spans, i)["start"] > get(max_ends, i - 1))

        def merge_runs(run_starts: Column) -> Column:
            def merge_run(first_index: Column, i: Column) -> Column:
                last_index = coalesce(get(run_starts, i + 1), size(sorted_spans)) - 1
                return span(
                    get(sorted_spans, first_index)["start"], get(max_ends, last_index)
                )

            return transform(run_starts, merge_run)

        return let(F.filter(indices(size(sorted_spans)), is_run_start), merge_runs)

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            cumulative_scan(sorted_spans["end"], greatest),
            lambda ends: merge(sorted_spans, ends),
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
