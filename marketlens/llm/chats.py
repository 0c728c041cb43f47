"""Deduplicate and format chat logs that store a snapshot of the conversation after every turn.

Each turn extends a rolling hash of the preceding turns. A conversation whose final hash matches a
proper prefix of another is an earlier snapshot, and an anti-join drops it before rendering.
Only hashes are compared across conversations, and they are aggregated before the shuffle, so a
common prefix does not become a hot key. Very long conversations are split into parts to avoid
skew, and each part's rolling hash is seeded with the combined hash of the preceding parts.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    count,
    count_distinct,
    floor,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    zeroifnull,
)

from marketlens.llm.expressions import span
from marketlens.sources.workspace import materialize

TURNS_PER_PART = 4096

_PART_KEYS = ["conv_id", "part"]
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening, role, separator, text, closing and a newline."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the turns of each distinct conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``position`` (1-based), ``role``, ``text`` and ``n_copies``. Identical conversations
    are deduplicated to the one with the smallest id and counted in ``n_copies``.

    Turns are compared by role and full text, and ordered by ``turn`` (nulls last), then role and
    text. Null text is treated as empty, duplicate rows count once, and rows with a null ``conv_id``
    are dropped. Empty input produces empty output. ``turns_per_part`` bounds how much of one
    conversation a task processes and does not affect the result.
    """
    return _get_maximal_turns(turns, turns_per_part).drop("part")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation from :func:`maximal_conversations` as training text.

    Returns ``conv_id``, ``part``, ``n_copies``, ``n_turns``, ``text`` and ``trained_spans``. The
    spans define the loss mask: the code point ranges of the trained role's texts, including their
    closing markers. Markers inside a role or text are escaped by inserting a space, so content
    cannot inject a turn.

    A conversation of up to ``turns_per_part`` turns produces one row, part 0. Longer ones continue
    in parts 1, 2 and so on, each with fewer than twice that many turn numbers. No turn is dropped.
    """
    role = _strip_template_markers(
        coalesce("role", lit(template.missing_role)), template
    )
    body = concat(_strip_template_markers(col("text"), template), lit(template.closing))
    rendered_turn = concat(
        lit(template.opening), role, lit(template.separator), "body", lit("\n")
    )
    end_offset = (
        F.sum(length("piece")).over(Window.partitionBy(_PART_KEYS).orderBy("position"))
        - 1
    )
    trained_span = when(
        col("role") == template.trained_role,
        span(col("end") - length("body"), col("end")),
    )
    sorted_turns = sort_array(collect_list(struct("position", "piece")))["piece"]
    return (
        _get_maximal_turns(turns, turns_per_part)
        .withColumn("body", body)
        .withColumn("piece", rendered_turn)
        .withColumn("end", end_offset)
        .groupBy(*_PART_KEYS, "n_copies")
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns, "").alias("text"),
            sort_array(collect_list(trained_span)).alias("trained_spans"),
        )
    )


def _get_maximal_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    parts = _group_turns_into_parts(turns, turns_per_part)
    part_offsets = parts.select(*_PART_KEYS, size("turns").alias("n_turns")).select(
        *_PART_KEYS,
        zeroifnull(F.sum("n_turns").over(_preceding_parts_window())).alias("start"),
        F.sum("n_turns").over(Window.partitionBy("conv_id")).alias("length"),
    )
    prefixes = _prefix_hashes(_explode_turns(parts, part_offsets))
    maximal_convs = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_HALVES)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(
            prefixes.filter("not is_whole").select(*_HASH_HALVES).distinct(),
            [*_HASH_HALVES],
            "left_anti",
        )
    )
    return _explode_turns(parts, part_offsets.join(maximal_convs, "conv_id")).select(
        *_PART_KEYS, "position", "role", "text", "n_copies"
    )


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each part's sorted, distinct ``turns``. This is the only shuffle of the text data."""
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    # Turn numbers may have gaps, so count the turns in each range and pack the ranges into parts.
    turn_range = call_function("div", col("turn").cast("long"), lit(turns_per_part))
    valid_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        "role",
        coalesce("text", lit("")).alias("text"),
        struct(isnull("turn"), col("turn") >= 0, turn_range).alias("range"),
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("range")
    n_preceding_turns = F.sum("n_turns").over(cumulative_window) - col("n_turns")
    # Materialize so the planner sees this side is small and avoids shuffling the text for the join.
    overflow_parts = materialize(
        valid_turns.groupBy("conv_id", "range")
        .agg(count_distinct("turn").alias("n_turns"))
        .select(
            "conv_id", "range", floor(n_preceding_turns / turns_per_part).alias("part")
        )
        .filter("part > 0")
    )
    turn_struct = struct(isnull("turn"), "turn", isnull("role"), "role", "text")
    return (
        valid_turns.join(overflow_parts, ["conv_id", "range"], "left")
        .groupBy("conv_id", zeroifnull("part").alias("part"))
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
    )


def _explode_turns(parts: DataFrame, part_offsets: DataFrame) -> DataFrame:
    """Explode the parts in ``part_offsets`` into turns, each with its conversation ``position``."""
    return (
        parts.hint("merge")
        .join(part_offsets, _PART_KEYS)
        .select(*part_offsets.columns, posexplode_outer("turns"))
        .select(
            *part_offsets.columns,
            (col("start") + col("pos") + 1).alias("position"),
            "col.*",
        )
    )


def _prefix_hashes(numbered_turns: DataFrame) -> DataFrame:
    """Compute both halves of the rolling hash at each turn and flag each conversation's last turn."""
    # Each digest includes the turn's position, making the 120-bit running XOR order-sensitive.
    digest = sha2(to_json(struct("position", "role", "text")), 256)
    halves = (
        conv(substring("digest", 1 + 15 * index, 15), 16, 10).cast("long").alias(half)
        for index, half in enumerate(_HASH_HALVES)
    )
    digests = numbered_turns.withColumn("digest", digest).select(
        *_PART_KEYS, "position", "length", *halves
    )
    part_hashes = digests.groupBy(_PART_KEYS).agg(
        *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    seed_hashes = (
        bit_xor(half).over(_preceding_parts_window()).alias(f"{half}_before")
        for half in _HASH_HALVES
    )
    cumulative_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_hashes = (
        bit_xor(half)
        .over(cumulative_window)
        .bitwiseXOR(zeroifnull(f"{half}_before"))
        .alias(half)
        for half in _HASH_HALVES
    )
    return digests.join(
        part_hashes.select(*_PART_KEYS, *seed_hashes), _PART_KEYS
    ).select(
        "conv_id", *rolling_hashes, (col("position") == col("length")).alias("is_whole")
    )


def _preceding_parts_window() -> WindowSpec:
    return (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _strip_template_markers(content: Column, template: ChatTemplate) -> Column:
    for marker in (template.opening, template.closing):
        if len(marker) > 1:
            pattern = f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            content = regexp_replace(content, pattern, "$0 ")
    return content
