"""Split CSV text into records, from a single string or from the blocks of a file of any size.

A record ends at an unquoted LF or CRLF. A quote opens a quoted field only at the start of the
field, and only if a closing quote follows. Empty records and any byte-order mark are dropped. Both
methods produce the same records, numbered from 0 as ``row_no``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from marketlens.functions.parsing import matches_fully
from marketlens.sources.workspace import materialize

_IN_QUOTES = r'(?:[^"]++|"")*+'
CELL = rf'(?:"{_IN_QUOTES}")?(?:[^,\r\n]++|\r(?!\n|\z))*+'
_CLOSED_CELL = rf'(?:"{_IN_QUOTES}"|(?!"))[^,]*+'
_BLOCK = ["file_path", "block"]


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records."""
    is_simple_text = ~(text.contains('"') | text.contains("\r"))
    text = regexp_replace(text, "\\A\N{BYTE ORDER MARK}", "")
    records = regexp_extract_all(text, lit(f"{CELL}(?:,{CELL})*+"), 0)
    return array_remove(when(is_simple_text, split(text, "\n")).otherwise(records), "")


def parse_records_from_blocks(text_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``row_no`` and ``line`` for each record in an LF-delimited text scan.

    The scan is materialized once, because Spark may choose different block boundaries on each
    read. Tasks for the same file exchange only one row per block: whether the block starts inside
    quotes, and how many records precede it.
    """
    block_window = Window.partitionBy(*_BLOCK).orderBy("arrival")
    file_window = Window.partitionBy("file_path").orderBy("block")
    line = col("line")
    position = struct("block", "arrival")
    lines = _accumulate_quote_state(
        materialize(_with_quote_transitions(text_df)), block_window
    )

    has_odd_toggles = count_if("toggles") % 2 == 1
    implied_state = max_by(
        _implied_initial_state(), when(isnotnull("sets"), col("arrival"))
    )
    block_transitions = lines.groupBy(*_BLOCK).agg(
        (implied_state.isNull() & has_odd_toggles).alias("toggles"),
        (implied_state != has_odd_toggles).alias("sets"),
        F.max(when(col("closes"), position)).alias("last_close"),
    )
    block_states = _accumulate_quote_state(block_transitions, file_window).select(
        *_BLOCK,
        _is_quoted(lit(False)).alias("starts_quoted"),
        F.max("last_close").over(Window.partitionBy("file_path")).alias("last_close"),
    )

    quoted_before = _is_quoted(col("starts_quoted"))
    last_close = col("last_close")
    quoted_after = coalesce("sets", quoted_before != col("toggles"))
    lines = lines.join(materialize(block_states), _BLOCK).withColumns(
        {
            "continues": quoted_before & (position <= last_close),
            "wraps": quoted_after & (position < last_close),
        }
    )
    is_record_start = ~col("continues") & ~line.isin("", "\r")
    counts = lines.groupBy(*_BLOCK).agg(count_if(is_record_start).alias("n"))
    offsets = counts.select(
        *_BLOCK, (F.sum("n").over(file_window) - col("n")).alias("before")
    )
    numbered_lines = lines.join(materialize(offsets), _BLOCK).withColumn(
        "row_no", col("before") + count_if(is_record_start).over(block_window) - 1
    )

    record_text = array_join(
        sort_array(collect_list(struct(position, line)))["line"], "\n"
    )
    multiline_groups = numbered_lines.filter("continues OR wraps").groupBy(
        "file_path", "row_no"
    )
    return materialize(
        numbered_lines.filter(is_record_start & ~col("wraps"))
        .select("file_path", "row_no", line)
        .unionByName(multiline_groups.agg(record_text.alias("line")))
        .withColumn("line", regexp_replace(line, r"\r\z", ""))
    )


def _with_quote_transitions(text_df: DataFrame) -> DataFrame:
    """Flag whether each line preserves, ``toggles`` or ``sets`` the quote state."""
    line = col("value")
    has_quote = line.contains('"')
    trailing_fields = f"(?:,{_CLOSED_CELL})*+"
    end_state_if_unquoted = has_quote & ~matches_fully(
        line, _CLOSED_CELL + trailing_fields
    )
    end_state_if_quoted = ~(
        has_quote & matches_fully(line, f'{_IN_QUOTES}"[^,]*+{trailing_fields}')
    )
    return text_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("arrival"),
        line.alias("line"),
        (end_state_if_unquoted & ~end_state_if_quoted).alias("toggles"),
        when(end_state_if_unquoted == end_state_if_quoted, end_state_if_quoted).alias(
            "sets"
        ),
        (has_quote & ~matches_fully(line, _IN_QUOTES)).alias("closes"),
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative effect of preceding lines or blocks, for use by :func:`_is_quoted`."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = transitions.withColumn(
        "toggled", count_if("toggles").over(preceding) % 2 == 1
    )
    return transitions.withColumn(
        "origin", last(_implied_initial_state(), ignorenulls=True).over(preceding)
    )


def _implied_initial_state() -> Column:
    """Return the initial quote state from which the toggles alone would produce ``sets``."""
    return col("sets") != col("toggled")


def _is_quoted(initial_state: Column) -> Column:
    return coalesce("origin", initial_state) != col("toggled")
