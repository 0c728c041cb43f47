"""The tape: trades and quotes combined into a single time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlens.operators.ordered import with_position
from marketlens.operators.ticks.selection import (
    QUOTE_VALUE_COLUMNS,
    TRADE_VALUE_COLUMNS,
    filter_timestamped,
)

_TAPE_COLUMNS = ("time", "type", "seq", *TRADE_VALUE_COLUMNS, *QUOTE_VALUE_COLUMNS)


def build_tape(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union timestamped trades and quotes, tagged by ``type``. Supports batch and streaming."""
    tagged_trades = filter_timestamped(trades).withColumn("type", lit("trade"))
    tagged_quotes = filter_timestamped(quotes).withColumn("type", lit("quote"))
    tape = tagged_trades.unionByName(tagged_quotes, allowMissingColumns=True)
    return tape.select("symbol", *_TAPE_COLUMNS)


def split_tape(tape: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a tape into trades and quotes."""
    return (
        tape.filter(col("type") == "trade").select(
            "seq", "symbol", "time", *TRADE_VALUE_COLUMNS
        ),
        tape.filter(col("type") == "quote").select(
            "seq", "symbol", "time", *QUOTE_VALUE_COLUMNS
        ),
    )


def order_tape(tape: DataFrame) -> DataFrame:
    """Number each symbol's ticks from 1 across all dates. Quotes sort first on timestamp ties."""
    numbered = with_position(tape, ["symbol"], ["time", "type", "seq"])
    return numbered.select("symbol", "position", *_TAPE_COLUMNS)
