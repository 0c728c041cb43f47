"""Layouts, naming and validation for the four kinds of vendor CSV file."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    to_date,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from marketlens.functions.columns import as_column
from marketlens.functions.parsing import (
    PLACEHOLDER_DATE,
    parse_compact_date,
    parse_decimal,
    parse_integer,
    parse_tick_time,
)
from marketlens.sources.csv_files import (
    Layout,
    validate_files,
    extract_lines,
    parse_lines,
    get_path_segment,
    read_lines,
    read_csv_strict,
)
from marketlens.sources.filesystem import list_files
from marketlens.sources.workspace import materialize

TICK_KINDS = ("trade", "quote")
FUTURES_KINDS = ("ref", "price")

# Required columns and their parsers for each kind of file.
LAYOUTS: dict[str, Layout] = {
    "trade": {"time": parse_tick_time, "price": parse_decimal, "volume": parse_integer},
    "quote": {
        "time": parse_tick_time,
        "bid_price": parse_decimal,
        "bid_size": parse_integer,
        "ask_price": parse_decimal,
        "ask_size": parse_integer,
    },
    "ref": {
        "ts_code": as_column,
        "fut_code": as_column,
        "list_date": parse_compact_date,
        "delist_date": parse_compact_date,
    },
    "price": {
        "ts_code": as_column,
        "trade_date": parse_compact_date,
        "close": parse_decimal,
        "oi": parse_decimal,
    },
}

_FILE_NAME_PATTERN = r"\A(-?\d+)(?:_(\d{4}-\d\d-\d\d)_(.*))?\.csv\z"


def build_delivery_file_name(files: DataFrame) -> Column:
    """Build the file name: ``<file_id>.csv``, or ``<file_id>_<session_date>_<symbol>.csv`` for ticks.

    The symbol is URL-encoded. A higher ``file_id`` indicates a later delivery.
    """
    parts = ["file_id"]
    if "symbol" in files.columns:
        parts += ["session_date", url_encode("symbol")]
    return concat(concat_ws("_", *parts), lit(".csv"))


def read_delivery(
    spark: SparkSession, delivery_dir: str, kind: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a delivery directory once and return per-file validation results and all data rows.

    Both DataFrames include ``file_name``. The per-file results also include the metadata parsed
    from the file name and a ``reason`` for rejected files.
    """
    layout = LAYOUTS[kind]
    parsed = materialize(
        parse_lines(read_lines(spark, delivery_dir, layout).drop("file_path"), layout)
    )

    def extract_name_part(index: int) -> Column:
        return regexp_extract("file_name", _FILE_NAME_PATTERN, index)

    metadata_cols = {"file_id": extract_name_part(1).try_cast("bigint")}
    if kind in TICK_KINDS:
        metadata_cols["session_date"] = extract_name_part(2).try_cast("date")
        metadata_cols["symbol"] = try_url_decode(extract_name_part(3))
    has_invalid_name = greatest(lit(False), *map(isnull, metadata_cols))

    # Scans skip empty files, so get the file names from a directory listing.
    file_names = list_files(spark, delivery_dir).select(
        get_path_segment(-1).alias("file_name")
    )
    files = validate_files(file_names.withColumns(metadata_cols), parsed, "file_name")
    return (
        files.withColumn(
            "reason", when(has_invalid_name, "bad_name").otherwise(col("reason"))
        ),
        parsed.filter(col("row_no") > 0).select("file_name", "row_no", *layout),
    )


def with_tick_status(files: DataFrame) -> DataFrame:
    """Add ``status``: the rejection reason, ``replaced`` if superseded, or ``loaded``."""
    key_cols = ["symbol", "session_date", "kind"]
    latest_valid = (
        files.filter(isnull("reason"))
        .groupBy(*key_cols)
        .agg(F.max("file_id").alias("newest"))
    )
    load_status = when(col("file_id") < col("newest"), "replaced").otherwise("loaded")
    return files.join(latest_valid, key_cols, "left").select(
        *files.columns, coalesce("reason", load_status).alias("status")
    )


def audit_tick_archive(archive: DataFrame) -> DataFrame:
    """Validate the tick files in an archive table without extracting them to disk."""
    trade_lines, quote_lines = (
        parse_lines(extract_archived_lines(archive, kind), LAYOUTS[kind])
        for kind in TICK_KINDS
    )
    parsed = trade_lines.unionByName(quote_lines, allowMissingColumns=True)
    return with_tick_status(
        materialize(validate_files(archive.drop("content"), parsed, "file_id"))
    )


def extract_archived_lines(
    archive: DataFrame, kind: str, layout: Layout | None = None
) -> DataFrame:
    """Split the ``content`` of archived files of the given kind into lines keyed by ``file_id``."""
    files = archive.filter((col("kind") == kind) & (col("content") != ""))
    return extract_lines(files.select("file_id", "content"), layout or LAYOUTS[kind])


def combine_time_and_date(time: Column, day: Column) -> Column:
    """Replace the placeholder date in a parsed tick time with the session date."""
    return day.cast("timestamp_ntz") + (
        time - lit(PLACEHOLDER_DATE).cast("timestamp_ntz")
    )


def read_trades(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    day: date = PLACEHOLDER_DATE,
) -> DataFrame:
    """Read plain ``time,price,volume`` files as trades, failing on any malformed cell.

    The files name neither instrument nor date, so both are arguments; by default each file is an
    instrument named after it. ``seq`` rises through the lines, and through the files in the order
    of their names, so that order breaks ties in time.
    """
    return _read_ticks(spark, path, "trade", symbol, day)


def read_quotes(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    day: date = PLACEHOLDER_DATE,
) -> DataFrame:
    """Read plain quote files using the same conventions as :func:`read_trades`."""
    return _read_ticks(spark, path, "quote", symbol, day)


def read_contracts(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain contract file, failing on any malformed date."""
    return read_csv_strict(spark, path, LAYOUTS["ref"]).select(*LAYOUTS["ref"])


def read_daily_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read plain price files, failing on any malformed value. ``seq`` increases in line order."""
    return read_csv_strict(spark, path, LAYOUTS["price"]).select(
        "seq", *LAYOUTS["price"]
    )


def read_session_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read plain trade or quote files from directories named ``<date>_<URL-encoded symbol>``."""
    dir_parts = split(get_path_segment(-2), "_", 2)
    return _parse_tick_files(
        spark, path, kind, url_decode(dir_parts[1]), to_date(dir_parts[0], "yyyy-MM-dd")
    )


def _read_ticks(
    spark: SparkSession, path: str, kind: str, symbol: str | None, day: date
) -> DataFrame:
    symbol_col = (
        regexp_replace(get_path_segment(-1), r"\.csv\z", "")
        if symbol is None
        else lit(symbol)
    )
    return _parse_tick_files(spark, path, kind, symbol_col, lit(day))


def _parse_tick_files(
    spark: SparkSession, path: str, kind: str, symbol: Column, day: Column
) -> DataFrame:
    return (
        read_csv_strict(spark, path, LAYOUTS[kind], symbol=symbol, day=day)
        .withColumn("time", combine_time_and_date(col("time"), col("day")))
        .select("seq", "symbol", *LAYOUTS[kind])
    )
