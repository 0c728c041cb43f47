"""Read and validate vendor CSV files with varying column orders, tracking row numbers.

Spark's CSV source applies a declared schema by position and does not number lines, so these files
are read as text, and columns are resolved by name from each file's header.

The functions here share a *lines* DataFrame: the columns that identify a file, ``row_no`` (0 for
the header, then data lines from 1), the raw ``line``, and ``places``, the positions of the layout's
columns in that file's header.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    split,
    struct,
    transform,
    when,
)

from marketlens.functions.parsing import percent_decode
from marketlens.sources.csv_records import (
    CELL,
    parse_records_from_blocks,
    split_records,
)
from marketlens.sources.file_tree import FileTree, has_directory_wildcard
from marketlens.sources.workspace import materialize

# The declared schema of a file type: maps each required column to its parser.
Layout = Mapping[str, Callable[[Column], Column]]

MAX_WHOLE_FILE_BYTES_KEY = "spark.marketlens.maxWholeFileBytes"
DEFAULT_MAX_WHOLE_FILE_BYTES = 4 * 1024 * 1024
NULL_VALUES = ("", "NaN")
# ``seq`` stores the line number in this many low bits and the file's rank in the high bits.
LINE_NUMBER_BITS = 36


def read_lines(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the lines of the files at ``path``, with their ``file_path`` URI and ``file_name``.

    Small files are read whole to avoid a shuffle. Large files are read in parallel blocks.
    """
    is_large = col("_metadata.file_size") > _get_max_whole_file_bytes(spark)
    small_df = spark.read.text(str(path), wholetext=True).filter(~is_large)
    small_df = small_df.select("_metadata.file_path", col("value").alias("content"))
    lines = _split_lines(small_df.withColumn("file_name", get_path_segment(-1)), layout)
    large_df = spark.read.text(str(path), lineSep="\n").filter(is_large)
    if large_df.isEmpty():
        return lines
    files = _list_file_paths(spark, str(path), is_large).withColumn(
        "file_name", get_path_segment(-1)
    )
    return lines.unionByName(_extract_lines_from_blocks(large_df, files, layout))


def extract_lines(files: DataFrame, layout: Layout) -> DataFrame:
    """Split ``content`` into lines, repartitioning those of large files across all tasks."""
    is_large = octet_length("content") > _get_max_whole_file_bytes(files.sparkSession)
    large_file_lines = _split_lines(files.filter(is_large), layout).repartition(
        "row_no"
    )
    return _split_lines(files.filter(~is_large), layout).unionByName(large_file_lines)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into the layout's typed columns, with ``bad_header`` and ``bad_cells`` flags.

    Empty, missing and NaN fields become null. Whitespace is not trimmed.
    """
    id_cols = [name for name in lines.columns if name not in ("places", "line")]
    raw_fields = {f"_{name}": _get_field(index) for index, name in enumerate(layout)}
    is_malformed = (isnotnull(f"_{name}") & isnull(name) for name in layout)
    return (
        lines.withColumn("cells", when(col("row_no") > 0, _split_fields(col("line"))))
        .withColumns(raw_fields)
        .withColumns(
            {
                name: when(~col(name).isin(*NULL_VALUES), col(name))
                for name in raw_fields
            }
        )
        .withColumns({name: parse(col(f"_{name}")) for name, parse in layout.items()})
        .select(
            *id_cols,
            *layout,
            coalesce(array_contains("places", 0), lit(True)).alias("bad_header"),
            greatest(lit(False), *is_malformed).alias("bad_cells"),
        )
    )


def validate_files(
    files: DataFrame, parsed_lines: DataFrame, join_key: str
) -> DataFrame:
    """Add each file's row counts and rejection ``reason``, which is null for valid files.

    A file with no parsed lines, not even a header, is rejected as ``no_content``.
    """
    bad_row_no = when(col("bad_cells"), col("row_no"))
    has_bad_header = F.max("bad_header")
    metrics = {
        "n_rows": F.max("row_no"),
        "n_bad_rows": count(bad_row_no),
        "first_bad_row": F.min(bad_row_no),
    }
    file_stats = parsed_lines.groupBy(join_key).agg(
        has_bad_header.alias("bad_header"),
        *(
            when(~has_bad_header, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )
    reason = (
        when(isnull("bad_header"), "no_content")
        .when(col("bad_header"), "bad_header")
        .when(col("n_bad_rows") > 0, "bad_cells")
    )
    return (
        files.join(file_stats, join_key, "left")
        .withColumn("reason", reason)
        .drop("bad_header")
    )


def read_csv_strict(
    spark: SparkSession, path: str, layout: Layout, **of_file: Column
) -> DataFrame:
    """Read typed rows from ``path``, failing with the location of any invalid header or field.

    ``seq`` is unique and increases by file path, then by row number. ``of_file`` adds columns that
    are computed once per file from ``file_path``.
    """
    error_message = format_string("cannot read row %d of %s", "row_no", "file_path")
    is_invalid = col("bad_header") | col("bad_cells")
    row_array = array(struct("row_no", *layout))
    # A filter would be pushed down below the parsing and repeat it for every field it checks.
    valid_rows = when(is_invalid, raise_error(error_message)).when(
        col("row_no") > 0, row_array
    )
    read_fn = (
        _read_ranked_lines_across_dirs
        if has_directory_wildcard(path)
        else _read_ranked_lines
    )
    lines = parse_lines(read_fn(spark, str(path), layout, of_file), layout)
    return lines.select("rank", *of_file, inline(valid_rows)).select(
        (shiftleft("rank", LINE_NUMBER_BITS) + col("row_no")).alias("seq"),
        *of_file,
        *layout,
    )


def get_path_segment(index: int) -> Column:
    """Return a decoded segment of ``file_path``: -1 is the file name, -2 its parent directory."""
    return percent_decode(element_at(split("file_path", "/"), index))


def _read_ranked_lines(
    spark: SparkSession, path: str, layout: Layout, of_file: Mapping[str, Column]
) -> DataFrame:
    """Read the lines at ``path``, with their file's ``rank`` and the ``of_file`` columns."""
    files = _rank_files(_list_file_paths(spark, path, lit(True)), of_file)
    rank = coalesce("rank", raise_error(lit(f"{path} changed while it was read")))
    return (
        read_lines(spark, path, layout)
        .join(files, "file_path", "left")
        .withColumn("rank", rank)
    )


def _read_ranked_lines_across_dirs(
    spark: SparkSession, pattern: str, layout: Layout, of_file: Mapping[str, Column]
) -> DataFrame:
    """Read ranked lines from one executor-side listing. Only large files use Spark's reader."""
    tree = FileTree(spark, pattern)
    size = col("size")
    listing = materialize(tree.files())
    if listing.isEmpty():
        raise FileNotFoundError(f"no file matches {pattern}")
    is_large = size > _get_max_whole_file_bytes(spark)
    large_paths = [
        tree.path(name) for (name,) in listing.filter(is_large).select("name").collect()
    ]
    files = listing.filter((size > 0) & ~is_large).select(
        "name", tree.file_path().alias("file_path")
    )
    if large_paths:
        files = files.unionByName(
            _list_file_paths(spark, large_paths, lit(True)), allowMissingColumns=True
        )
    files = _rank_files(files, of_file)

    lines = _split_lines(
        tree.with_content(files.filter(isnotnull("name"))).drop("name"), layout
    )
    if not large_paths:
        return lines
    text_df = spark.read.text(large_paths, lineSep="\n")
    files = files.filter(isnull("name")).drop("name")
    return lines.unionByName(_extract_lines_from_blocks(text_df, files, layout))


def _rank_files(files: DataFrame, of_file: Mapping[str, Column]) -> DataFrame:
    path_without_scheme = regexp_replace(percent_decode("file_path"), r"\A[^/]*/+", "")
    rank = row_number().over(Window.orderBy(path_without_scheme)).cast("bigint") - 1
    return materialize(files.withColumns({"rank": rank, **of_file}))


def _extract_lines_from_blocks(
    text_df: DataFrame, files: DataFrame, layout: Layout
) -> DataFrame:
    """Extract lines from a text scan of large files and join them to the metadata in ``files``."""
    records = parse_records_from_blocks(text_df)
    headers = records.filter(col("row_no") == 0).select(
        "file_path", _get_header_positions(col("line"), layout).alias("places")
    )
    files = materialize(files.join(headers, "file_path", "full"))
    # A file with only empty lines counts as missing its header, not as having no content.
    blank_files = files.filter(isnull("places")).withColumn("row_no", lit(0))
    return records.join(files, "file_path").unionByName(
        blank_files, allowMissingColumns=True
    )


def _list_file_paths(
    spark: SparkSession, path: str | list[str], predicate: Column
) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.filter(predicate).select("_metadata.file_path")


def _get_max_whole_file_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_WHOLE_FILE_BYTES_KEY, str(DEFAULT_MAX_WHOLE_FILE_BYTES))
    )


def _split_lines(files: DataFrame, layout: Layout) -> DataFrame:
    """Split ``content`` into lines, dropping empty lines and any byte-order mark."""
    id_cols = [name for name in files.columns if name != "content"]
    return (
        files.withColumn("lines", split_records(col("content")))
        .withColumn("places", _get_header_positions(get("lines", 0), layout))
        .select(*id_cols, "places", posexplode_outer("lines").alias("row_no", "line"))
        .withColumn("row_no", coalesce("row_no", lit(0)).cast("bigint"))
    )


def _split_fields(line: Column) -> Column:
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({CELL}),"), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def _get_field(index: int) -> Column:
    return _unquote(get("cells", col("places")[index] - 1))


def _get_header_positions(header: Column, column_names: Sequence[str]) -> Column:
    """Return each column's 1-based position in the header, or 0 if it is missing."""
    header_names = transform(_split_fields(header), _unquote)
    return array(
        *(array_position(header_names, name).cast("int") for name in column_names)
    )
