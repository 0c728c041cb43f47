"""Read feed responses that a downloader saved as plain JSON files.

Each file is ``<input_dir>/<issuer>/<run>/<feed>_<type>.json`` and contains the raw response body.
A run directory is named after its UTC start time, e.g. ``20240307T060000`` or
``20240307T060000.250000``. A non-200 status precedes the extension, e.g. ``upcoming_Bill.503.json``
or ``.timeout.json``. An issuer that is not a valid directory name is written as
``issuer=<URL-encoded name>``. Empty files are skipped, so a run with one is reported as incomplete.

Every run adds ten files, so they are listed and read on the executors, and their names are kept
only in a table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    split,
    substr,
    substring_index,
    to_timestamp_ntz,
    translate,
    url_decode,
    url_encode,
    when,
)

from marketlens.functions.parsing import matches_fully, percent_decode
from marketlens.operators.auctions.feed import FEEDS, HTTP_OK, SECURITY_TYPES
from marketlens.operators.auctions.records import union_security_types
from marketlens.sources.file_tree import LISTING_SCHEMA, FileTree
from marketlens.sources.filesystem import Folder
from marketlens.sources.workspace import materialize

RUN_FOLDER_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"

_ENCODED_ISSUER_PREFIX = "issuer="


def read_response_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all saved responses."""
    tree = FileTree(spark, input_dir)
    files = materialize(_list_response_files(tree))
    return _load_responses(tree, lambda: files)


def stream_response_files(
    spark: SparkSession, input_dir: str, manifest_dir: str
) -> DataFrame:
    """Stream saved responses as they arrive, regardless of file age.

    The stream reads the files recorded in ``manifest_dir``. Existing files are recorded by this
    call; a running stream picks up new ones after each :func:`record_new_files`.
    """
    record_new_files(spark, input_dir, manifest_dir)
    reader = spark.readStream.schema(LISTING_SCHEMA).option("maxFileAge", "36500d")
    return _load_responses(
        FileTree(spark, input_dir), lambda: reader.parquet(str(manifest_dir))
    )


def record_new_files(spark: SparkSession, input_dir: str, manifest_dir: str) -> None:
    """Append unrecorded file names to the manifest. Retrying completes an interrupted call."""
    Folder(spark, manifest_dir).create()
    known_files = spark.read.schema(LISTING_SCHEMA).parquet(str(manifest_dir))
    # Force a sort-merge join: names compress so well that size on disk could trigger a broadcast.
    new_files = _list_response_files(FileTree(spark, input_dir)).join(
        known_files.hint("merge"), "name", "left_anti"
    )
    new_files.write.parquet(str(manifest_dir), "append")


def build_response_path() -> Column:
    """Build the relative file path for each row of the responses table."""
    run_dir = translate(col("fetched_at").cast("string"), " -:", "T")
    status = coalesce(col("status_code").cast("string"), lit("timeout"))
    request = concat_ws("_", "feed", "request_type")
    file_name = concat_ws(
        ".", request, when(status != str(HTTP_OK), status), lit("json")
    )
    return concat_ws(
        "/",
        concat(lit(_ENCODED_ISSUER_PREFIX), url_encode("issuer")),
        run_dir,
        file_name,
    )


def _list_response_files(tree: FileTree) -> DataFrame:
    return tree.files(recursive=True).filter(
        (col("size") > 0) & _is_response_file(*SECURITY_TYPES)
    )


def _is_response_file(*security_types: str) -> Column:
    pattern = rf"({'|'.join(FEEDS)})_({'|'.join(security_types)})\.(timeout\.|[-0-9].*\.)?json"
    return matches_fully(substring_index("name", "/", -1), pattern)


def _load_responses(tree: FileTree, get_listing: Callable[[], DataFrame]) -> DataFrame:
    segments = split(tree.file_path(), "/")
    issuer, run_dir, file_name = (
        percent_decode(element_at(segments, index)) for index in (-3, -2, -1)
    )
    decoded_issuer = url_decode(substr(issuer, lit(len(_ENCODED_ISSUER_PREFIX) + 1)))
    suffix = split(file_name, r"\.")[1]
    status = when(suffix == "json", HTTP_OK).otherwise(suffix.try_cast("int"))

    def load_security_type(security_type: str) -> DataFrame:
        files = tree.with_content(
            get_listing().filter(_is_response_file(security_type))
        )
        return files.select(
            when(issuer.startswith(_ENCODED_ISSUER_PREFIX), decoded_issuer)
            .otherwise(issuer)
            .alias("issuer"),
            to_timestamp_ntz(run_dir, lit(RUN_FOLDER_FORMAT)).alias("fetched_at"),
            substring_index(file_name, "_", 1).alias("feed"),
            lit(security_type).alias("request_type"),
            status.alias("status_code"),
            col("content").alias("body"),
        )

    return union_security_types(map(load_security_type, SECURITY_TYPES))
