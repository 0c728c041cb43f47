"""Parse and validate saved responses into audited runs and typed records.

Response bodies are parsed once, map-side, and only for the requested fields. A single shuffle then
groups responses by run. Partial aggregation deduplicates them before the shuffle, so each run has
at most ten responses.
"""

import operator
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    datediff,
    exists,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    zip_with,
)

from marketlens.functions.temporal import timestamp_ntz_literal
from marketlens.operators.auctions.feed import (
    FEEDS,
    FIELDS,
    HTTP_OK,
    VALIDATION_PATTERNS,
    RESPONSE_KEY,
    RESPONSES_PER_RUN,
    RESULT_LOOKBACK_DAYS,
    RUN_KEY,
    SECURITY_TYPES,
    TABLE_COLUMNS,
    is_invalid,
)
from marketlens.operators.frames import union_all

BLOB_MODES = ("response", "record")
COUNT_COLUMNS = ("n_bad_status", "n_bad_body", "n_records", "n_bad_term", "n_bad_cusip")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_responses(responses: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Parse each response into ``records`` and add record and validation error counts.

    ``records`` is null unless the status is 200 and the body is a JSON array of objects. It
    contains the term, the CUSIP and the source fields for ``columns``, all as strings.
    """
    field_names = dict.fromkeys(
        FIELDS[column][0] for column in (*VALIDATION_PATTERNS, *columns)
    )
    record_ddl = ", ".join(f"{name}: STRING" for name in field_names)
    schema = f"ARRAY<ARRAY<STRUCT<{record_ddl}>>>"
    is_ok = col("status_code").eqNullSafe(HTTP_OK)
    # Spark's JSON parser accepts a single object as an array and ignores trailing text. To reject
    # both, wrap the body in an array and require exactly one element before a random sentinel.
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), "body", lit(f',[{{"term":"{sentinel}"}}]]'))

    parsed = col("parsed")
    records = col("records")
    has_sentinel = (array_size(parsed) == 2) & (
        get(get(parsed, 1), 0)["term"] == sentinel
    )
    is_array_of_objects = has_sentinel & ~exists(get(parsed, 0), isnull)

    def size_or_zero(items: Column) -> Column:
        return coalesce(array_size(items), lit(0))

    def count_invalid(field: str) -> Column:
        return size_or_zero(
            F.filter(records, lambda item: is_invalid(field, item[field]))
        )

    return (
        responses.withColumn(
            "parsed", from_json(when(is_ok, wrapped), schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("records", when(is_array_of_objects, get(parsed, 0)))
        .withColumns(
            {
                "n_bad_status": (~is_ok).cast("int"),
                "n_bad_body": (is_ok & records.isNull()).cast("int"),
                "n_records": size_or_zero(records),
                **{
                    f"n_bad_{field}": count_invalid(field)
                    for field in VALIDATION_PATTERNS
                },
            }
        )
        .drop("parsed")
    )


def audit_runs(
    validated_responses: DataFrame,
    carry: Sequence[str] = (),
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Return one row per run with total counts, an ``accepted`` flag and any rejection ``reason``.

    A run is accepted only if all ten responses are present and valid. They are collected in
    ``responses``, with the ``carry`` columns populated only for responses from ``feeds``.
    """
    passthrough_columns = (
        when(col("feed").isin(*feeds), col(name)).alias(name) for name in carry
    )
    response = struct("feed", "request_type", *COUNT_COLUMNS, *passthrough_columns)
    zero = lit(0).cast("bigint")
    totals = {
        name: aggregate(col("responses")[name], zero, operator.add)
        for name in COUNT_COLUMNS
    }
    failure_conditions = {"incomplete": col("n_responses") != RESPONSES_PER_RUN} | {
        name.removeprefix("n_"): col(name) > 0
        for name in COUNT_COLUMNS
        if name != "n_records"
    }
    reason = concat_ws(
        ", ", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return (
        validated_responses.groupBy(*RUN_KEY)
        .agg(collect_set(response).alias("responses"))
        .withColumns({"n_responses": size("responses").cast("bigint"), **totals})
        .withColumn("accepted", ~reduce(operator.or_, failure_conditions.values()))
        .withColumn("reason", when(~col("accepted"), reason))
    )


def get_accepted_responses(runs: DataFrame) -> DataFrame:
    """Return the deduplicated responses of accepted runs, with their ``version``."""
    return with_version(runs.filter("accepted").select(*RUN_KEY, inline("responses")))


def with_version(df: DataFrame, version: datetime | None = None) -> DataFrame:
    """Replace ``fetched_at`` with a UTC ``version``, which defaults to the run's start time."""
    timestamp = col("fetched_at") if version is None else timestamp_ntz_literal(version)
    return df.withColumn("version", timestamp).drop("fetched_at")


def attach_blob(responses: DataFrame, blob: str = "response") -> DataFrame:
    """Attach JSON text as ``blob``: either the full response body or the individual record."""
    if blob not in BLOB_MODES:
        raise ValueError(f"blob must be one of {BLOB_MODES}, got {blob!r}")
    if blob == "response":
        return responses.withColumnRenamed("body", "blob")
    raw_records = from_json("body", "ARRAY<STRING>")
    records_with_blob = zip_with(
        "records", raw_records, lambda record, text: record.withField("blob", text)
    )
    return responses.withColumn("records", records_with_blob).drop("body")


def explode_records(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode responses into one row per record, with typed columns and a 1-based ``position``.

    With ``keep_empty``, a response without records produces one row with nulls in these columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    available_fields = responses.schema["records"].dataType.elementType.names
    record = col("record")
    typed_columns = [
        parse(record[field]).alias(column)
        for column, (field, parse) in FIELDS.items()
        if field in available_fields
    ]
    if "blob" in available_fields:
        typed_columns.append(record["blob"].alias("blob"))
    passthrough_columns = [name for name in responses.columns if name != "records"]
    return responses.select(
        *passthrough_columns, explode("records").alias("index", "record")
    ).select(*passthrough_columns, (col("index") + 1).alias("position"), *typed_columns)


def parse_auction_json(
    responses: DataFrame, columns: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Parse each distinct well-formed response into typed records, even if its run was rejected."""
    runs = audit_runs(validate_responses(responses, columns), carry=["records"])
    records = explode_records(runs.select(*RUN_KEY, inline("responses")))
    return records.select(*RESPONSE_KEY, "position", *columns)


def get_accepted_records(
    responses: DataFrame,
    columns: Sequence[str] = tuple(FIELDS),
    feeds: Sequence[str] = FEEDS,
    blob: str | None = None,
) -> DataFrame:
    """Return typed records for ``feeds`` from accepted runs. Acceptance depends on both feeds."""
    carry = ["records", "body"] if blob else ["records"]
    accepted = get_accepted_responses(
        audit_runs(validate_responses(responses, columns), carry, feeds)
    )
    if blob:
        accepted = attach_blob(accepted, blob)
        columns = [*columns, "blob"]
    return explode_records(accepted).select(
        "issuer", "version", "feed", "request_type", "position", *columns
    )


def project_auction_columns(records: DataFrame, feed: str) -> DataFrame:
    """Filter records to one feed and project them to its snapshot table schema."""
    return records.filter(col("feed") == feed).select(
        "issuer", "version", "request_type", "position", *TABLE_COLUMNS[feed], "blob"
    )


def union_security_types(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches saved for each security type, keeping duplicates."""
    return union_all(batches)


def filter_auction_scope(
    records: DataFrame,
    as_of: datetime | None = None,
    security_types: Sequence[str] = SECURITY_TYPES,
    days: int = RESULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Filter by security type, and limit results to those auctioned in the ``days`` up to ``as_of``.

    ``as_of`` defaults to each record's version. Adds the auction's age as ``age_days``.
    """
    reference_time = col("version") if as_of is None else timestamp_ntz_literal(as_of)
    age = datediff(reference_time.cast("date"), col("auction_date").cast("date"))
    is_recent = (col("feed") == "upcoming") | col("age_days").between(0, days)
    return records.withColumn("age_days", age).filter(
        col("type").isin(*security_types) & is_recent
    )
