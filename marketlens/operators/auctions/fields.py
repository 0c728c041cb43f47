"""Optional field extraction and schema drift detection for the auction feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    from_json,
    get_json_object,
    json_object_keys,
    left,
    lit,
    size,
    to_json,
    try_element_at,
)

from marketlens.functions.parsing import parse_decimal

# Infer a JSON value's type from its first character; any unlisted character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_extra_fields(records: DataFrame) -> DataFrame:
    """Add the field count and optional fields parsed from the record-level ``blob``."""
    extras = from_json("blob", "bidToCoverRatio STRING, notice STRING")
    return (
        records.withColumn("extras", extras)
        .withColumns(
            {
                "n_fields": size(array_distinct(json_object_keys("blob"))),
                "bid_to_cover": parse_decimal("extras.bidToCoverRatio"),
                "dealer_percent": parse_decimal(
                    get_json_object("blob", "$.allotment.dealers")
                ),
                "notice": col("extras.notice"),
            }
        )
        .drop("extras")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Profile each feed's top-level fields by JSON type, with counts and first and last version."""
    records = from_json("body", "ARRAY<MAP<STRING, VARIANT>>")
    type_lookup = create_map(
        *(lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    json_type = coalesce(
        try_element_at(type_lookup, left("text", lit(1))), lit("number")
    )
    return (
        responses.select("issuer", "feed", "version", explode(records).alias("record"))
        .select("issuer", "feed", "version", explode("record").alias("field", "value"))
        .withColumn("text", coalesce(to_json("value"), lit("null")))
        .groupBy("issuer", "feed", "field", json_type.alias("json_kind"))
        .agg(
            count("*").alias("n_records"),
            count_if(col("text") == '""').alias("n_blank"),
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
        )
    )
