"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "score",
    "fingerprint",
    "receiver",
    "count",
    "before",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "tur", "en", "ß", "é", "sha", "ion", "pel", "dra", "vu")


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan contains operators that run in Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InPandas", "InArrow"))
