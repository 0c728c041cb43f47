"""Test data builders. All symbols, contracts, issuers and CUSIPs are synthetic."""

import json
import random
import uuid
from collections.abc import Iterable
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens import schemas
from marketlens.operators.auctions.feed import FEEDS, SECURITY_TYPES

NAN = float("nan")
SESSION_DATE = date(2024, 3, 8)


def make_timestamp(time_str: str, day: date = SESSION_DATE) -> datetime:
    return datetime.combine(day, time.fromisoformat(time_str))


def arrow(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), schema)


def save(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write an input table to ``data_dir`` as Parquet."""
    pq.write_table(
        arrow(schemas.TABLE_SCHEMAS[table_name], rows),
        data_dir / f"{table_name}.parquet",
    )


def write_landing_file(base_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file to the landing directory ``<base_dir>/<table_name>``."""
    (base_dir / table_name).mkdir(exist_ok=True)
    temp_file = base_dir / f"{uuid.uuid4()}.parquet"
    pq.write_table(arrow(schemas.TABLE_SCHEMAS[table_name], rows), temp_file)
    temp_file.rename(base_dir / table_name / temp_file.name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with doubles rounded to nine decimal places."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in sorted_table.to_pylist()
    ]


def record(**changes: object) -> dict:
    """Build an auction feed record, overriding the defaults with ``changes``."""
    return {
        "type": "Note",
        "term": "2-Year",
        "reopening": "No",
        "cusip": "TEST00AA1",
        "announcementDate": "2023-10-19T00:00:00",
        "auctionDate": "2023-10-24T00:00:00",
        "issueDate": "2023-10-31T00:00:00",
        "offeringAmount": "51000000000",
        "highYield": "5.05",
        "highDiscountMargin": "",
        "interestRate": "5.0",
        "highPrice": "99.9",
    } | changes


def make_large_auction_records(n_records: int, seed: int = 0) -> list[dict]:
    """Build auction records with distinct CUSIPs, each with a random 40 KB notice."""
    rng = random.Random(seed)
    notices = (rng.randbytes(20_000).hex() for _ in range(n_records))
    return [
        record(cusip=f"TEST{n:05}", notice=notice) for n, notice in enumerate(notices)
    ]


def make_fetch_time(day: int) -> datetime:
    return datetime(2023, 11, day, 6, 0, 0, 123456)


def make_run_responses(
    day: int,
    auctioned: list | str | None = (),
    upcoming: list | str | None = (),
    status: int | None = 200,
    issuer: str = "OFFICE",
) -> list[tuple]:
    """Build a run's ten responses. Only ``Note`` responses use the given payloads and status."""
    responses = []
    for feed, payload in zip(FEEDS, (auctioned, upcoming)):
        body = json.dumps(payload) if isinstance(payload, list | tuple) else payload
        for security_type in SECURITY_TYPES:
            status_and_body = (status, body) if security_type == "Note" else (200, "[]")
            response_id = 100 * day + len(responses)
            responses.append(
                (
                    response_id,
                    issuer,
                    make_fetch_time(day),
                    feed,
                    security_type,
                    *status_and_body,
                )
            )
    return responses
