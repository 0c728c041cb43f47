"""Helpers to compare Spark and DuckDB results, ignoring row order and floating-point noise."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from marketlens import schemas

TOLERANCE = {"rtol": 1e-9, "atol": 1e-9}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(str(path)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows."""
    dtypes = [
        list(zip(table.column_names, table.schema.types))
        for table in (actual, expected)
    ]
    assert dtypes[0] == dtypes[1], f"columns differ:\n{dtypes[0]}\n{dtypes[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), equal_nan=True, **TOLERANCE
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = (
                [] if left.equals(right) else list(map(pa.Scalar.equals, left, right))
            )
        mismatches = np.flatnonzero(np.logical_not(matches))
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, first\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
