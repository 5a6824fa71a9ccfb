"""Helpers for comparing query results against DuckDB SQL and expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-11, err_msg=name)
        elif not left.equals(right):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next((name, a, b) for a, b in pairs if a[name] != b[name])
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
