"""Helpers for comparing Spark results with reference SQL results from DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-12
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual.schema] == [
        _normalize_type_name(field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=atol,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{name}: {len(differences)} values differ, such as {differences[:3]}"


def _normalize_type_name(data_type: pa.DataType) -> str:
    """Return the Arrow type name without memory layout or time zone details."""
    if pa.types.is_nested(data_type):
        return f"list<{_normalize_type_name(data_type.value_type)}>"
    return str(data_type).removeprefix("large_").removesuffix("_view").partition(",")[0]
