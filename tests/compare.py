"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lookthrough.sources.register import TABLES, table_path


def to_rows(result: DataFrame | pa.Table | Mapping | Iterable) -> list[tuple]:
    """Convert a result to tuples, flattening mappings to key then value. Timestamps are in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    if isinstance(result, Mapping):
        return [_as_tuple(key) + _as_tuple(value) for key, value in result.items()]
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(to_rows(rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), (actual_row, expected_row)
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:5],
        expected[len(actual) :][:5],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL on the register tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _as_tuple(value) -> tuple:
    return value if isinstance(value, tuple) else (value,)


def _order(row: tuple) -> tuple:
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        math.inf if value != value else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return a == b
