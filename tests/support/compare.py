"""Helpers for comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def rows_of(table) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples.

    Non-float values are compared first to keep the order stable under floating-point error.
    """
    rows = [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        types = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
        expected = cursor.fetchall()
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in types
    ]
    assert_same_rows(actual, expected)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
