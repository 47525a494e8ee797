"""Order-insensitive comparison of results, with a tolerance for floating-point values."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fuelcast.sources.dataset import TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(table.path(data_dir))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
    return connection


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps normalised to naive UTC."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    values = [
        [_plain(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(zip(*values), key=_null_safe_sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    frame: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that a DataFrame matches the schema and rows of a DuckDB query."""
    expected = connection.sql(sql)
    types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert frame.dtypes == list(zip(expected.columns, types))
    assert_same_rows(rows_of(frame), expected.fetchall())


def _plain(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _null_safe_sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_null_safe_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value + 1e-10, 7))
    return (0,) if value is None else (1, value)


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot misalign rows."""
    return _null_safe_sort_key(
        [None if isinstance(value, float) else value for value in row]
    ), _null_safe_sort_key(row)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        matches = (_values_match(*pair, tolerance) for pair in zip(actual, expected))
        return len(actual) == len(expected) and all(matches)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
