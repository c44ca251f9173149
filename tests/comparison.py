"""Order-independent comparison of Spark results with independently computed rows."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.schemas import RAW_TABLES


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for name in RAW_TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted rows as plain tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        map(_normalize_value, _strip_timezone(column).to_pylist())
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_row_sort_key)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(_normalize_value, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} vs {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that `actual` has the columns and rows of `sql` run on the raw tables in `data_dir`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, to_sorted_rows(expected))


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    return tuple(map(_value_sort_key, row))


def _value_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, _row_sort_key(value))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_equal(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return one == other or (
            len(one) == len(other) and all(map(_values_equal, one, other))
        )
    if isinstance(one, float) and isinstance(other, int | float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
