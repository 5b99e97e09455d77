"""Compare Spark results with DuckDB results or hand-written rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bidtrail.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to naive UTC."""
    return _sort_rows(tuple(map(_to_naive_utc, row)) for row in df.collect())


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.columns}\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the result of a DuckDB query over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [str(dtype).lower() for dtype in expected.types]
        assert actual.dtypes == [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert_same_rows(actual, expected.fetchall())


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if v is None else (1, round(v, 5) if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(rows, key=sort_key)
