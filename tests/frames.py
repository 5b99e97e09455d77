"""Helpers for building test rows and DataFrames."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bidtrail.sources.schemas import SCHEMAS

BASE_TIME = datetime(2025, 3, 10, 12)


def time_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` offset by ``seconds``, as a naive UTC timestamp."""
    return BASE_TIME + timedelta(seconds=seconds)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from the rows, interpreting naive timestamps as UTC."""
    utc_rows = [
        tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return spark.createDataFrame(spark.sparkContext.parallelize(utc_rows, 2), schema)


def make_source_row(table: str, **values: Any) -> tuple:
    """Build a source table row, setting unspecified columns to null."""
    column_names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    assert values.keys() <= set(column_names)
    return tuple(values.get(name) for name in column_names)


def make_bid_event(
    lot: int | None, amount: object, seconds: float = 0, **overrides: Any
) -> tuple:
    """Build an event log row for a bid, by default in the pilot program and loaded a minute after it was placed."""
    ts = overrides.pop("ts", time_at(seconds))
    defaults = {
        "program_id": "7001",
        "url": (
            f"https://house.example/lot/{lot}" if lot else "https://house.example/mine"
        ),
        "category": "bid",
        "action": "placed",
        "value": None if amount is None else str(amount),
        "currency": "SEK",
        "session_id": 1,
        "ts": ts,
        "loaded_at": (ts or BASE_TIME) + timedelta(minutes=1),
    }
    return make_source_row("event_log", **{**defaults, **overrides})
