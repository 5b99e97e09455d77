"""Data-skipping filters that limit a scan to the history an incremental load can affect."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_BUCKETS, _MAX_RANGES = 4096, 48


def build_proximity_filter(column: str, values: DataFrame, reach: int = 0) -> Column:
    """Build a filter matching rows where ``column`` is within ``reach`` of any value in ``values``.

    ``values`` must have a single column. The filter may also match other rows.
    """
    return build_overlap_filter(
        column, column, values.select(values[0], values[0]), reach
    )


def build_overlap_filter(
    start_col: str, end_col: str, intervals: DataFrame, reach: int = 0
) -> Column:
    """Build a filter matching rows where ``[start_col, end_col]`` is within ``reach`` of any of ``intervals``.

    The filter may also match other rows. It consists of a few literal ranges, so a scan of sorted Parquet skips the
    files and pages between them. Ranges are split at the widest gaps, so one late-arriving row adds a small range
    instead of widening an existing one.

    ``intervals`` has two integer or timestamp columns. For timestamps, ``reach`` is in seconds. Null matches null.
    """
    is_timestamp = isinstance(intervals.schema[0].dataType, TimestampType)
    to_number = F.unix_micros if is_timestamp else F.col
    intervals = intervals.toDF("low", "high").select(
        *[to_number(name).alias(name) for name in ("low", "high")]
    )
    min_low, max_low = intervals.agg(F.min("low"), F.max("low")).first()
    bucket = F.expr(f"low DIV {((max_low or 0) - (min_low or 0)) // _BUCKETS + 1}")
    buckets = (
        intervals.groupBy(bucket)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .collect()
    )

    def to_literal(value: int) -> Column:
        clamped = F.lit(min(max(value, -(2**63)), 2**63 - 1))
        return F.timestamp_micros(clamped) if is_timestamp else clamped

    margin = reach * 1_000_000 if is_timestamp else reach
    ranges = _merge_nearby_ranges(
        sorted((row.low, row.high) for row in buckets if row.low is not None)
    )
    predicates = [
        (F.col(end_col) >= to_literal(low - margin))
        & (F.col(start_col) <= to_literal(high + margin))
        for low, high in ranges
    ]
    predicates += [F.col(start_col).isNull() for row in buckets if row.low is None]
    return reduce(or_, predicates, F.lit(False))


def _merge_nearby_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: _MAX_RANGES - 1]
    starts = [0, *sorted(split_indices)] if ranges else []
    groups = (ranges[start:stop] for start, stop in zip(starts, [*starts[1:], None]))
    return [(group[0][0], max(high for _, high in group)) for group in groups]
