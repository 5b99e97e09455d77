"""Per-key operations that preserve parallelism under data skew.

A window partitioned by lot or user would sort the hottest key in a single task. The jobs therefore aggregate to
one row per key, using partial aggregation before the shuffle, and join the result back with ``lookup_join``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null is treated as a regular key value.

    Spark plans this as a group limit on both sides of the shuffle, so each task emits one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup ``table`` with one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That is not the
    case when ``table`` was just aggregated by the same keys, or when the next step relies on the join's
    partitioning. A null-safe comparison is hashed differently from the plain join keys, so it always gets its
    own shuffles, allowing hot keys in ``df`` (including null) to be split. Small tables are still broadcast
    when they are below Spark's broadcast threshold.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
