"""Compute exact integer percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.sources.scratch import materialize

# Each bucket spans 0.4 percent of its values' magnitude, and all 64-bit integers fit into about 22,400 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def summarise_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    additive_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with exact percentiles of ``column`` and optional counts and sums.

    The built-in exact percentile holds all of a group's distinct values in one task's memory. This function counts
    the values and ranks them within narrow logarithmic buckets, so only a group's bucket totals go to a single task.

    Args:
        df: Input DataFrame, which is read once.
        keys: Grouping columns. Null is treated as a regular key value.
        column: An integer column. Nulls are ignored, and an all-null group has null percentiles.
        percentiles: Maps each output column name to a percentage P. The result is the smallest value with at least
            P percent of the group's values at or below it. 0 is the minimum and 100 the maximum.
        additive_aggs: Maps each output column name to an aggregate whose partial results can be summed.
    """
    additive_aggs = additive_aggs or {}
    value = F.col("_value")
    value_counts = df.groupBy(*keys, F.col(column).alias("_value")).agg(
        F.count(column).alias("_count"),
        *[agg_expr.alias(name) for name, agg_expr in additive_aggs.items()],
    )
    bucket = F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    if additive_aggs:
        # Materialize because the two consumers of the counts need different columns and cannot reuse one shuffle.
        value_counts = materialize(value_counts, "value-counts")
    # Wrap the keys in a struct to make the join null-safe.
    value_counts = value_counts.withColumns(
        {"_group": F.struct(*keys), "_band": F.zeroifnull(bucket)}
    )

    group_window = Window.partitionBy("_group")
    bucket_counts = value_counts.groupBy("_group", "_band").agg(
        F.sum("_count").alias("_size")
    )
    bucket_counts = bucket_counts.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy("_band"))
            - F.col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )
    rank_in_bucket = F.sum("_count").over(
        Window.partitionBy("_group", "_band").orderBy(value)
    )
    ranked_values = value_counts.join(bucket_counts, ["_group", "_band"]).withColumn(
        "_rank", F.col("_below") + rank_in_bucket
    )
    return ranked_values.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in additive_aggs],
        *[
            F.min(F.when(F.expr(f"_rank * 100 >= _total * {percent}"), value)).alias(
                name
            )
            for name, percent in percentiles.items()
        ],
    )
