"""Running aggregates over ordered groups of any size, such as lag, running maximum and cumulative count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.operators.keyed import union_by_name
from bidtrail.sources.scratch import materialize


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    greatest: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same ``keys``, excluding the current row.

    Rows are split into range partitions of roughly equal size, so a hot key is distributed across tasks. Each
    partition is scanned independently, starting from a carry-over row that aggregates the key's earlier partitions.

    Args:
        df: Input DataFrame. Its ``keys`` must not be null.
        keys: Grouping columns.
        order_by: Sort order within a group. Ties are ordered arbitrarily.
        greatest: New columns holding the maximum preceding value, or null if there is none. The maximum of a struct
            that starts with the ``order_by`` columns gives the previous row.
        sums: New columns holding the sum of preceding values, or 0 if there are none.
    """
    greatest, sums = greatest or {}, sums or {}
    agg_funcs = {**dict.fromkeys(greatest, F.max), **dict.fromkeys(sums, F.sum)}
    # Range boundaries are sampled, so materialize the partition IDs to give both consumers the same assignment.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges").withColumns(
        {**greatest, **sums}
    )

    preceding_frame = (Window.unboundedPreceding, -1)
    prior_ranges_window = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding_frame)
    )
    # Only keys that span a partition boundary need a carry-over row, so there is at most one per partition.
    carry_over_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .withColumns(
            {
                name: agg_func(name).over(prior_ranges_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .withColumn("_is_carried", F.count("*").over(prior_ranges_window) > 0)
        .filter("_is_carried")
    )
    prior_rows_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(F.desc("_is_carried"), *order_by)
        .rowsBetween(*preceding_frame)
    )
    return (
        union_by_name(partitioned_df, carry_over_df)
        .withColumns(
            {
                name: agg_func(name).over(prior_rows_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter("_is_carried IS NULL")
        .withColumns({name: F.zeroifnull(name) for name in sums})
        .drop("_range", "_is_carried")
    )
