"""Joins whose output is range-partitioned by the join key, like a clustered table.

A hash join distributes rows by hash, so clustering its output by lot requires a second shuffle. These joins use one
shuffle for both. They also co-locate each lot's rows, so the many columns with repeated values compress very well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.operators.keyed import lookup_join, union_by_name
from bidtrail.sources.scratch import materialize

MATCHES = "_matches"

_PARTS_PER_RANGE = 4


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that would fill over a quarter of a range partition, with their salt bucket count in ``_parts``.

    There are at most four per shuffle partition. The result is materialized so Spark has accurate size statistics.
    """
    return find_hot_keys_from_counts(df.groupBy(*keys).count(), keys)


def find_hot_keys_from_counts(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find hot keys as in ``find_hot_keys``, given one row per key with a precomputed ``count``."""
    total_buckets = _PARTS_PER_RANGE * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    return materialize(
        key_counts.select(
            *keys, F.ceil(row_fraction * total_buckets).alias("_parts")
        ).filter("_parts > 1"),
        "hot-keys",
    )


def collect_matches_by_range(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``MATCHES`` array to ``df`` with the rows of ``table`` that share its join key. Null keys never match.

    Neither side may contain hot keys.
    """
    return (
        _attach_matches(df, _pack_lookup_values(table, keys), keys)
        .filter("_match IS NULL")
        .select(*df.columns, MATCHES)
    )


def left_join_by_range(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    *,
    keep_unused: bool = False,
) -> DataFrame:
    """Left-join ``df`` to a lookup ``table`` with one row per key. Null keys never match.

    Rows for ``hot_keys`` (see ``find_hot_keys``) are salted across range partitions, and the lookup row is replicated
    for each salt value. With ``keep_unused``, unmatched lookup rows with non-null keys are also returned.
    """
    salt = F.when(
        F.col("_parts").isNotNull(), F.pmod(F.xxhash64(*df.columns), F.col("_parts"))
    )
    salted_df = lookup_join(df, hot_keys, keys, nulls_match=True).withColumn(
        "_part", salt
    )
    all_salts = F.expr("explode_outer(sequence(0, _parts - 1))")
    replicated_lookup = lookup_join(
        _pack_lookup_values(table, keys), hot_keys, keys
    ).withColumn("_part", all_salts)
    joined_df = _attach_matches(
        salted_df.drop("_parts"), replicated_lookup.drop("_parts"), [*keys, "_part"]
    )
    filter_condition = (
        "_match IS NULL OR _is_unused AND _part IS NULL"
        if keep_unused
        else "_match IS NULL"
    )
    return joined_df.filter(filter_condition).select(
        *df.columns, F.inline_outer(MATCHES)
    )


def _pack_lookup_values(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_struct = F.struct(*[name for name in table.columns if name not in keys])
    return table.dropna(subset=list(keys)).select(*keys, value_struct.alias("_match"))


def _attach_matches(
    df: DataFrame, packed_lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    agg_exprs = {
        MATCHES: F.collect_list("_match"),
        "_is_unused": F.every(F.col("_match").isNotNull()),
    }
    combined_df = union_by_name(df, packed_lookup).repartitionByRange(*keys)
    return combined_df.withColumns(
        {name: agg_expr.over(key_window) for name, agg_expr in agg_exprs.items()}
    )
