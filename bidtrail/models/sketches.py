"""Approximate distinct counts, quantiles and heavy hitters using Spark's fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import strip_query_string
from bidtrail.functions.terms import is_partner, format_source
from bidtrail.functions.times import month_of
from bidtrail.operators.keyed import union_by_name
from bidtrail.operators.tiers import SKETCH_ACCURACY
from bidtrail.settings import Settings

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_VISITOR_PRECISION = 14
_BID_PERCENTILES = (25, 50, 80, 99)
# The count error is under 0.03% of the rows, so a 0.15% threshold keeps every value with a share of at least
# 0.2% and none below 0.1%. At most 1,000 values can pass the threshold.
_TRACKED_VALUES = 10_000
_HEAVY_SHARE = 0.0015
_MOST_HEAVY_VALUES = 1_000
_MERGE_GROUPS = 256


def build_visitor_sketches(event_log: DataFrame, settings: Settings) -> DataFrame:
    """Count events and build HLL sketches of all sessions and of partner sessions, per program and month."""
    partner_session = F.when(is_partner("source", settings), F.col("session_id"))
    return (
        event_log.filter(
            "program_id IS NOT NULL AND ts IS NOT NULL AND session_id IS NOT NULL"
        )
        .groupBy("program_id", month_of("ts").alias("month"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("session_id", _VISITOR_PRECISION).alias("sessions"),
            F.hll_sketch_agg(partner_session, _VISITOR_PRECISION).alias(
                "partner_sessions"
            ),
        )
    )


def estimate_visitor_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions over a cube of program and month. Rolled-up keys are null in the total rows."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("sessions", "partner_sessions")
    ]
    return sketches.cube("program_id", "month").agg(
        F.sum("event_count").alias("event_count"), *estimates
    )


def estimate_bid_quantiles(attributed_bids: DataFrame, settings: Settings) -> DataFrame:
    """Compute the count, range and approximate percentiles of bid amounts per category and source."""
    estimates = F.percentile_approx(
        "amount", [percentile / 100 for percentile in _BID_PERCENTILES], SKETCH_ACCURACY
    )
    return (
        attributed_bids.filter("amount IS NOT NULL")
        .groupBy(
            "category_name", format_source("user_source", settings).alias("user_source")
        )
        .agg(
            F.count("*").alias("bids"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(_BID_PERCENTILES)
            ],
        )
    )


def find_heavy_hitters(event_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """Find the labels, URLs and IP addresses with a disproportionate share of their log. Only sketches are shuffled."""
    clicks = click_log.select(
        strip_query_string("url").alias("click_url"),
        F.col("client_ip").alias("click_ip"),
    )
    field_values = union_by_name(
        event_log.selectExpr("'event_label' AS field", "label AS item"),
        clicks.unpivot([], clicks.columns, "field", "item"),
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})")
    # Merge in two stages so that no single task receives a sketch from every file of a very large log.
    return (
        field_values.filter("item IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {_TRACKED_VALUES}) AS sketch"),
            F.expr("count(*) AS rows"),
        )
        .groupBy("field")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("field_rows"))
        .selectExpr(
            "field",
            f"inline(approx_top_k_estimate(sketch, {_MOST_HEAVY_VALUES}))",
            "field_rows",
        )
        .withColumnRenamed("count", "estimated_rows")
        .filter(F.col("estimated_rows") >= _HEAVY_SHARE * F.col("field_rows"))
    )
