"""Data quality checks for the tracker's event log and for lot id extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import (
    has_text,
    parse_integer,
    url_lot_id,
    to_url_template,
)
from bidtrail.functions.terms import BID_KEY, is_bid_event
from bidtrail.operators.keyed import lookup_join
from bidtrail.settings import Settings

ACCEPTED = "ok"


def flag_known_programs(events: DataFrame, houses: DataFrame) -> DataFrame:
    """Add ``is_known``: true if the row's program exists in ``houses``, otherwise null."""
    return lookup_join(
        events, houses.selectExpr("program_id", "true AS is_known"), ["program_id"]
    )


def validate_events(event_log: DataFrame, houses: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each event: its first validation failure, or ``ok``."""
    has_value = F.coalesce(has_text("value"), F.lit(False))
    verdict = (
        F.when(F.expr("is_known IS NULL"), "unknown_program")
        .when(F.expr("ts IS NULL"), "no_time")
        .when(F.expr("ts > loaded_at"), "future_time")
        .when(F.expr("category IS NULL OR action IS NULL"), "no_kind")
        .when(is_bid_event() & ~has_value, "blank_value")
        .when(
            is_bid_event() & (F.zeroifnull(parse_integer(F.col("value"))) <= 0),
            "bad_amount",
        )
        .otherwise(ACCEPTED)
    )
    return (
        flag_known_programs(event_log, houses)
        .withColumn("verdict", verdict)
        .drop("is_known")
    )


def count_verdicts(validated_events: DataFrame) -> DataFrame:
    """Count total rows and duplicate event deliveries per program and verdict."""
    events = validated_events.groupBy(validated_events.drop("loaded_at").columns).agg(
        F.count("*").alias("deliveries")
    )
    return events.groupBy("program_id", "verdict").agg(
        F.expr("sum(deliveries) AS row_count"),
        F.expr("sum(deliveries - 1) AS repeated_rows"),
    )


def url_shape_coverage(placed_bids: DataFrame) -> DataFrame:
    """Return each program's URL formats with their share of its bids and their lot id parsing coverage."""
    format_counts = placed_bids.groupBy(
        "program_id", to_url_template("url").alias("url_shape")
    ).agg(
        F.expr("count(*) AS bids"),
        F.expr("count(lot_id) AS bids_with_id"),
        F.expr("count(DISTINCT lot_id) AS distinct_ids"),
    )
    # URLs that contain a title produce one format per lot, so format cardinality per program can be high.
    program_totals = placed_bids.groupBy("program_id").agg(
        F.count("*").alias("program_bids")
    )
    return (
        lookup_join(
            format_counts, program_totals, ["program_id"], "inner", nulls_match=True
        )
        .withColumn("program_share", F.expr("bids / program_bids"))
        .drop("program_bids")
    )


def conflicting_labels(placed_bids: DataFrame) -> DataFrame:
    """Find labels that map to multiple lot ids. The backfill always uses the lowest id, which may be wrong."""
    pair_counts = (
        placed_bids.filter("label IS NOT NULL")
        .groupBy("label", "lot_id")
        .agg(F.count("*").alias("uses"))
    )
    return (
        pair_counts.groupBy("label")
        .agg(
            F.expr("count(lot_id) AS id_count"),
            F.expr("min(lot_id) AS chosen_id"),
            F.expr("max(lot_id) AS highest_id"),
            F.expr(
                "min_by(lot_id, struct(-uses, lot_id)) FILTER (WHERE lot_id IS NOT NULL) AS commonest_id"
            ),
            F.expr("sum(uses) AS bids"),
            F.expr("sum(IF(lot_id IS NULL, uses, 0)) AS filled_bids"),
        )
        .filter("id_count > 1")
    )


def backfilled_bids(
    tracked_bids: DataFrame, ledger_bids: DataFrame, settings: Settings
) -> DataFrame:
    """Return bids whose URL has no lot id, and whether the ledger confirms the id backfilled from their label."""
    ledger_keys = (
        ledger_bids.select(*BID_KEY).distinct().withColumn("is_entered", F.lit(True))
    )
    verdict = (
        F.when(F.expr("lot_id IS NULL"), "unfilled")
        .when(F.col("is_entered"), "confirmed")
        .otherwise("unconfirmed")
    )
    bids_without_url_id = tracked_bids.filter(
        url_lot_id("url", settings.lot_id_pattern).isNull()
    )
    return lookup_join(bids_without_url_id, ledger_keys, BID_KEY).select(
        "label", "url", *BID_KEY, "source", "session_id", "ts", verdict.alias("verdict")
    )
