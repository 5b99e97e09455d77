"""Tracker-only reports for all auction houses, including those whose ledger is not available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import parse_generic_lot_id
from bidtrail.functions.terms import BID_KEY, is_partner, is_registration
from bidtrail.functions.times import month_of, in_time_range
from bidtrail.operators.extract import backfill_lot_ids, parse_placed_bids
from bidtrail.operators.keyed import lookup_join
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize


def deduplicate_all_houses_bids(
    event_log: DataFrame, houses: DataFrame, settings: Settings
) -> DataFrame:
    """Keep the earliest bid per program, lot and amount, with the row count before deduplication as ``copies``."""
    events = event_log.filter(
        in_time_range("ts", settings.lookback_start, settings.period_end)
    )
    bids = parse_placed_bids(
        events.filter("program_id IS NOT NULL"), settings
    ).withColumn("lot_id", parse_generic_lot_id("url"))
    # The backfill reads its input three times, and reparsing these URLs costs more than materializing the ids.
    bids = materialize(
        bids.select(
            "program_id", *BID_KEY, "label", "ts", "session_id", "source", "currency"
        ),
        "bids",
    )
    earliest_bids = (
        backfill_lot_ids(bids)
        .dropna(subset=BID_KEY)
        .groupBy("program_id", *BID_KEY)
        .agg(
            F.expr("min(struct(ts, session_id, source, currency)) AS first"),
            F.expr("count(*) AS copies"),
        )
    )
    return lookup_join(earliest_bids, houses, ["program_id"]).select(
        "program_id",
        *BID_KEY,
        "house_name",
        "is_client",
        "first.currency",
        "first.source",
        "first.session_id",
        "first.ts",
        "copies",
    )


def all_houses_funnel(
    click_log: DataFrame,
    event_log: DataFrame,
    bids: DataFrame,
    houses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count clicks, registrations and deduplicated bids per program in the report months, with the partner's share."""

    def aggregate_by_program(df: DataFrame, **aggregates: Column) -> DataFrame:
        return (
            df.filter(in_time_range("ts", settings.period_start, settings.period_end))
            .filter(
                month_of("ts").isin(settings.report_months)
                & F.col("program_id").isNotNull()
            )
            .groupBy("program_id")
            .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        )

    total_count = F.count("*")
    partner_count = F.count_if(is_partner("source", settings))
    registrations = event_log.filter(is_registration()).filter("session_id IS NOT NULL")
    registration_stats = aggregate_by_program(
        registrations, registered=total_count, partner_registered=partner_count
    )
    bid_stats = aggregate_by_program(
        bids,
        bids=total_count,
        partner_bids=partner_count,
        lots=F.count_distinct("lot_id"),
        bidding_sessions=F.count_distinct("session_id"),
    )
    return (
        houses.select("program_id", "house_name", "is_client")
        .join(aggregate_by_program(click_log, clicks=total_count), "program_id", "full")
        .join(registration_stats, "program_id", "full")
        .join(bid_stats, "program_id", "full")
        .fillna(0)
        .withColumn("partner_bid_share", F.try_divide("partner_bids", "bids"))
        .withColumn(
            "registrations_per_click", F.try_divide("partner_registered", "clicks")
        )
    )
