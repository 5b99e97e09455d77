"""Coverage and match quality checks for the record linkage between tracked bids and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.terms import BID_KEY
from bidtrail.functions.times import day_of
from bidtrail.operators.keyed import lookup_join, union_by_name
from bidtrail.operators.percentiles import summarise_with_percentiles
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize


def ambiguous_matches(candidates: DataFrame, settings: Settings) -> DataFrame:
    """Return all strict matches for tracked bids that have more than one, flagging the chosen match."""
    matches = materialize(
        candidates.filter(F.col("gap_seconds") <= settings.match_tolerance_seconds),
        "candidates",
    )
    ambiguous_bids = (
        matches.groupBy(*BID_KEY)
        .agg(
            F.expr("count(*) AS rivals"),
            F.expr("count(DISTINCT user_id) AS rival_users"),
            F.expr("min(string(ledger_bid_id)) AS chosen_id"),
        )
        .filter("rivals > 1")
    )
    return lookup_join(matches, ambiguous_bids, BID_KEY, "inner").selectExpr(
        "ledger_bid_id",
        *BID_KEY,
        "source",
        "user_id",
        "gap_seconds",
        "string(ledger_bid_id) = chosen_id AS chosen",
        "rival_users",
    )


def find_untracked_ledger_bids(
    ledger_bids: DataFrame, matched_bids: DataFrame, lots: DataFrame
) -> DataFrame:
    """Return the ledger bids not matched to any tracked bid, with the reason and whether they won their lot."""
    chosen_matches = matched_bids.selectExpr(*BID_KEY, "ledger_bid_id AS chosen_id")
    tracked_lots = (
        matched_bids.select("lot_id").distinct().withColumn("is_tracked", F.lit(True))
    )
    lot_lookup = lots.select("lot_id", "winning_bid_id").join(
        tracked_lots, "lot_id", "left"
    )
    unmatched_bids = lookup_join(ledger_bids, chosen_matches, BID_KEY).filter(
        "chosen_id IS DISTINCT FROM ledger_bid_id"
    )
    reason = (
        F.when(F.expr("chosen_id IS NOT NULL"), "rival_chosen")
        .when(F.col("is_tracked"), "amount_untracked")
        .otherwise("lot_untracked")
    )
    return lookup_join(unmatched_bids, lot_lookup, ["lot_id"]).select(
        "ledger_bid_id",
        "lot_id",
        "user_id",
        "amount",
        "bid_time",
        "bid_type",
        reason.alias("reason"),
        F.expr("ledger_bid_id <=> winning_bid_id AS is_winning_bid"),
    )


def reconcile_tracker_ledger(
    clean_bids: DataFrame, ledger_bids: DataFrame, lots: DataFrame
) -> DataFrame:
    """Reconcile tracked bids, ledger bids and the recorded sale for each lot present in any of the three."""
    combined_records = union_by_name(
        clean_bids.selectExpr(*BID_KEY, "true AS in_tracker"),
        ledger_bids.selectExpr(*BID_KEY, "true AS in_ledger"),
        lots.select("lot_id", "hammer_price").filter("hammer_price IS NOT NULL"),
    )
    status = (
        F.when(F.expr("tracked_bids > 0 AND ledger_bids > 0"), "both")
        .when(F.expr("tracked_bids > 0"), "tracker_only")
        .when(F.expr("ledger_bids > 0"), "ledger_only")
        .otherwise("sale_only")
    )
    return (
        combined_records.filter("lot_id IS NOT NULL")
        .groupBy(*BID_KEY)
        .agg(
            F.expr("count(in_tracker) AS tracked"),
            F.expr("count(in_ledger) AS entered"),
            F.expr("max(hammer_price) AS hammer_price"),
        )
        .groupBy("lot_id")
        .agg(
            F.expr("sum(tracked) AS tracked_bids"),
            F.expr("sum(entered) AS ledger_bids"),
            F.expr("max(amount) FILTER (WHERE tracked > 0) AS tracked_top"),
            F.expr("max(amount) FILTER (WHERE entered > 0) AS ledger_top"),
            F.expr(
                "count(amount) FILTER (WHERE tracked > 0 AND entered > 0) AS shared_amounts"
            ),
            F.expr("max(hammer_price) AS hammer_price"),
        )
        .withColumn("status", status)
    )


def match_quality_by_month(matched_bids: DataFrame) -> DataFrame:
    """Count bids per month and match type, with percentiles of the tracker-to-ledger timestamp gap."""
    percentiles = {"median_gap": 50, "p95_gap": 95, "max_gap": 100}
    counts = {
        "bids": F.count("*"),
        "bids_without_source": F.count_if(F.isnull("source")),
    }
    summary = summarise_with_percentiles(
        matched_bids, ["month", "match_type"], "gap_seconds", percentiles, counts
    )
    month_share = F.col("bids") / F.sum("bids").over(Window.partitionBy("month"))
    return summary.select(
        "month", "match_type", *counts, month_share.alias("month_share"), *percentiles
    )


def compute_daily_coverage(
    ledger_bids: DataFrame, tracked_bids: DataFrame
) -> DataFrame:
    """Count ledger bids per day, and how many of them the tracker recorded at any time."""
    tracked_keys = (
        tracked_bids.select(*BID_KEY).distinct().withColumn("is_covered", F.lit(True))
    )
    return (
        lookup_join(ledger_bids, tracked_keys, BID_KEY)
        .groupBy(day_of("bid_time").alias("day"))
        .agg(
            F.expr("count(*) AS ledger_bids"),
            F.expr("count(is_covered) AS covered_bids"),
        )
    )


def tracking_outages(daily_coverage: DataFrame) -> DataFrame:
    """Find ranges of consecutive days on which the tracker covered fewer than half of the ledger bids."""
    daily_coverage = daily_coverage.withColumn(
        "is_bad", F.expr("2 * covered_bids < ledger_bids")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive low-coverage days.
    island_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("is_bad").orderBy("day"))
    )
    return (
        daily_coverage.withColumn("run", island_key)
        .filter("is_bad")
        .groupBy("run")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("int(count(*)) AS days"),
            F.expr("sum(ledger_bids) AS ledger_bids"),
            F.expr("sum(covered_bids) AS covered_bids"),
        )
        .drop("run")
    )
