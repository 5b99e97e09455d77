"""Compute the price uplift attributable to partner bidders on each sold lot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.terms import is_partner, is_win
from bidtrail.operators.keyed import lookup_join
from bidtrail.settings import Settings


def price_uplift(
    outcomes: DataFrame, tiers: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per sold lot with its uplift: the highest valid partner bid minus the baseline price.

    The baseline is the highest earlier bid below the first partner bid, or the opening price if the partner bid first
    or no such bid exists. Uplift may be negative. ``user_source`` is taken from the lot's latest win.
    """
    is_partner_first = is_partner("first_bid_source", settings)
    baseline = F.coalesce(
        F.when(~is_partner_first, F.col("prior_bid")), "opening_price"
    )
    calculation_method = (
        F.when(F.expr("has_partner = 0"), "no_partner_bid")
        .when(F.expr("partner_final_bid IS NULL"), "none_valid")
        .when(is_partner_first, "partner_first")
        .when(F.expr("prior_bid IS NOT NULL"), "prior_bid")
        .otherwise("opening_price")
    )
    return (
        _summarise_lots(outcomes, settings)
        .join(_find_prior_bids(outcomes, settings), "lot_id", "left")
        .join(tiers, "lot_id", "left")
        .select(
            "lot_id",
            "month",
            "hammer_price",
            "opening_price",
            "has_partner",
            baseline.alias("baseline_price"),
            "partner_final_bid",
            (F.col("partner_final_bid") - baseline).alias("uplift"),
            is_partner("user_source", settings).cast("int").alias("is_partner_win"),
            "user_source",
            "price_tier",
            "tier_order",
            "tier_range",
            "first_bid_source",
            calculation_method.alias("calculation_method"),
        )
    )


def _bid_sort_key() -> Column:
    """Build a chronological sort key. Nulls sort first, so a win without a timestamp counts as its lot's first bid."""
    return F.struct("ts", "amount", "ledger_bid_id", "user_source")


def _summarise_lots(outcomes: DataFrame, settings: Settings) -> DataFrame:
    is_partner_bid = is_partner("user_source", settings)
    is_valid_partner_bid = is_partner_bid & F.expr("amount <= hammer_price")
    return outcomes.groupBy("lot_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("month", "hammer_price", "opening_price")
        ],
        F.max(is_partner_bid.cast("int")).alias("has_partner"),
        F.max(F.when(is_valid_partner_bid, F.col("amount"))).alias("partner_final_bid"),
        F.min(_bid_sort_key())["user_source"].alias("first_bid_source"),
        F.max(F.when(is_win(), _bid_sort_key()))["user_source"].alias("user_source"),
    )


def _find_prior_bids(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Return the highest bid per lot that is both earlier and lower than the first partner bid."""
    is_partner_bid = is_partner("user_source", settings)
    first_partner_bids = (
        outcomes.filter(is_partner_bid)
        .groupBy("lot_id")
        .agg(F.min(F.struct("ts", "amount")).alias("entry"))
    )
    return (
        lookup_join(
            outcomes.filter(~is_partner_bid), first_partner_bids, ["lot_id"], "inner"
        )
        .filter("ts < entry.ts AND amount < entry.amount")
        .groupBy("lot_id")
        .agg(F.max("amount").alias("prior_bid"))
    )
