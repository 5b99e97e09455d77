"""Classify lots into Low, Mid and High price tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import lookup_join
from bidtrail.operators.percentiles import summarise_with_percentiles
from bidtrail.settings import Settings

# Limits the rank error of approximate percentiles to 0.1 percentage points.
SKETCH_ACCURACY = 1_000

_DASHBOARD_COLUMNS = [
    "lot_id",
    "user_id",
    "user_source",
    "hammer_price",
    "end_date",
    "month",
    "category_name",
    "session_id",
    "source",
]
_TIER_COLUMNS = [
    "price_tier",
    "tier_order",
    "tier_range",
    "max_bid_price",
    "p50_threshold",
    "p80_threshold",
]


def compute_lot_prices(attributed_bids: DataFrame) -> DataFrame:
    """Compute each lot's ``max_bid_price``: the hammer price, or the highest bid if the lot is unsold."""
    price = F.coalesce(F.max("hammer_price"), F.max("amount"))
    return attributed_bids.groupBy("lot_id").agg(price.alias("max_bid_price"))


def compute_tier_bounds(prices: DataFrame, settings: Settings) -> DataFrame:
    """Return at most one row with an array of the minimum price, Mid threshold, High threshold and maximum price."""
    percentiles = dict(
        zip(("lowest", "mid", "high", "highest"), (0, *settings.tier_percentiles, 100))
    )
    if settings.approximate_tiers:
        fractions = [percent / 100 for percent in percentiles.values()]
        return prices.agg(
            F.percentile_approx("max_bid_price", fractions, SKETCH_ACCURACY)
        )
    prices = prices.withColumn("is_priced", F.col("max_bid_price").isNotNull())
    summary = summarise_with_percentiles(
        prices, ["is_priced"], "max_bid_price", percentiles
    )
    return summary.filter("is_priced").select(F.array(*percentiles))


def price_tiers(attributed_bids: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per lot with its price tier. Lower bounds are inclusive, and lots with a null price are High."""
    prices = compute_lot_prices(attributed_bids)
    bounds = [F.col("bounds")[index] for index in range(4)]
    mid_threshold, high_threshold = bounds[1:3]
    is_low = F.col("max_bid_price") < mid_threshold
    is_mid = F.col("max_bid_price") < high_threshold

    def select_by_tier(low: object, mid: object, high: object) -> Column:
        return F.when(is_low, low).when(is_mid, mid).otherwise(high)

    range_labels = [
        F.concat(start, F.lit(" - "), end) for start, end in zip(bounds, bounds[1:])
    ]
    lower, upper = settings.tier_percentiles
    return prices.withColumn(
        "bounds", compute_tier_bounds(prices, settings).scalar()
    ).select(
        "lot_id",
        "max_bid_price",
        select_by_tier("Low", "Mid", "High").alias("price_tier"),
        select_by_tier(1, 2, 3).alias("tier_order"),
        select_by_tier(*range_labels).alias("tier_range"),
        select_by_tier(
            f"Bottom {lower}%", f"{lower}% – {upper}%", f"Top {100 - upper}%"
        ).alias("percentile_range"),
        mid_threshold.alias("p50_threshold"),
        high_threshold.alias("p80_threshold"),
    )


def tiered_bids(attributed_bids: DataFrame, tiers: DataFrame) -> DataFrame:
    """Join each attributed bid to its lot's price tier."""
    return _join_tiers(attributed_bids.select(*_DASHBOARD_COLUMNS, "currency"), tiers)


def tiered_outcomes(outcomes: DataFrame, tiers: DataFrame) -> DataFrame:
    """Join each winning and losing bid on a sold lot to the lot's price tier."""
    return _join_tiers(
        outcomes.select(*_DASHBOARD_COLUMNS, "winning_sign", "amount", "opening_price"),
        tiers,
    )


def _join_tiers(df: DataFrame, tiers: DataFrame) -> DataFrame:
    return lookup_join(df, tiers.select("lot_id", *_TIER_COLUMNS), ["lot_id"])
