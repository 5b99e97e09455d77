"""Deduplicate the extracts, cast their columns, and join lots to their tracked bids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import parse_integer, parse_number
from bidtrail.functions.terms import BID_KEY
from bidtrail.operators.keyed import first_per_key, lookup_join
from bidtrail.operators.ranges import find_hot_keys, left_join_by_range

# Sort descending by these columns to select a lot's latest listing.
LISTING_RECENCY_ORDER = ["created", "updated", "listing_id"]
# Sort ascending by these columns to select the original bid among duplicates.
BID_DEDUP_ORDER = ["ts", "session_id", "source", "url", "currency"]


def merge_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing per lot across both catalogues. Listings with a null lot ID collapse to one row."""
    return first_per_key(
        listings.drop("store"),
        ["lot_id"],
        [F.desc(column) for column in LISTING_RECENCY_ORDER],
    )


def clean_bids(
    tracked_bids: DataFrame, listings: DataFrame, houses: DataFrame
) -> DataFrame:
    """Deduplicate tracked bids to the earliest per lot and amount, and add category and house details.

    Browsers resend a bid on every reload, sometimes with a different session or source. The result is
    range-partitioned by lot.
    """
    bids = first_per_key(
        tracked_bids.select("program_id", *BID_KEY, *BID_DEDUP_ORDER),
        BID_KEY,
        BID_DEDUP_ORDER,
    )
    bids = lookup_join(
        bids, houses.select("program_id", "house_name", "is_client"), ["program_id"]
    )
    lot_details = listings.select("lot_id", "house_id", "category_name")
    return left_join_by_range(
        bids, lot_details, ["lot_id"], find_hot_keys(tracked_bids, ["lot_id"])
    ).select(
        "program_id",
        "house_id",
        "house_name",
        "is_client",
        "lot_id",
        "url",
        "category_name",
        "amount",
        "currency",
        "source",
        "session_id",
        "ts",
    )


def normalize_amounts(lot_results: DataFrame) -> DataFrame:
    """Round prices to whole currency units to match bids, and cast fees to double. This is idempotent."""
    prices = {
        name: F.round(name).cast("bigint") for name in ("hammer_price", "opening_price")
    }
    fees = {
        name: F.col(name).cast("double") for name in ("buyers_premium", "commission")
    }
    return lot_results.withColumns({**prices, **fees})


def parse_text_amounts(raw_lot_results: DataFrame) -> DataFrame:
    """Parse string-typed monetary columns in lot results. Unparseable values become null.

    Hammer prices must be integers. A lot whose price fails to parse would appear unsold, so it
    is flagged with ``price_lost``.
    """
    raw_hammer_price = F.col("hammer_price")
    hammer_price = parse_integer(raw_hammer_price)
    opening_price = parse_number(F.col("opening_price"), "decimal(38,18)")
    return raw_lot_results.withColumns(
        {
            "hammer_price": hammer_price,
            "opening_price": F.round(opening_price).try_cast("bigint"),
            "buyers_premium": parse_number(F.col("buyers_premium"), "double"),
            "commission": parse_number(F.col("commission"), "double"),
            "price_lost": hammer_price.isNull()
            & raw_hammer_price.isNotNull()
            & (raw_hammer_price != "NULL"),
        }
    )


def attach_bids(lots: DataFrame, bids: DataFrame) -> DataFrame:
    """Join lots to cleaned bids, returning one row per bid plus one row for each sold lot without bids.

    For unsold lots, only bids with a session are kept. Bids on unknown lots are dropped. The result is
    range-partitioned by lot.
    """
    bids = bids.drop("program_id", "house_name").filter("lot_id IS NOT NULL")
    known_lots = lots.withColumn("is_known", F.lit(True))
    return (
        left_join_by_range(
            bids,
            known_lots,
            ["lot_id"],
            find_hot_keys(bids, ["lot_id"]),
            keep_unused=True,
        )
        .filter("is_known AND (session_id IS NOT NULL OR hammer_price IS NOT NULL)")
        .select(*lots.columns, *bids.drop("lot_id").columns)
    )
