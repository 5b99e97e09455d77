"""Match tracked bids, which record the traffic source, to ledger bids, which identify the bidder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.terms import BID_KEY
from bidtrail.functions.times import abs_diff_seconds
from bidtrail.operators.keyed import first_per_key, lookup_join
from bidtrail.operators.ranges import MATCHES, collect_matches_by_range
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize

# Maximum ledger bids per lot and amount to compare in an array column. Larger groups use a skew-tolerant join.
CANDIDATES_PER_ROW = 1_000

MATCH_COLUMNS = [
    "lot_id",
    "amount",
    "month",
    "ts",
    "session_id",
    "source",
    "ledger_bid_id",
    "user_id",
    "bid_type",
    "has_ledger_match",
    "match_type",
    "gap_seconds",
]
_LEDGER_COLUMNS = ["ledger_bid_id", "user_id", "bid_type"]


def filter_tracked_bids(lot_bids: DataFrame) -> DataFrame:
    """Return the rows eligible for matching. A row without a URL represents a sale, not a tracked bid."""
    return lot_bids.filter("url IS NOT NULL")


def find_match_candidates(lot_bids: DataFrame, ledger_bids: DataFrame) -> DataFrame:
    """Return ledger bids that match a tracked bid on lot and amount, with the time difference between them.

    Tracked bids are unique per lot and amount, so no ledger bid appears more than once.
    """
    gap_seconds = abs_diff_seconds("ts", "bid_time").alias("gap_seconds")
    return _join_on_bid_key(lot_bids, ledger_bids).select(
        *BID_KEY, "source", *_LEDGER_COLUMNS, gap_seconds
    )


def match_bids(
    lot_bids: DataFrame, ledger_bids: DataFrame, settings: Settings
) -> DataFrame:
    """Add the best-matching ledger bid to each tracked bid, preserving every row of ``lot_bids``.

    Candidates within the time tolerance are ``strict`` matches and rank equally. If there are none, the nearest in
    time is a ``relaxed`` match, with no time limit. Ties are broken by the lowest ledger ID, compared as a string.
    """

    def with_sort_key(candidate: Column) -> Column:
        gap_seconds = abs_diff_seconds("ts", candidate["bid_time"])
        sort_key = _match_sort_key(
            gap_seconds, candidate["ledger_bid_id"], settings
        ).alias("preference")
        return F.struct(
            sort_key,
            *[candidate[name].alias(name) for name in _LEDGER_COLUMNS],
            gap_seconds.alias("gap_seconds"),
        )

    best_match = F.when(
        F.col("url").isNotNull(), F.array_min(F.transform(MATCHES, with_sort_key))
    )
    bids_with_candidates = collect_matches_by_range(
        lot_bids, _prune_ledger_candidates(lot_bids, ledger_bids, settings), BID_KEY
    )
    bids_with_match = bids_with_candidates.withColumn("best", best_match).select(
        *lot_bids.columns, "best.*"
    )
    is_strict = F.col("gap_seconds") <= settings.match_tolerance_seconds
    is_matched = F.col("ledger_bid_id").isNotNull()
    return bids_with_match.select(
        *lot_bids.columns,
        *_LEDGER_COLUMNS,
        is_matched.alias("has_ledger_match"),
        F.when(is_strict, "strict")
        .when(is_matched, "relaxed")
        .otherwise("unmatched")
        .alias("match_type"),
        "gap_seconds",
    )


def fill_untracked_sales(
    matched_bids: DataFrame, house_id: int | None, settings: Settings
) -> DataFrame:
    """Convert each row without a URL into a placeholder winning bid so that every sale is counted."""
    placeholder_values = {
        "amount": F.col("hammer_price"),
        "ledger_bid_id": F.col("winning_bid_id"),
        "user_id": F.col("winner_id"),
        "match_type": F.lit("winning"),
        "house_id": F.lit(house_id),
        "is_client": F.lit(settings.default_is_client),
        "currency": F.lit(settings.default_currency),
    }
    is_untracked = F.col("url").isNull()
    filled_columns = {
        name: F.when(is_untracked, value).otherwise(F.col(name))
        for name, value in placeholder_values.items()
    }
    return matched_bids.withColumns(filled_columns).drop("lot_end_date", "gap_seconds")


def _join_on_bid_key(lot_bids: DataFrame, ledger_bids: DataFrame) -> DataFrame:
    return lookup_join(
        ledger_bids,
        filter_tracked_bids(lot_bids).select(*BID_KEY, "ts", "source"),
        BID_KEY,
        "inner",
    )


def _match_sort_key(
    gap_seconds: Column, ledger_bid_id: Column, settings: Settings
) -> Column:
    """Build a key that sorts the best candidate first and candidates with a null time difference last."""
    effective_gap = F.when(
        gap_seconds <= settings.match_tolerance_seconds, 0
    ).otherwise(gap_seconds)
    return F.struct(gap_seconds.isNull(), effective_gap, ledger_bid_id.cast("string"))


def _prune_ledger_candidates(
    lot_bids: DataFrame, ledger_bids: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ledger bids, keeping only the best match for keys with more than ``CANDIDATES_PER_ROW`` bids."""
    candidates = ledger_bids.select(*BID_KEY, *_LEDGER_COLUMNS, "bid_time")
    key_counts = candidates.dropna(subset=BID_KEY).groupBy(BID_KEY).count()
    hot_keys = materialize(
        key_counts.filter(F.col("count") > CANDIDATES_PER_ROW).select(BID_KEY),
        "crowded-bids",
    )
    hot_key_pairs = _join_on_bid_key(
        *[
            lookup_join(bids, hot_keys, BID_KEY, "left_semi")
            for bids in (lot_bids, candidates)
        ]
    )
    best_matches = first_per_key(
        hot_key_pairs,
        BID_KEY,
        [
            _match_sort_key(
                abs_diff_seconds("ts", "bid_time"), F.col("ledger_bid_id"), settings
            )
        ],
    )
    return lookup_join(candidates, hot_keys, BID_KEY, "left_anti").unionByName(
        best_matches.select(candidates.columns)
    )
