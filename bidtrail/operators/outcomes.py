"""Resolve the winning bids on sold lots and compute the commission for each win."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.terms import NOT_WIN, WIN, is_win
from bidtrail.operators.keyed import lookup_join, union_by_name
from bidtrail.settings import Settings

# Columns required for outcome analyses; the remaining columns only describe the lot, the house and the page.
FACT_COLUMNS = [
    "lot_id",
    "month",
    "hammer_price",
    "opening_price",
    "buyers_premium",
    "commission",
    "total_commission",
    "amount",
    "ts",
    "ledger_bid_id",
    "user_id",
    "source",
    "user_source",
    "winning_sign",
]
# True if the row is the winning bid according to the sale record.
_IS_RECORDED_WINNER = "((ledger_bid_id = winning_bid_id) IS TRUE)"
_HAS_NO_RECORDED_WINNER = f"NOT any({_IS_RECORDED_WINNER}) AS is_open"


def flag_winners(attributed_bids: DataFrame) -> DataFrame:
    """Return the bids on sold lots with a ``winning_sign`` flag.

    The winning bid recorded in the ledger takes precedence. If it is missing from a lot's rows, every bid at or
    above the hammer price wins, so a lot can have zero or multiple winners.
    """
    sold_lot_bids = attributed_bids.filter("hammer_price IS NOT NULL")
    unresolved_lots = (
        sold_lot_bids.groupBy("lot_id")
        .agg(F.expr(_HAS_NO_RECORDED_WINNER))
        .filter("is_open")
    )
    # Only these few candidates depend on the other bids on their lot, so the remaining rows skip the shuffle.
    is_fallback_candidate = F.expr(
        f"NOT {_IS_RECORDED_WINNER} AND (amount >= hammer_price) IS TRUE"
    )
    resolved_bids = union_by_name(
        sold_lot_bids.filter(~is_fallback_candidate),
        lookup_join(
            sold_lot_bids.filter(is_fallback_candidate), unresolved_lots, ["lot_id"]
        ),
    )
    return resolved_bids.selectExpr(
        *sold_lot_bids.columns,
        f"IF({_IS_RECORDED_WINNER} OR is_open, '{WIN}', '{NOT_WIN}') AS winning_sign",
    )


def clean_outcomes(flagged_bids: DataFrame) -> DataFrame:
    """Deduplicate wins per lot and user, set their amount to the hammer price, and drop invalid losing bids.

    A winning bid is often a maximum bid above the price paid. An anonymous losing bid above the hammer price, or
    without an amount, was rejected by the auction house. The result is range-partitioned by lot.
    """
    # Only a user's wins on the same lot need to be co-located. Losing bids are distributed by amount to avoid skew.
    partition_keys = ["lot_id", "winning_sign", "_rival"]
    dedup_window = Window.partitionBy(partition_keys).orderBy(
        "amount", "ts", "match_type", "session_id", "source"
    )
    return (
        flagged_bids.filter(
            is_win()
            | ~is_win() & F.expr("user_id IS NOT NULL OR amount <= hammer_price")
        )
        .withColumn(
            "_rival", F.when(is_win(), F.col("user_id")).otherwise(F.col("amount"))
        )
        .repartitionByRange(*partition_keys)
        .withColumn("_position", F.row_number().over(dedup_window))
        .filter(~is_win() | (F.col("_position") == 1))
        .withColumn(
            "amount", F.when(is_win(), F.col("hammer_price")).otherwise(F.col("amount"))
        )
        .select(flagged_bids.columns)
    )


def resolve_outcomes(attributed_bids: DataFrame) -> DataFrame:
    """Flag and clean bids, adding a synthetic win for each sold lot with only losing bids below the hammer price.

    The synthetic win copies the lot's highest bid and is assigned to the recorded buyer. It was never tracked, so it
    has no URL, session, timestamp or source.
    """
    synthetic_overrides = {
        **dict.fromkeys(
            ["url", "source", "user_source", "session_id", "ts", "bid_type"], "NULL"
        ),
        "ledger_bid_id": "winning_bid_id",
        "user_id": "winner_id",
        "has_ledger_match": "false",
        "match_type": "'synthetic'",
        "winning_sign": f"'{WIN}'",
    }
    synthetic_wins = _get_top_bids_without_winner(attributed_bids).withColumns(
        {name: F.expr(value) for name, value in synthetic_overrides.items()}
    )
    flagged_bids = flag_winners(attributed_bids)
    return clean_outcomes(
        flagged_bids.unionByName(synthetic_wins.select(flagged_bids.columns))
    )


def add_commissions(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Add the auction house's revenue (``total_commission``) and the fee it pays (``house_fee``) for each win."""
    house_fee = F.round(F.col("hammer_price") * F.lit(settings.house_fee_rate), 2).cast(
        "double"
    )
    return outcomes.withColumns(
        {
            "total_commission": F.when(is_win(), F.expr("buyers_premium + commission")),
            "house_fee": F.when(is_win(), house_fee),
        }
    )


def _get_top_bids_without_winner(attributed_bids: DataFrame) -> DataFrame:
    """Return the highest bid of each sold lot where no bid is the recorded winner or reaches the hammer price."""
    sold_lot_bids = attributed_bids.filter("hammer_price IS NOT NULL")
    # Most top bids reach the hammer price; replace them with null to reduce shuffle size.
    bid_below_hammer = F.when(
        F.expr(f"amount < hammer_price AND NOT {_IS_RECORDED_WINNER}"),
        F.struct(*sold_lot_bids.columns),
    )
    lots = sold_lot_bids.groupBy("lot_id").agg(
        F.expr(_HAS_NO_RECORDED_WINNER),
        F.max_by(bid_below_hammer, "amount").alias("top"),
    )
    return lots.filter("is_open AND top IS NOT NULL").select("top.*")
