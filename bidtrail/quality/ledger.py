"""Referential integrity and consistency checks for ledger errors that would silently drop or distort lots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import lookup_join, union_by_name

# Violation conditions by ledger table and rule name. They can use columns added by ``_join_referenced_tables``.
RULES = {
    "auctions": {"auction_no_end": "end_date IS NULL"},
    "inventory": {"lot_no_auction": "has_auction IS NULL"},
    "entered_bids": {
        "bid_no_lot": "has_lot IS NULL",
        "bid_incomplete": "user_id IS NULL OR amount IS NULL OR bid_time IS NULL",
        "bid_after_close": "bid_time > lot_end_date",
    },
    "won_lots": {
        "sale_no_lot": "has_lot IS NULL",
        "sale_superseded": "sale_id < latest_sale_id",
        "sale_no_buyer": "buyer_id IS NULL",
        "sale_unknown_bid": "winning_bid_id IS NOT NULL AND (bid_lot_id = lot_id) IS NOT TRUE",
        "sale_above_bid": "amount > bid_amount",
    },
}


def find_ledger_violations(ledger: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule violation, with the failing row's primary key as ``row_id``."""

    def find_table_violations(table_name: str, df: DataFrame) -> DataFrame:
        failed_rules = F.array(
            *[
                F.when(F.expr(condition), rule)
                for rule, condition in RULES[table_name].items()
            ]
        )
        return df.select(
            F.explode(F.array_compact(failed_rules)).alias("rule"),
            F.lit(table_name).alias("table_name"),
            F.col(ledger[table_name].columns[0]).alias("row_id"),
        )

    return union_by_name(
        *[
            find_table_violations(name, df)
            for name, df in _join_referenced_tables(ledger).items()
        ]
    )


def count_violations(
    ledger: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Count the checked and failed rows for each rule."""
    checked_counts = [
        ledger[table_name]
        .groupBy()
        .count()
        .select(F.explode(F.lit(list(rules))).alias("rule"), "count")
        for table_name, rules in RULES.items()
    ]
    failed_counts = violations.groupBy("rule").agg(F.count("*").alias("failed"))
    return (
        union_by_name(*checked_counts)
        .join(failed_counts, "rule", "left")
        .selectExpr("rule", "count AS checked", "zeroifnull(failed) AS failed")
    )


def _join_referenced_tables(ledger: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Join each checked table to the tables that its foreign keys reference."""
    auctions = ledger["auctions"].selectExpr("auction_id", "true AS has_auction")
    lots = ledger["inventory"].selectExpr(
        "lot_id", "true AS has_lot", "end_date AS lot_end_date"
    )
    buyers = ledger["winner_refs"].selectExpr("winner_ref", "user_id AS buyer_id")
    latest_sales = (
        ledger["won_lots"]
        .groupBy("lot_id")
        .agg(F.max("sale_id").alias("latest_sale_id"))
    )
    winning_bids = ledger["entered_bids"].selectExpr(
        "ledger_bid_id AS winning_bid_id",
        "lot_id AS bid_lot_id",
        "amount AS bid_amount",
    )
    sales = lookup_join(
        ledger["won_lots"], latest_sales.join(lots, "lot_id", "left"), ["lot_id"]
    )
    return {
        "auctions": ledger["auctions"],
        "inventory": lookup_join(ledger["inventory"], auctions, ["auction_id"]),
        "entered_bids": lookup_join(ledger["entered_bids"], lots, ["lot_id"]),
        "won_lots": lookup_join(
            lookup_join(sales, buyers, ["winner_ref"]), winning_bids, ["winning_bid_id"]
        ),
    }
