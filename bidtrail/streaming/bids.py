"""Deduplicate streaming bids and maintain the current standings of each lot.

Late bids are never dropped. These jobs keep no state other than their output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.terms import is_partner
from bidtrail.incremental.keyed_table import KeyedTable
from bidtrail.operators.extract import parse_placed_bids
from bidtrail.operators.keyed import lookup_join
from bidtrail.settings import Settings
from bidtrail.sources.scratch import ScratchSpace
from bidtrail.sources.warehouse import Table, Warehouse
from bidtrail.streaming.runner import (
    append_batch_once,
    run_available_now,
    merge_batch_once,
    build_foreach_batch_writer,
)

FIRST_BIDS = Table(
    "first_bids",
    "The earliest bid per program, lot and amount, with its copies",
    ("lot_id",),
)
LOT_LEADERS = Table(
    "lot_leaders",
    "Each lot's highest tracked bid, the runner-up and the partner's best",
    ("lot_id",),
)
LOT_LEADER_CHANGES = Table(
    "lot_leader_changes", "Every new standing of a lot, with the batch that caused it"
)

_LOT_KEY = ["program_id", "lot_id"]


def parse_valid_bids(events: DataFrame, settings: Settings) -> DataFrame:
    """Parse placed bids, dropping rows with a null program, lot id, amount or timestamp."""
    bids = parse_placed_bids(events, settings).select(
        *_LOT_KEY, "amount", "ts", "session_id", "source"
    )
    return bids.dropna(subset=[*_LOT_KEY, "amount", "ts"])


def update_first_bids(warehouse: Warehouse, bids: DataFrame) -> DataFrame:
    """Upsert the earliest bid per program, lot and amount from a stream of valid bids, and return the full table."""
    table = KeyedTable(warehouse, FIRST_BIDS, [*_LOT_KEY, "amount"])

    def deduplicate_bids(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*table.keys)
            .agg(
                F.expr("min(struct(ts, session_id, source)) AS first"),
                F.expr("sum(copies) AS copies"),
            )
            .select(*table.keys, "first.*", "copies")
        )

    bids_with_count = bids.withColumn("copies", F.lit(1))
    writer = bids_with_count.writeStream.foreachBatch(
        lambda batch_df, batch_id: merge_batch_once(
            table, batch_df, deduplicate_bids, batch_id
        )
    )
    run_available_now(warehouse, {FIRST_BIDS.name: writer})
    return table.read()


def update_lot_leaders(
    warehouse: Warehouse, bids: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert lot standings from a stream of valid bids, append changes to the change log and return the full table."""
    leaders_table = KeyedTable(warehouse, LOT_LEADERS, _LOT_KEY)

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        incoming_df = scratch.materialize(
            _compute_standings_per_amount(batch_df, settings), "standings"
        )
        existing_df = (
            leaders_table.read_among(incoming_df.select(*_LOT_KEY))
            if leaders_table.exists
            else incoming_df.filter("false")
        )
        changed_df = _merge_standings(existing_df.unionByName(incoming_df)).subtract(
            existing_df
        )
        leaders_table.merge(
            append_batch_once(warehouse, LOT_LEADER_CHANGES, changed_df, batch_id)
        )

    run_available_now(
        warehouse, {LOT_LEADERS.name: build_foreach_batch_writer(bids, process_batch)}
    )
    return leaders_table.read()


def _compute_standings_per_amount(bids: DataFrame, settings: Settings) -> DataFrame:
    """Pre-aggregate bids into one partial standing per lot and amount."""
    return bids.groupBy(*_LOT_KEY, F.col("amount").alias("high_amount")).agg(
        F.expr("min(ts) AS leader_ts"),
        F.expr("min(struct(ts, session_id, source)).session_id AS leader_session_id"),
        F.expr("min(struct(ts, session_id, source)).source AS leader_source"),
        F.expr("bigint(NULL) AS second_amount"),
        F.max(F.when(is_partner("source", settings), F.col("amount"))).alias(
            "partner_high"
        ),
        F.expr("max(ts) AS last_ts"),
    )


def _merge_standings(standings: DataFrame) -> DataFrame:
    """Merge partial, possibly overlapping standings into one row per lot."""
    max_amounts = standings.groupBy(*_LOT_KEY).agg(
        F.max("high_amount").alias("lot_high")
    )
    leader = F.expr(
        "min(struct(leader_ts, leader_session_id, leader_source)) FILTER (WHERE high_amount = lot_high)"
    )
    return (
        lookup_join(standings, max_amounts, _LOT_KEY, "inner")
        .groupBy(*_LOT_KEY)
        .agg(
            F.expr("max(high_amount) AS high_amount"),
            *[
                leader[name].alias(name)
                for name in ("leader_ts", "leader_session_id", "leader_source")
            ],
            F.expr(
                "max(IF(high_amount < lot_high, high_amount, second_amount)) AS second_amount"
            ),
            F.expr("max(partner_high) AS partner_high"),
            F.expr("max(last_ts) AS last_ts"),
        )
    )
