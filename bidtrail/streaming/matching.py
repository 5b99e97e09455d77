"""Match incoming tracked bids to ledger bids, and maintain each bidder's majority traffic source.

Either side may arrive weeks late and no match may be lost, so a stream-stream join could never evict its state.
Instead, past bids are stored in Parquet, sorted by time, and each micro-batch reads only the time ranges it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.terms import BID_KEY
from bidtrail.functions.times import abs_diff_seconds
from bidtrail.incremental.keyed_table import KeyedTable
from bidtrail.incremental.pruning import build_proximity_filter
from bidtrail.operators.attribution import with_majority_source
from bidtrail.operators.keyed import first_per_key, union_by_name
from bidtrail.settings import Settings
from bidtrail.sources.scratch import ScratchSpace
from bidtrail.sources.warehouse import Table, Warehouse
from bidtrail.streaming.bids import parse_valid_bids
from bidtrail.streaming.runner import (
    append_batch_once,
    run_available_now,
    merge_batch_once,
    build_foreach_batch_writer,
)

ARRIVED_BIDS = Table(
    "arrived_bids",
    "Tracked and ledger bids, with the batch that brought them",
    ("time",),
)
BID_PAIRS = Table(
    "bid_pairs", "Tracked and ledger bids that agree in lot, amount and time"
)
SOURCE_VOTES = Table(
    "source_ballots",
    "Each ledger bid's earliest tracked source, whenever it changed",
    ("bid_time",),
)
USER_SOURCES = Table(
    "user_sources", "Each bidder's majority traffic source", ("user_id",)
)

_TRACKED_BID_COLUMNS = [*BID_KEY, "ts", "session_id", "source"]
_ENTERED_BID_COLUMNS = ["ledger_bid_id", "user_id", *BID_KEY, "bid_time"]
_VOTE_COLUMNS = ["ts", "source"]


def get_program_bids(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the valid bids for the configured program, without filtering by date."""
    return parse_valid_bids(
        events.filter(F.col("program_id") == settings.program_id), settings
    ).select(_TRACKED_BID_COLUMNS)


def find_strict_pairs(
    tracked_bids: DataFrame, entered_bids: DataFrame, settings: Settings
) -> DataFrame:
    """Join tracked and ledger bids on lot and amount, keeping pairs whose timestamps are within the tolerance.

    The join key includes a short time bucket, so bids far apart in time are never compared, even if many share an amount.
    """
    tolerance = settings.match_tolerance_seconds
    bucket_width = 2 * tolerance + 1
    epoch_seconds = F.unix_seconds("ts")
    time_buckets = F.sequence(
        F.floor((epoch_seconds - tolerance) / bucket_width),
        F.floor((epoch_seconds + tolerance) / bucket_width),
    )
    return (
        tracked_bids.select(
            *_TRACKED_BID_COLUMNS, F.explode(time_buckets).alias("slot")
        )
        .join(
            entered_bids.select(
                *_ENTERED_BID_COLUMNS,
                F.floor(F.unix_seconds("bid_time") / bucket_width).alias("slot"),
            ),
            [*BID_KEY, "slot"],
        )
        .select(
            *_ENTERED_BID_COLUMNS,
            "ts",
            "session_id",
            "source",
            abs_diff_seconds("ts", "bid_time").alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") <= tolerance)
    )


def update_bid_pairs(
    warehouse: Warehouse,
    tracked_bids: DataFrame,
    entered_bids: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Append each matched pair in the micro-batch where its second side arrives, and return all pairs so far."""
    incoming_bids = union_by_name(
        tracked_bids,
        entered_bids.select(_ENTERED_BID_COLUMNS).dropna(subset=[*BID_KEY, "bid_time"]),
    )
    incoming_bids = incoming_bids.withColumn("time", F.coalesce("ts", "bid_time"))
    is_tracked = F.col("ledger_bid_id").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_bids = append_batch_once(warehouse, ARRIVED_BIDS, batch_df, batch_id)
        is_nearby = build_proximity_filter(
            "time", new_bids.select("time"), settings.match_tolerance_seconds + 1
        )
        candidate_bids = warehouse.read(ARRIVED_BIDS).filter(is_nearby)
        previous_bids = candidate_bids.filter(F.col("batch") < batch_id)
        pairs = union_by_name(
            find_strict_pairs(
                new_bids.filter(is_tracked),
                candidate_bids.filter(~is_tracked),
                settings,
            ),
            find_strict_pairs(
                previous_bids.filter(is_tracked), new_bids.filter(~is_tracked), settings
            ),
        )
        append_batch_once(warehouse, BID_PAIRS, pairs, batch_id)

    run_available_now(
        warehouse,
        {BID_PAIRS.name: incoming_bids.writeStream.foreachBatch(process_batch)},
    )
    return warehouse.read(BID_PAIRS).drop("batch")


def update_user_sources(
    warehouse: Warehouse,
    tracked_bids: DataFrame,
    entered_bids: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Update source vote counts from a stream of tracked bids, and return every user's majority source.

    Each bid in the static ledger gets one vote, from its earliest tracked event, so duplicates are not counted. A
    micro-batch looks up only the votes for its own ledger bids, regardless of the size of their users' bid history.
    """
    sources_table = KeyedTable(warehouse, USER_SOURCES, ["user_id"])

    def compute_vote_delta(source: str) -> Column:
        return F.col("ballot.source").eqNullSafe(source).cast("int") - F.col(
            "replaced"
        ).eqNullSafe(source).cast("int")

    def count_votes(votes: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("partner_votes", "other_votes")
        ]
        totals = votes.groupBy("user_id").agg(
            *sum_exprs, F.min("first_ballot").alias("first_ballot")
        )
        return with_majority_source(
            totals.withColumn("first_source", F.col("first_ballot.source")), settings
        )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        # Events with the same bid key and second match the same ledger bids, so only the earliest can count as a vote.
        events = first_per_key(
            batch_df.withColumn("second", F.unix_seconds("ts")),
            [*BID_KEY, "second"],
            _VOTE_COLUMNS,
        )
        events = scratch.materialize(events, "events")
        changed_votes = append_batch_once(
            warehouse,
            SOURCE_VOTES,
            _find_changed_votes(warehouse, events, entered_bids, settings),
            batch_id,
        )
        vote_deltas = changed_votes.select(
            "user_id",
            compute_vote_delta(settings.partner_source).alias("partner_votes"),
            compute_vote_delta(settings.other_source).alias("other_votes"),
            F.col("ballot").alias("first_ballot"),
        )
        merge_batch_once(sources_table, vote_deltas, count_votes, batch_id)

    run_available_now(
        warehouse,
        {
            USER_SOURCES.name: build_foreach_batch_writer(
                tracked_bids.filter("source IS NOT NULL"), process_batch
            )
        },
    )
    return sources_table.read().drop("first_ballot")


def _find_changed_votes(
    warehouse: Warehouse, events: DataFrame, entered_bids: DataFrame, settings: Settings
) -> DataFrame:
    """Return the votes that are new for their ledger bid or earlier than its stored vote.

    The ``ballot`` column holds the vote, and ``replaced`` holds the source it supersedes, if any.
    """
    is_nearby = build_proximity_filter(
        "bid_time", events.select("ts"), settings.match_tolerance_seconds + 1
    )
    pairs = find_strict_pairs(
        events, entered_bids.filter("user_id IS NOT NULL").filter(is_nearby), settings
    )
    new_votes = pairs.select(
        "ledger_bid_id", "user_id", "bid_time", F.struct(*_VOTE_COLUMNS).alias("ballot")
    )
    existing_votes = (
        warehouse.read(SOURCE_VOTES).filter(is_nearby)
        if warehouse.manifest(SOURCE_VOTES)
        else new_votes.filter("false")
    )
    return (
        union_by_name(new_votes, existing_votes.withColumnRenamed("ballot", "earlier"))
        .groupBy("ledger_bid_id", "user_id", "bid_time")
        .agg(F.min("ballot").alias("ballot"), F.min("earlier").alias("earlier"))
        .filter("earlier IS NULL OR ballot < earlier")
        .select(*new_votes.columns, F.col("earlier.source").alias("replaced"))
    )
