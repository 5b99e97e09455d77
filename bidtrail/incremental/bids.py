"""Incrementally update the stored clean bids from each new load of tracker events.

The clean bids alone do not hold enough state: when a label maps to a lower lot id, its bids move to that lot, and
bids previously dropped as their duplicates must be restored. Two state tables support this: the minimum lot id per
label, and the bid candidates (the earliest event per URL id, label and amount, keyed by current lot). Each load
reads and recomputes only the lots it can affect.

Progress is tracked by file rather than by ``loaded_at``, because a load's files may land at different times.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.terms import BID_KEY
from bidtrail.functions.times import in_time_range
from bidtrail.incremental.keyed_table import KeyedTable
from bidtrail.incremental.pruning import build_proximity_filter
from bidtrail.operators.extract import extract_placed_bids
from bidtrail.operators.keyed import first_per_key, lookup_join, union_by_name
from bidtrail.operators.prepare import BID_DEDUP_ORDER, clean_bids
from bidtrail.plans.study import Study
from bidtrail.session import run_concurrently
from bidtrail.sources.parquet import MODIFICATION_TIME_COLUMN, SourceTables
from bidtrail.sources.scratch import materialize
from bidtrail.sources.warehouse import Table, Warehouse

PROCESSED_FILES = Table(
    "taken_event_files",
    "The files of the event log that the current clean bids reflect",
)
LABEL_LOTS = Table(
    "label_lots",
    "The lowest lot id seen with each label, null if none yet",
    ("label_hash",),
)
BID_CANDIDATES = Table(
    "bid_candidates", "The earliest bid event per URL id, label and amount", ("lot_id",)
)
CURRENT_CLEAN_BIDS = Table(
    "current_clean_bids",
    "The earliest bid per lot and amount, kept current by load",
    ("lot_id", "house_id"),
)

_LABEL_KEY = ["label_hash", "label"]
_CANDIDATE_KEY = ["lot_id", "url_id", "label", "amount"]


def get_clean_bids_table(warehouse: Warehouse) -> KeyedTable:
    """Return the clean bids table maintained by ``apply_load``."""
    return KeyedTable(warehouse, CURRENT_CLEAN_BIDS, BID_KEY)


def ingest_new_files(
    study: Study, tables: SourceTables, boundaries: Sequence[date]
) -> None:
    """Ingest new or modified event log files, split into one load per ``loaded_at`` date range.

    Resuming an interrupted run skips the loads already completed for the same files.
    """
    warehouse = study.warehouse
    has_checkpoint = warehouse.manifest(PROCESSED_FILES) is not None
    files = tables.files("event_log")
    files = materialize(
        files.subtract(warehouse.read(PROCESSED_FILES)) if has_checkpoint else files,
        "new-files",
    )
    file_count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
    ).first()
    if has_checkpoint and not file_count:
        return
    # Prune old files from the scan. Any that share a modification time with a new file are reread, which is harmless.
    events = tables["event_log"].filter(
        build_proximity_filter(MODIFICATION_TIME_COLUMN, files.select("modified"))
    )
    if not study.is_stored(Study.listings):
        study.listings = materialize(
            study.listings.select("lot_id", "house_id", "category_name"), "listings"
        )
    loads = {
        f"{digest}/{start}/{end}": (start, end)
        for start, end in pairwise([None, *sorted(boundaries), None])
    }
    applied_loads = [
        load_id
        for load_id in warehouse.notes(LABEL_LOTS).get("loads", [])
        if load_id in loads
    ]
    for load_id, (start, end) in loads.items():
        if load_id not in applied_loads:
            applied_loads.append(load_id)
            apply_load(
                study,
                events.filter(in_time_range("loaded_at", start, end)),
                loads=applied_loads,
            )
    warehouse.append(PROCESSED_FILES, files)


def apply_load(study: Study, events: DataFrame, **notes: object) -> None:
    """Apply a batch of event log rows to the clean bids and state tables.

    Loads are idempotent and may overlap or arrive out of order. Retrying an interrupted load completes it.
    """
    labels_table = KeyedTable(study.warehouse, LABEL_LOTS, _LABEL_KEY)
    candidates_table = KeyedTable(study.warehouse, BID_CANDIDATES, _CANDIDATE_KEY)
    clean_bids_table = get_clean_bids_table(study.warehouse)

    bids = (
        extract_placed_bids(events, study.settings)
        .drop("category", "action")
        .withColumn("url_id", F.col("lot_id"))
    )
    new_bids = materialize(
        first_per_key(bids, _CANDIDATE_KEY, BID_DEDUP_ORDER), "arrived-bids"
    )
    label_ids = materialize(_resolve_label_ids(new_bids, labels_table), "label-ids")
    old_candidates = old_bids = None
    listings = study.listings
    if candidates_table.exists or clean_bids_table.exists:
        affected_lots = materialize(
            _find_affected_lots(new_bids, label_ids), "affected-lots"
        )
        lot_filter = build_proximity_filter("lot_id", affected_lots)
        listings = listings.filter(lot_filter)
        old_candidates, old_bids = (
            (
                lookup_join(
                    table.read(lot_filter),
                    affected_lots,
                    ["lot_id"],
                    "left_semi",
                    nulls_match=True,
                )
                if table.exists
                else None
            )
            for table in (candidates_table, clean_bids_table)
        )

    assigned_bids = _assign_lot_ids(
        new_bids if old_candidates is None else union_by_name(new_bids, old_candidates),
        label_ids,
    )
    new_candidates = materialize(
        first_per_key(assigned_bids, _CANDIDATE_KEY, BID_DEDUP_ORDER), "candidates"
    )
    run_concurrently(
        study.spark,
        lambda: clean_bids_table.exchange(
            old_bids, clean_bids(new_candidates, listings, study.houses)
        ),
        lambda: candidates_table.exchange(old_candidates, new_candidates),
    )
    # Commit the labels last so that retrying an interrupted load finds the same affected lots.
    changed_labels = label_ids.filter(
        "NOT is_known OR label_id IS DISTINCT FROM former_id"
    )
    labels_table.merge(changed_labels.select(*_LABEL_KEY, "label_id"), **notes)


def _resolve_label_ids(new_bids: DataFrame, labels_table: KeyedTable) -> DataFrame:
    """Return each label in the load with its ``label_id``, ``is_known`` (already stored) flag and ``former_id``."""
    new_labels = new_bids.filter("label IS NOT NULL").selectExpr(
        "xxhash64(label) AS label_hash", "label", "url_id"
    )
    min_ids = new_labels.groupBy(*_LABEL_KEY).agg(F.min("url_id").alias("label_id"))
    stored_ids = (
        labels_table.read_among(new_labels.select("label_hash"))
        if labels_table.exists
        else min_ids.filter("false")
    )
    stored_ids = stored_ids.selectExpr(
        *_LABEL_KEY, "label_id AS former_id", "true AS is_known"
    )
    return min_ids.join(stored_ids, _LABEL_KEY, "left").selectExpr(
        *_LABEL_KEY,
        "least(label_id, former_id) AS label_id",
        "is_known IS TRUE AS is_known",
        "former_id",
    )


def _assign_lot_ids(candidates: DataFrame, label_ids: DataFrame) -> DataFrame:
    """Set each candidate's lot id from its URL, falling back to its label and then to its current lot id."""
    joined = lookup_join(candidates, label_ids.select("label", "label_id"), ["label"])
    return joined.withColumn("lot_id", F.coalesce("url_id", "label_id", "lot_id")).drop(
        "label_id"
    )


def _find_affected_lots(new_bids: DataFrame, label_ids: DataFrame) -> DataFrame:
    """Return the lots that gain a bid or may lose bids when a label is remapped. Null is treated as a lot id."""
    return (
        _assign_lot_ids(new_bids, label_ids)
        .select("lot_id")
        .union(label_ids.filter("is_known").select("former_id"))
        .distinct()
    )
