"""Streaming job entry points. Each processes the files added since its last run and returns its cumulative result.

Progress is checkpointed in the destination, so jobs can safely be scheduled, stopped and restarted. ``files_per_batch``
splits a large backlog into multiple micro-batches. Files may arrive out of order. A job fails if its settings
differ from those of its first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.settings import PILOT, Settings
from bidtrail.sources.parquet import SourceTables
from bidtrail.sources.warehouse import Warehouse
from bidtrail.streaming import bids, ingest, matching, traffic


def stream_event_ingest(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming events into bid, registration and rejected partitions, and return their totals."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_event_ingest", spark, source, destination, settings, files_per_batch
    )
    return ingest.compute_route_totals(
        ingest.ingest_events(warehouse, tables.stream("event_log"), tables["houses"])
    )


def stream_first_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate placed bids as they arrive, keeping the earliest per house, lot and amount."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_first_bids", spark, source, destination, settings, files_per_batch
    )
    return bids.update_first_bids(
        warehouse, bids.parse_valid_bids(tables.stream("event_log"), settings)
    )


def stream_lot_leaders(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each lot's highest tracked bid, its source and the highest partner bid as bids arrive."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_lot_leaders", spark, source, destination, settings, files_per_batch
    )
    return bids.update_lot_leaders(
        warehouse, bids.parse_valid_bids(tables.stream("event_log"), settings), settings
    )


def stream_bid_matching(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the tracker and ledger bid streams within the clock skew tolerance, however late either side arrives."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_bid_matching", spark, source, destination, settings, files_per_batch
    )
    tracked_bids = matching.get_program_bids(tables.stream("event_log"), settings)
    return matching.update_bid_pairs(
        warehouse, tracked_bids, tables.stream("entered_bids"), settings
    )


def stream_user_source(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each bidder's majority traffic source as tracked bids arrive."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_user_source", spark, source, destination, settings, files_per_batch
    )
    tracked_bids = matching.get_program_bids(tables.stream("event_log"), settings)
    return matching.update_user_sources(
        warehouse, tracked_bids, tables["entered_bids"], settings
    )


def stream_hourly_traffic(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count clicks, registrations and bids per house and hour, quarantining very late rows."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_hourly_traffic", spark, source, destination, settings, files_per_batch
    )
    clicks = tables.stream("click_log")
    events = tables.stream("event_log")
    return traffic.update_hourly_traffic(warehouse, clicks, events, settings)


def stream_visits(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each browser's events into visits, with the entry source, bids and registrations of each visit."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_visits", spark, source, destination, settings, files_per_batch
    )
    return traffic.update_visits(warehouse, tables.stream("event_log"))


def stream_click_bursts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag IP addresses with click bursts, which inflate the click count that the funnel is based on."""
    tables, warehouse = _open_source_and_warehouse(
        "stream_click_bursts", spark, source, destination, settings, files_per_batch
    )
    return traffic.update_click_bursts(warehouse, tables.stream("click_log"))


def _open_source_and_warehouse(
    job: str,
    spark: SparkSession,
    source: str,
    destination: str | None,
    settings: Settings,
    files_per_batch: int | None,
) -> tuple[SourceTables, Warehouse]:
    warehouse = Warehouse(spark, destination)
    warehouse.pin_settings(job, settings.fingerprint)
    return SourceTables(spark, source, files_per_batch), warehouse
