"""Jobs that update stored tables in place. Each bootstraps its table if the destination is empty.

Each job builds on its previous output, so it rejects settings that differ from those of its first run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.times import start_of_day
from bidtrail.incremental import bids, listings, restatement, settlement
from bidtrail.plans.study import Study
from bidtrail.settings import PILOT, Settings
from bidtrail.sources.parquet import SourceTables


def upsert_listings(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    batch_boundary: date = date(2025, 10, 1),
) -> DataFrame:
    """Upsert the live catalogue into the stored listings, which are initialized from the archive.

    Listings updated before ``batch_boundary`` form the first batch, and all others the second.
    """
    study = _open_study("upsert_listings", spark, source, destination, settings)
    table = listings.get_listings_table(study.warehouse)
    if not table.exists:
        listings.upsert_listings(
            study.warehouse, study.listing_extracts.filter("store = 'archive'")
        )
    live_listings = study.listing_extracts.filter("store = 'live'")
    in_first_batch = F.coalesce(
        F.col("updated") < start_of_day(batch_boundary), F.lit(False)
    )
    for batch in (
        live_listings.filter(in_first_batch),
        live_listings.filter(~in_first_batch),
    ):
        listings.upsert_listings(study.warehouse, batch)
    return table.read()


def incremental_clean_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    load_boundaries: Sequence[date] = (date(2025, 7, 1), date(2025, 12, 1)),
) -> DataFrame:
    """Update the stored clean bids from the event log, correcting earlier results for late-arriving events.

    Rows from unprocessed files are split by ``loaded_at`` into one load per boundary, plus a final load for the rest.
    """
    study = _open_study("incremental_clean_bids", spark, source, destination, settings)
    bids.ingest_new_files(study, SourceTables(spark, source), load_boundaries)
    return bids.get_clean_bids_table(study.warehouse).read()


def replace_settlement_month(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    month: str = "2025-12",
    load_no: int = 2,
    first_load_until: date = date(2025, 12, 15),
) -> DataFrame:
    """Re-extract one settlement month, overwrite its partition in the stored lots, and return monthly totals.

    If the table does not exist, it is initialized with the auctions that ended before ``first_load_until``.
    """
    study = _open_study(
        "replace_settlement_month", spark, source, destination, settings
    )
    if study.warehouse.manifest(settlement.SETTLED_LOTS) is None:
        settlement.initialize_settled_lots(study, first_load_until)
    settlement.overwrite_month_partition(study, month, load_no)
    return settlement.compute_monthly_totals(study.warehouse)


def attribution_restatement(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    reported_on: date = date(2025, 12, 1),
) -> DataFrame:
    """Recompute the stored uplift from all events and return the changed lots in months before ``reported_on``.

    If no uplift is stored, a snapshot as of that date is written first. Any other pipeline tables in the destination
    are refreshed along with the uplift. Changes from previous runs are retained in the restatements table.
    """
    study = _open_study("attribution_restatement", spark, source, destination, settings)
    if study.is_stored(Study.uplift):
        (latest_study,) = restatement.build_studies_as_of(study, None)
    else:
        reported_study, latest_study = restatement.build_studies_as_of(
            study, reported_on, None
        )
        study.store(Study.uplift, reported_study.uplift)
    return restatement.restate(study, latest_study, f"{reported_on:%Y-%m}")


def _open_study(
    job: str,
    spark: SparkSession,
    source: str,
    destination: str | None,
    settings: Settings,
) -> Study:
    study = Study(spark, source, destination, settings)
    study.warehouse.pin_settings(job, settings.fingerprint)
    return study
