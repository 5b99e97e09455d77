"""Data quality jobs that validate the source data and measure attribution reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.operators import extract, matching
from bidtrail.plans.study import Study
from bidtrail.quality import attribution, catalogue, ledger, linkage, tracker
from bidtrail.settings import PILOT, Settings
from bidtrail.sources.warehouse import Table

CHECKED_EVENTS = Table(
    "checked_events",
    "Tracker events with their verdict, accepted or quarantined",
    divided_by="status",
)
LEDGER_VIOLATIONS = Table(
    "ledger_violations", "Ids of the ledger rows that break a rule", ("rule",)
)


def validate_tracker_events(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the event log partitioned by status (accepted or quarantined) and count verdicts per program."""
    study = Study(spark, source, destination, settings)
    validated_events = tracker.validate_events(study.sources["event_log"], study.houses)
    status = F.when(F.col("verdict") == tracker.ACCEPTED, "accepted").otherwise(
        "quarantined"
    )
    stored_events = study.warehouse.replace(
        CHECKED_EVENTS, validated_events.withColumn("status", status)
    )
    return tracker.count_verdicts(stored_events.drop("status"))


def validate_ledger(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the ids of ledger rows that fail referential integrity or consistency checks, and count them per rule."""
    study = Study(spark, source, destination, settings)
    violations = study.warehouse.replace(
        LEDGER_VIOLATIONS, ledger.find_ledger_violations(study.sources)
    )
    return ledger.count_violations(study.sources, violations)


def url_shape_coverage(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Report lot id parsing coverage per house and URL format, as a check before onboarding more houses."""
    event_log = Study(spark, source, destination, settings).sources["event_log"]
    return tracker.url_shape_coverage(extract.parse_placed_bids(event_log, settings))


def conflicting_labels(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """List labels that map to multiple lots, where backfilling a missing lot id may pick the wrong one."""
    event_log = Study(spark, source, destination, settings).sources["event_log"]
    return tracker.conflicting_labels(extract.extract_placed_bids(event_log, settings))


def catalogue_migration_diff(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Compare the archived and live catalogues, and count the listings excluded by the cutover date."""
    tables = Study(spark, source, destination, settings).sources
    return catalogue.catalogue_migration_diff(
        tables["listings_archive"], tables["listings_live"], settings
    )


def ambiguous_matches(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """List the candidate ledger bids for each tracked bid with multiple strict matches."""
    study = Study(spark, source, destination, settings)
    return linkage.ambiguous_matches(
        matching.find_match_candidates(study.lot_bids, study.ledger_bids), settings
    )


def untracked_ledger_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """List the ledger bids not matched to any tracked bid, with the reason."""
    study = Study(spark, source, destination, settings)
    return linkage.find_untracked_ledger_bids(
        study.ledger_bids, study.matched_bids, study.lots
    )


def reconcile_tracker_ledger(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Reconcile tracked bids, ledger bids and the recorded sale for each lot."""
    study = Study(spark, source, destination, settings)
    return linkage.reconcile_tracker_ledger(
        study.clean_bids, study.ledger_bids, study.lots
    )


def match_quality_by_month(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Report monthly counts of strict matches, loose matches and unmatched bids, with their timestamp gaps."""
    return linkage.match_quality_by_month(
        Study(spark, source, destination, settings).matched_bids
    )


def tracking_outages(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Find the date ranges in which the tracker missed most bids, to decide what to exclude."""
    study = Study(spark, source, destination, settings)
    return linkage.tracking_outages(
        linkage.compute_daily_coverage(study.ledger_bids, study.tracked_bids)
    )


def revenue_reconciliation(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Reconcile the reported winning value with ledger sales by month, breaking down the difference."""
    study = Study(spark, source, destination, settings)
    return attribution.revenue_reconciliation(study.lots, study.outcomes)


def source_inference_backtest(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Measure the accuracy of majority-vote inference against known sources, by bidder history length."""
    study = Study(spark, source, destination, settings)
    return attribution.source_inference_backtest(study.user_sources, settings)


def settlement_month_shift(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Count the bids reported in a different month from the one they were placed in."""
    study = Study(spark, source, destination, settings)
    return attribution.settlement_month_shift(study.attributed_bids, settings)


def backfilled_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """List the bids that needed a lot id backfilled from their label, and whether the ledger confirms that lot."""
    study = Study(spark, source, destination, settings)
    return tracker.backfilled_bids(study.tracked_bids, study.ledger_bids, settings)


def untracked_wins(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """List the wins missing from the tracker, with the ledger bid type of each."""
    study = Study(spark, source, destination, settings)
    return attribution.untracked_wins(study.outcomes, study.ledger_bids)


def source_provenance(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Break down each source's bids and winning value by provenance: tracked, inferred or first-touch."""
    study = Study(spark, source, destination, settings)
    return attribution.source_provenance(
        study.filled_bids, study.user_sources, settings
    )
