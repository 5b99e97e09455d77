"""Attribution pipeline jobs for running a full refresh, a single layer or a single step.

A single-step job overwrites that step's table, if it has one. It reads its inputs from tables in the destination
that were built with the same settings, and computes any missing inputs from the source tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.operators import funnel, tiers
from bidtrail.plans import controls, refresh
from bidtrail.plans.houses import House, read_all_houses, refresh_houses
from bidtrail.plans.refresh import ANALYTICS, PROCESSED, RAW
from bidtrail.plans.study import Study
from bidtrail.plans.tables import DASHBOARD, FUNNEL
from bidtrail.settings import PILOT, Settings
from bidtrail.sources.catalog import read_view
from bidtrail.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    database: str | None = None,
) -> DataFrame:
    """Rebuild every raw, processed and analytics table from the source tables, and return the funnel.

    If ``database`` is set, each table is also published as a view of the same name in the Spark catalog for
    dashboards to query. Subsequent jobs on this destination keep the views up to date.
    """
    study = Study(spark, source, destination, settings)
    if database:
        study.warehouse.publish(
            refresh.list_tables(RAW, PROCESSED, ANALYTICS), database
        )
    refresh.refresh(study)
    return study.funnel


def publish_dashboard_tables(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    database: str = "dashboard",
) -> DataFrame:
    """Publish the seven output tables as views in ``database`` and return control totals read from the views.

    Missing tables are built first. View names are stable: each subsequent step, layer or resumed run refreshes the
    views of the tables it writes. Each view switches atomically from the old table version to the new one.
    """
    study = Study(spark, source, destination, settings)
    study.warehouse.publish(DASHBOARD, database)
    refresh.build_missing(study, RAW, PROCESSED, ANALYTICS)
    return controls.compute_price_totals(
        {table.name: read_view(spark, database, table.name) for table in DASHBOARD}
    )


def multi_house_attribution(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    houses: Sequence[str | House] = (),
) -> DataFrame:
    """Rebuild every table for each given house, and return the funnels of all houses in the destination.

    Each house is a ``House`` or a ``PROGRAM=FOLDER`` string, which uses ``settings`` with that program id and reads
    the ledger from that folder. If ``houses`` is empty, the house in ``settings`` runs on the ledger in ``source``.
    """

    def parse_house(spec: str) -> House:
        program_id, _, ledger_path = spec.partition("=")
        if not ledger_path:
            raise ValueError(f"{spec!r} is not of the form PROGRAM=FOLDER")
        return House(replace(settings, program_id=program_id), ledger_path)

    root = Warehouse(spark, destination).root
    parsed_houses = [
        parse_house(house) if isinstance(house, str) else house for house in houses
    ]
    refresh_houses(spark, source, root, parsed_houses or [House(settings, source)])
    return read_all_houses(spark, root, FUNNEL)


def resume_refresh(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Resume an interrupted refresh and report each derived table's row count and whether it was reused."""
    study = Study(spark, source, destination, settings)
    reused_tables = refresh.refresh(study, resume=True)
    counts_df = controls.count_rows(
        refresh.read_stored_tables(study, PROCESSED, ANALYTICS)
    )
    return counts_df.withColumn("reused", F.col("table_name").isin(reused_tables))


def load_raw_layer(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Export all extracts as CSV, load the files into the raw tables, and profile the loaded data."""
    study = Study(spark, source, destination, settings)
    refresh.load_through_csv(study)
    return controls.profile_columns(refresh.read_stored_tables(study, RAW))


def build_processed_layer(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Rebuild the processed layer from the raw layer and return control totals."""
    study = Study(spark, source, destination, settings)
    refresh.build_missing(study, RAW)
    refresh.build_layer(study, PROCESSED)
    return controls.compute_lot_totals(refresh.read_stored_tables(study, PROCESSED))


def build_analytics_layer(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Rebuild the five analytics tables from the processed layer and return control totals per price tier."""
    study = Study(spark, source, destination, settings)
    refresh.build_missing(study, RAW, PROCESSED)
    refresh.build_layer(study, ANALYTICS)
    return controls.compute_tier_totals(refresh.read_stored_tables(study, ANALYTICS))


def extract_clicks(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the program's referral clicks for the period."""
    return Study(spark, source, destination, settings).store(Study.clicks)


def extract_registrations(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the program's completed registrations for the period."""
    return Study(spark, source, destination, settings).store(Study.registrations)


def extract_tracked_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the program's placed bids, parsing the lot id from the URL with a fallback to the label."""
    return Study(spark, source, destination, settings).store(Study.tracked_bids)


def extract_listings(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the house's listings from the archived and live catalogues, partitioned by catalogue."""
    return Study(spark, source, destination, settings).store(Study.listing_extracts)


def extract_lot_results(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write all lots from auctions that ended in the period, with prices, buyer and fees."""
    return Study(spark, source, destination, settings).store(Study.lot_results)


def extract_ledger_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the ledger bids for auctions that ended in the period."""
    return Study(spark, source, destination, settings).store(Study.ledger_bids)


def merge_listings(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Deduplicate listings and write the latest record for each lot."""
    return Study(spark, source, destination, settings).store(Study.listings)


def clean_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Deduplicate tracked bids and write the earliest per lot and amount, with category and house details."""
    return Study(spark, source, destination, settings).store(Study.clean_bids)


def normalize_amounts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Overwrite the stored lot results with integer prices and floating-point fees.

    The same rows are written to the lots table, which all downstream steps read.
    """
    study = Study(spark, source, destination, settings)
    if not study.is_stored(Study.lot_results):
        study.store(Study.lot_results)
    return study.store(Study.lot_results, study.store(Study.lots))


def attach_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the ledger's lots joined to their tracked bids, excluding lots with neither a bid nor a sale."""
    return Study(spark, source, destination, settings).store(Study.lot_bids)


def match_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Match each tracked bid to a ledger bid within the clock skew tolerance, falling back to the nearest timestamp."""
    return Study(spark, source, destination, settings).matched_bids


def fill_untracked_sales(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Return the matched bids with a placeholder bid for each untracked sale."""
    return Study(spark, source, destination, settings).filled_bids


def infer_user_source(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Infer each bidder's traffic source by majority vote over all their bids."""
    return Study(spark, source, destination, settings).user_sources


def attributed_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write every bid with its bidder, inferred source and first-touch source."""
    return Study(spark, source, destination, settings).store(Study.attributed_bids)


def flag_winners(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Flag the winning bids of each sold lot by recorded bid id, falling back to amount."""
    return Study(spark, source, destination, settings).flagged_bids


def clean_outcomes(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Drop duplicate wins and invalid losing bids, and set the remaining wins to the hammer price."""
    return Study(spark, source, destination, settings).cleaned_outcomes


def lot_outcomes(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write each sold lot's winning and losing bids with fees, adding a synthetic win where none was tracked."""
    return Study(spark, source, destination, settings).store(Study.outcomes)


def price_tiers(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write each lot's price tier (Low, Mid or High), based on percentiles of all lot prices."""
    return Study(spark, source, destination, settings).store(Study.tiers)


def approx_price_tiers(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Assign price tiers using approximate percentiles, computed in a single pass over the prices."""
    bids_df = Study(spark, source, destination, settings).attributed_bids
    approx_tiers_df = tiers.price_tiers(
        bids_df, replace(settings, approximate_tiers=True)
    )
    return approx_tiers_df.drop("tier_range", "percentile_range")


def tiered_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write every attributed bid with its lot's price tier, for the dashboard."""
    return Study(spark, source, destination, settings).store(Study.tiered_bids)


def tiered_outcomes(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write every winning and losing bid on a sold lot with the lot's price tier, for the dashboard."""
    return Study(spark, source, destination, settings).store(Study.tiered_outcomes)


def price_uplift(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the price uplift from partner bidders for each sold lot."""
    return Study(spark, source, destination, settings).store(Study.uplift)


def funnel_bidder_stats(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Count bidders, bids, non-winning bidders and multi-lot bidders per traffic source."""
    study = Study(spark, source, destination, settings)
    return funnel.compute_bidder_stats(
        study.attributed_bids, study.outcomes, settings
    ).drop("period")


def funnel_winner_stats(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Aggregate winners, winning value, fees and price uplift per traffic source."""
    study = Study(spark, source, destination, settings)
    return funnel.compute_winner_stats(study.outcomes, study.uplift, settings).drop(
        "period"
    )


def funnel_wide(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Return the sixteen funnel metrics in wide format, with one row per traffic source and a total row."""
    return Study(spark, source, destination, settings).wide_funnel().drop("period")


def monthly_funnel(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Compute the sixteen funnel metrics per month, including months excluded from the report."""
    wide_df = Study(spark, source, destination, settings).wide_funnel(monthly=True)
    return wide_df.withColumnRenamed("period", "month")


def source_funnel(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the click-to-revenue funnel by traffic source, with totals and the partner's shares."""
    return Study(spark, source, destination, settings).store(Study.funnel)


def headline_results(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Return clicks, registrations, bidders, winners and winning value, pivoted to one column per source."""
    return funnel.build_headline_results(
        Study(spark, source, destination, settings).wide_funnel(), settings
    )
