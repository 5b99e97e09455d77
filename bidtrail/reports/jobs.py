"""Report jobs. They read tables already stored at the destination and compute any that are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.plans.study import Study
from bidtrail.reports import bidders, conversion, houses, revenue
from bidtrail.settings import PILOT, Settings
from bidtrail.sources.warehouse import Table

ALL_HOUSES_BIDS = Table(
    "all_houses_clean_bids",
    "The earliest tracked bid per program, lot and amount",
    ("program_id", "lot_id"),
)


def revenue_by_month_and_source(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Sum the winning value and all fees by month and traffic source, with subtotals."""
    study = Study(spark, source, destination, settings)
    return revenue.revenue_by_month_and_source(study.outcomes, settings)


def tier_source_summary(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Compare bids and wins by traffic source within each price tier."""
    study = Study(spark, source, destination, settings)
    return revenue.tier_source_summary(
        study.tiered_bids, study.tiered_outcomes, settings
    )


def category_source_summary(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Rank categories by the winning value attributed to the partner."""
    study = Study(spark, source, destination, settings)
    return revenue.category_source_summary(
        study.attributed_bids, study.outcomes, settings
    )


def uplift_summary(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Summarise the partner's price uplift by tier and method, for lots it won and lots it lost."""
    study = Study(spark, source, destination, settings)
    return revenue.uplift_summary(study.uplift, settings)


def auction_statements(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Build a statement per auction with lots sold, proceeds, fees and the partner's contribution."""
    study = Study(spark, source, destination, settings)
    return revenue.auction_statements(study.lots, study.uplift)


def bidder_profiles(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Build one profile per bidder: primary source, sessions, activity, spending and whether they ever won."""
    study = Study(spark, source, destination, settings)
    return bidders.bidder_profiles(
        study.attributed_bids, study.outcomes, study.user_sources, settings
    )


def top_buyers(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
    *,
    count: int = 20,
) -> DataFrame:
    """List the top buyers for each traffic source and their share of its winning value."""
    study = Study(spark, source, destination, settings)
    return bidders.top_buyers(study.outcomes, study.user_sources, settings, count)


def bidder_retention(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Compute retention for monthly cohorts of new bidders, to show whether the partner's users return."""
    study = Study(spark, source, destination, settings)
    return bidders.bidder_retention(study.attributed_bids, study.user_sources, settings)


def outbid_matrix(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Show which traffic source outbids which, by how much and how fast."""
    study = Study(spark, source, destination, settings)
    return bidders.outbid_matrix(study.attributed_bids, settings)


def click_to_bid(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Attribute each partner bid to the latest referral click on the same lot at or before the bid time."""
    study = Study(spark, source, destination, settings)
    return conversion.click_to_bid(study.clean_bids, study.clicks, settings)


def placement_performance(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Compare the partner's link placements by click-to-bid conversion."""
    study = Study(spark, source, destination, settings)
    click_attributed_bids = conversion.click_to_bid(
        study.clean_bids, study.clicks, settings
    )
    return conversion.placement_performance(
        study.clicks, click_attributed_bids, settings
    )


def registration_conversion(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Measure session conversion from registration to first bid and win, by month and traffic source."""
    study = Study(spark, source, destination, settings)
    return conversion.registration_conversion(
        study.registrations, study.tracked_bids, study.outcomes, settings
    )


def attribution_model_comparison(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Compare each source's winning value under the reported and alternative attribution models."""
    study = Study(spark, source, destination, settings)
    return conversion.attribution_model_comparison(
        study.attributed_bids, study.outcomes, study.user_sources, settings
    )


def all_houses_clean_bids(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Write the deduplicated tracked bids for all houses, regardless of URL format."""
    study = Study(spark, source, destination, settings)
    bids = houses.deduplicate_all_houses_bids(
        study.sources["event_log"], study.houses, settings
    )
    return study.warehouse.replace(ALL_HOUSES_BIDS, bids)


def all_houses_funnel(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: Settings = PILOT,
) -> DataFrame:
    """Compare all houses on clicks, registrations and bids, and on the partner's share of them."""
    study = Study(spark, source, destination, settings)
    click_log = study.sources["click_log"]
    event_log = study.sources["event_log"]
    bids = houses.deduplicate_all_houses_bids(event_log, study.houses, settings)
    return houses.all_houses_funnel(click_log, event_log, bids, study.houses, settings)
