"""Detect listings changed or lost in the migration from the archived to the live catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.times import start_of_day
from bidtrail.settings import Settings

_COMPARED_COLUMNS = ["title", "url", "house_id", "category_id", "created"]


def catalogue_migration_diff(
    archive_df: DataFrame, live_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compare the archived and live catalogues and count listings by house and match status.

    A listing is ``missed`` if it passes neither cutover filter: created before it (archive) or on or after it (live).
    """
    joined_df = archive_df.select(
        "listing_id", F.struct(*_COMPARED_COLUMNS).alias("archived")
    ).join(
        live_df.select("listing_id", F.struct(*_COMPARED_COLUMNS).alias("live")),
        "listing_id",
        "full",
    )
    status = (
        F.when(F.expr("live IS NULL"), "archive_only")
        .when(F.expr("archived IS NULL"), "live_only")
        .when(F.expr("archived = live"), "same")
        .otherwise("changed")
    )
    cutover = start_of_day(settings.catalogue_cutover)
    is_extracted = (F.col("archived.created") < cutover) | (
        F.col("live.created") >= cutover
    )
    return joined_df.groupBy(
        F.expr("coalesce(live, archived).house_id AS house_id"), status.alias("status")
    ).agg(
        F.count("*").alias("listings"),
        (F.count("*") - F.count_if(is_extracted)).alias("missed"),
    )
