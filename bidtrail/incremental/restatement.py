"""Identify previously reported lots that changed after new tracker events arrived.

A new event can affect any historical lot, because source votes and tier thresholds depend on the full history. The
uplift is therefore fully recomputed and compared with the stored table.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.times import in_time_range
from bidtrail.plans import refresh
from bidtrail.plans.study import Study
from bidtrail.plans.tables import UPLIFT
from bidtrail.session import run_concurrently
from bidtrail.sources.scratch import materialize
from bidtrail.sources.warehouse import Table

RESTATEMENTS = Table(
    "attribution_restatement",
    "Reported lots whose attribution changed, by the version of the uplift table that each update replaced",
    divided_by="run",
)

_COMPARED_COLUMNS = ["user_source", "uplift", "price_tier"]
# Columns that can be dropped from each intermediate result without affecting the uplift.
_DESCRIPTIVE_COLUMNS = {
    Study.ledger_bids: ("auction_id", "end_date"),
    Study.lots: (
        "auction_id",
        "start_date",
        "end_date",
        "lot_end_date",
        "ledger_category",
    ),
    Study.clean_bids: ("category_name",),
    Study.filled_bids: (
        "url",
        "house_id",
        "is_client",
        "currency",
        "bid_type",
        "has_ledger_match",
    ),
}


def build_studies_as_of(study: Study, *cutoff_dates: date | None) -> list[Study]:
    """Recompute the study through its uplift for each cutoff date, using only events loaded before that date.

    A cutoff of None includes all events. The ledger is the same for every cutoff and is extracted once.
    """
    tables = refresh.list_tables(refresh.RAW, refresh.PROCESSED, refresh.ANALYTICS)
    has_other_tables = any(
        study.warehouse.manifest(table) for table in tables if table != UPLIFT
    )
    options = {
        "settings": study.settings,
        "omitted": () if has_other_tables else _DESCRIPTIVE_COLUMNS,
    }
    base_study = Study(study.spark, study.sources, **options)
    lots, ledger_bids = run_concurrently(
        study.spark, lambda: base_study.lots, lambda: base_study.ledger_bids
    )

    def build_snapshot(cutoff_date: date | None) -> Study:
        events = study.sources["event_log"].filter(
            in_time_range("loaded_at", None, cutoff_date)
        )
        snapshot = Study(
            study.spark, ChainMap({"event_log": events}, study.sources), **options
        )
        snapshot.lots, snapshot.ledger_bids = lots, ledger_bids
        snapshot.uplift = materialize(snapshot.uplift, "uplift")
        return snapshot

    return run_concurrently(
        study.spark,
        *[partial(build_snapshot, cutoff_date) for cutoff_date in cutoff_dates],
    )


def restate(study: Study, latest_study: Study, first_open_month: str) -> DataFrame:
    """Refresh the stored tables from ``latest_study`` and log the changes to months before ``first_open_month``.

    Returns the restatements from the most recent run that changed any lot, so a rerun returns the same result.
    """
    warehouse = study.warehouse
    old_manifest = warehouse.manifest(UPLIFT)
    changes = materialize(
        diff_uplift(warehouse.read(UPLIFT, old_manifest), latest_study.uplift),
        "changes",
    )
    # Write the restatements first: if the job fails before the refresh, a retry can still diff against the old table.
    if warehouse.manifest(RESTATEMENTS) is None or not changes.isEmpty():
        restatements = changes.filter(F.col("month") < first_open_month).withColumn(
            "run", F.lit(old_manifest.version)
        )
        warehouse.replace_division(
            RESTATEMENTS, old_manifest.version, restatements, run=old_manifest.version
        )
    refresh.replace_stored_tables(study, latest_study)
    return (
        warehouse.read(RESTATEMENTS)
        .filter(F.col("run") == warehouse.notes(RESTATEMENTS)["run"])
        .drop("run")
    )


def diff_uplift(old_uplift: DataFrame, new_uplift: DataFrame) -> DataFrame:
    """Return the lots that were ``added`` or ``removed``, or whose winning source, uplift or tier ``changed``."""

    def select_for_diff(uplift: DataFrame, side: str) -> DataFrame:
        return uplift.select(
            "lot_id",
            F.col("month").alias(f"{side}_month"),
            F.struct(_COMPARED_COLUMNS).alias(side),
        )

    return (
        select_for_diff(old_uplift, "old")
        .join(select_for_diff(new_uplift, "new"), "lot_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "lot_id",
            "coalesce(old_month, new_month) AS month",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *[
                f"{side}.{column} AS {side}_{column}"
                for column in _COMPARED_COLUMNS
                for side in ("old", "new")
            ],
        )
    )
