"""Lot results partitioned by settlement month, so a corrected month can be overwritten independently."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.numbers import sum_or_zero
from bidtrail.plans.study import Study
from bidtrail.settings import add_months, parse_month_start
from bidtrail.sources.warehouse import Table, Warehouse

SETTLED_LOTS = Table(
    "settled_lots", "Lot results by the month they are settled in", divided_by="month"
)
FIRST_LOAD = 1


def initialize_settled_lots(study: Study, cutoff_date: date) -> None:
    """Initialize the table with lots from auctions in the study period that ended before ``cutoff_date``."""
    study.warehouse.replace(
        SETTLED_LOTS,
        _extract_lots_ending_between(study, study.settings.period_start, cutoff_date),
        reloads={},
    )


def overwrite_month_partition(study: Study, month: str, load_no: int) -> None:
    """Re-extract one month of the study period and overwrite its partition, leaving other partitions untouched."""
    if month not in study.settings.months:
        raise ValueError(f"{month} lies outside the period")
    month_start = parse_month_start(month)
    lots = _extract_lots_ending_between(study, month_start, add_months(month_start, 1))
    reloads = {**study.warehouse.notes(SETTLED_LOTS).get("reloads", {}), month: load_no}
    study.warehouse.replace_division(SETTLED_LOTS, month, lots, reloads=reloads)


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the lot count, sold lot count, total hammer value and load number for each stored month."""
    load_no = F.lit(FIRST_LOAD)
    for month, reload_no in warehouse.notes(SETTLED_LOTS)["reloads"].items():
        load_no = F.when(F.col("month") == month, reload_no).otherwise(load_no)
    return (
        warehouse.read(SETTLED_LOTS)
        .groupBy("month", load_no.alias("load_no"))
        .agg(
            F.count("*").alias("lots"),
            F.count("hammer_price").alias("sold_lots"),
            sum_or_zero("hammer_price").alias("hammer_value"),
        )
    )


def _extract_lots_ending_between(study: Study, start: date, end: date) -> DataFrame:
    """Extract lots directly from the ledger, since a stored extract would not include the corrections."""
    settings = study.settings
    range_settings = replace(
        settings,
        period_start=max(start, settings.period_start),
        period_end=min(end, settings.period_end),
    )
    return Study.lots.derive(Study(study.spark, study.sources, settings=range_settings))
