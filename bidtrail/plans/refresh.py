"""Write a study's tables layer by layer, with support for resuming an interrupted refresh."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from bidtrail.plans.study import Step, Study
from bidtrail.session import run_concurrently
from bidtrail.sources.csv import export_csv, load_csv
from bidtrail.sources.files import Folder
from bidtrail.sources.warehouse import Table

log = logging.getLogger(__name__)

# A layer is a sequence of stages. Steps in a stage depend only on earlier stages and are written concurrently.
Layer = Sequence[Sequence[Step]]

RAW: Layer = (
    (Study.houses,),
    (
        Study.clicks,
        Study.registrations,
        Study.tracked_bids,
        Study.listing_extracts,
        Study.lot_results,
        Study.ledger_bids,
    ),
)
PROCESSED: Layer = (
    (Study.listings, Study.lots),
    (Study.clean_bids,),
    (Study.lot_bids,),
    (Study.attributed_bids,),
    (Study.outcomes,),
)
ANALYTICS: Layer = (
    (Study.tiers,),
    (Study.tiered_bids, Study.tiered_outcomes, Study.uplift),
    (Study.funnel,),
)

_REFRESH_MARKERS_FOLDER = "refreshes"


def build_layer(study: Study, layer: Layer) -> None:
    """Rebuild and overwrite every table in a layer."""
    for stage in layer:
        _store_results(study, stage)


def build_missing(study: Study, *layers: Layer, **notes: Any) -> list[str]:
    """Build missing tables and rebuild all stages after them. Return the names of the reused tables.

    A table is reused only if it was committed with the study's settings and the metadata in ``notes``.
    """
    reused_tables, can_reuse = [], True
    for stage in (stage for layer in layers for stage in layer):
        pending_steps = [
            step for step in stage if not (can_reuse and study.is_stored(step, **notes))
        ]
        for table in (step.table for step in stage if step not in pending_steps):
            study.warehouse.renew_views(table)
            reused_tables.append(table.name)
        _store_results(study, pending_steps, **notes)
        can_reuse = not pending_steps
    return reused_tables


def refresh(
    study: Study, *, resume: bool = False, stop_after: Step | None = None
) -> list[str]:
    """Rebuild all three layers from the source tables. Return the names of the reused tables.

    Each refresh gets a sequential run id, recorded in the metadata of the tables it commits. With ``resume``, the
    latest run continues: tables it already committed are reused, while tables from earlier runs are rebuilt.
    """
    root_folder = Folder(study.spark, study.warehouse.root)
    run_id = len(root_folder.names(_REFRESH_MARKERS_FOLDER))
    if not (resume and run_id):
        run_id += 1
        root_folder.create_text(
            f"{_REFRESH_MARKERS_FOLDER}/{run_id:010d}", repr(study.settings)
        )
    stages = [*RAW, *PROCESSED, *ANALYTICS]
    if stop_after:
        stages = stages[: [stop_after in stage for stage in stages].index(True) + 1]
    return build_missing(study, stages, refresh=run_id)


def replace_stored_tables(study: Study, updated: Study) -> None:
    """Overwrite each stored table with its result from ``updated``, so all tables reflect the same data version."""
    for stage in (*RAW, *PROCESSED, *ANALYTICS):
        stored = [step for step in stage if study.is_stored(step)]
        run_concurrently(
            study.spark,
            *[
                partial(study.store, step, getattr(updated, step.attrname))
                for step in stored
            ],
        )


def load_through_csv(study: Study) -> None:
    """Export each raw table as CSV to a new folder under ``<destination>/exports``, then load it from those files."""
    export_dir = f"{study.warehouse.root}/exports/{uuid4().hex}"

    def export_and_load(step: Step) -> None:
        df = step.derive(study)
        path = f"{export_dir}/{step.table.name}"
        export_csv(df, path)
        study.store(step, load_csv(study.spark, path, df.schema), export=path)

    for stage in RAW:
        run_concurrently(
            study.spark, *[partial(export_and_load, step) for step in stage]
        )


def read_stored_tables(study: Study, *layers: Layer) -> dict[str, DataFrame]:
    """Read the given layers' tables from the destination, keyed by table name."""
    return {table.name: study.warehouse.read(table) for table in list_tables(*layers)}


def list_tables(*layers: Layer) -> list[Table]:
    """Return the given layers' tables in write order."""
    return [step.table for layer in layers for stage in layer for step in stage]


def _store_results(study: Study, steps: Sequence[Step], **notes: Any) -> None:
    run_concurrently(
        study.spark, *[partial(study.store, step, **notes) for step in steps]
    )
    for step in steps:
        log.info("stored %s in %s", step.table.name, study.warehouse.root)
