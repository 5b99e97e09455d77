"""Upserts and deletes on a Parquet table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.incremental.pruning import build_proximity_filter
from bidtrail.operators.keyed import first_per_key, lookup_join, union_by_name
from bidtrail.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: changes are appended, and the latest change for each key is its current row.

    Writes are atomic and contain only the changed rows. The first clustering column should be an integer or
    timestamp key, so that key lookups skip most files.
    """

    warehouse: Warehouse
    table: Table
    keys: Sequence[str]

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.warehouse.manifest(self.table) is not None

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``predicate``.

        The filter runs before deduplication, so if it matches one version of a key, it must match all later ones.
        """
        manifest = self.warehouse.manifest(self.table)
        changes = self.warehouse.read(self.table, manifest)
        if predicate is not None:
            changes = changes.filter(predicate)
        if len(manifest.folders) > 1:
            changes = self._latest(changes)
        return changes.filter("NOT _deleted").drop("_version", "_deleted")

    def read_among(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the current rows that match a row in ``lookup_keys``.

        ``lookup_keys`` holds a subset of the key columns and must include the first clustering column.
        """
        cluster_col = self.table.clustered_by[0]
        candidate_rows = self.read(
            build_proximity_filter(cluster_col, lookup_keys.select(cluster_col))
        )
        return lookup_join(
            candidate_rows,
            lookup_keys.distinct(),
            lookup_keys.columns,
            "left_semi",
            nulls_match=True,
        )

    def merge(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert ``rows``, which must contain at most one row per key."""
        self._append(rows.withColumn("_deleted", F.lit(False)), notes)

    def exchange(
        self, old_rows: DataFrame | None, new_rows: DataFrame, **notes: Any
    ) -> None:
        """Replace ``old_rows``, a subset of the current rows, with ``new_rows``. Only the differences are written."""
        if old_rows is None:
            self.merge(new_rows, **notes)
            return
        combined = union_by_name(
            new_rows.withColumn("_deleted", F.lit(False)),
            old_rows.withColumn("_deleted", F.lit(True)),
        )
        row_struct = F.struct(*new_rows.columns)
        changes = combined.groupBy(*self.keys).agg(
            F.min_by(row_struct, "_deleted").alias("_row"),
            F.min("_deleted").alias("_deleted"),
            ((F.count("*") == 1) | (F.min(row_struct) != F.max(row_struct))).alias(
                "_differs"
            ),
        )
        self._append(changes.filter("_differs").select("_row.*", "_deleted"), notes)

    def _append(self, changes: DataFrame, notes: dict[str, Any]) -> None:
        manifest = self.warehouse.manifest(self.table)
        versioned_changes = changes.withColumn(
            "_version", F.lit(manifest.version + 1 if manifest else 1)
        )
        self.warehouse.append(self.table, versioned_changes, self._latest, **notes)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.keys, [F.desc("_version")])
