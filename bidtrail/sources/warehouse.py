"""Versioned output tables, stored as Parquet folders and committed by writing a small manifest last.

Spark's overwrite mode deletes a table before writing the new data, so it cannot overwrite a table it is reading
from, and a failed job leaves nothing to read. Instead, every write goes to a new folder, and the latest
manifest lists the folders that make up the table::

    <root>/<table>/data/<write id>/part-*.parquet
    <root>/<table>/manifests/<version>.json

Each table supports one writer at a time. Nothing is deleted; ``unused_folders`` lists what a retention job can remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidtrail.sources.catalog import create_or_replace_view
from bidtrail.sources.files import Folder
from bidtrail.sources.scratch import PARQUET_CODEC, new_scratch_path

# Number of appended folders at one compaction level that are merged into a single folder at the next level.
FOLDERS_PER_MERGE = 8

_PUBLICATIONS = "publications"
_SETTINGS = "settings"


@dataclass(frozen=True)
class Table:
    """Name, description and physical layout of a warehouse table.

    Attributes:
        clustered_by: Clustering columns. Rows with equal values are co-located and each file is sorted by them. In
            an unpartitioned table, each file covers its own range of values, which enables data skipping.
        ordered_by: Global sort columns. Rows are sorted across all files, taken in file name order.
        divided_by: Partition column. Each value gets its own folder, which can be overwritten independently. Values
            must be plain words, numbers or dates that need no escaping in a path.
        arrives_in_ranges: Whether the input is already range-partitioned by the first clustering column
            and only needs sorting within partitions.
    """

    name: str
    description: str
    clustered_by: tuple[str, ...] = ()
    ordered_by: tuple[str, ...] = ()
    divided_by: str | None = None
    arrives_in_ranges: bool = False

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write ``rows`` in this table's layout, spreading skewed keys across multiple tasks."""
        sort_columns = self.ordered_by or self.clustered_by
        if self.divided_by:
            # Partition by a copy of the column so the original stays in the files and each folder is self-contained.
            rows = (
                rows.hint("rebalance", *sort_columns) if sort_columns else rows
            ).withColumn("division", F.col(self.divided_by))
            writer = rows.sortWithinPartitions(
                "division", *sort_columns
            ).write.partitionBy("division")
        elif sort_columns:
            # Salting with the input partition id splits even identical rows and, unlike a random salt, is retry-safe.
            partitioned_df = (
                rows
                if self.arrives_in_ranges
                else rows.repartitionByRange(*sort_columns, F.spark_partition_id())
            )
            writer = partitioned_df.sortWithinPartitions(*sort_columns).write
        else:
            writer = rows.write
        writer.parquet(folder, compression=PARQUET_CODEC)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one committed table version. The writing job can record its progress in ``notes``."""

    version: int
    description: str
    clustered_by: list[str]
    ordered_by: list[str]
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]


class Warehouse:
    """Versioned tables under one root folder. Without a ``root``, they are deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "tables")).rstrip("/")
        self._files = Folder(spark, self.root)

    def manifest(self, table: Table) -> Manifest | None:
        """Return the table's latest manifest, or None if nothing has been committed."""
        manifest_files = self._files.names(f"{table.name}/manifests")
        if not manifest_files:
            return None
        return Manifest(
            **json.loads(
                self._files.read_text(f"{table.name}/manifests/{manifest_files[-1]}")
            )
        )

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the notes of the latest commit, or an empty dict if nothing has been committed."""
        manifest = self.manifest(table)
        return manifest.notes if manifest else {}

    def read(self, table: Table, manifest: Manifest | None = None) -> DataFrame:
        """Read a snapshot of the table at the latest or the given version. Later writes do not affect it."""
        manifest = manifest or self._required_manifest(table)
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *self._paths(table, manifest)
        )

    def replace(self, table: Table, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from the table itself, and return the new snapshot."""
        return self.read(
            table, self._commit(table, self.manifest(table), rows, [], notes)
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **notes: Any,
    ) -> None:
        """Append ``rows`` to an unpartitioned table, creating it if needed. The new rows end up in its last folder.

        Every 8th append also compacts the folders of the previous 7, every 64th those of the previous 63, and so on.
        Folder count and write amplification therefore grow logarithmically with the number of appends.
        ``compact_fn`` is applied during compaction and may drop superseded rows.
        """
        current = self.manifest(table)
        retained_folders, count = (
            (current.folders, current.version + 1) if current else ([], 1)
        )
        while count % FOLDERS_PER_MERGE == 0:
            retained_folders = retained_folders[: 1 - FOLDERS_PER_MERGE]
            count = count // FOLDERS_PER_MERGE
        if current and retained_folders != current.folders:
            rows = compact_fn(
                self.read(
                    table,
                    replace(current, folders=current.folders[len(retained_folders) :]),
                ).unionByName(rows)
            )
        self._commit(table, current, rows, retained_folders, notes)

    def replace_division(
        self, table: Table, value: str | int, rows: DataFrame, **notes: Any
    ) -> None:
        """Overwrite the partition where ``table.divided_by`` equals ``value``, leaving other partitions untouched."""
        current = self.manifest(table)
        retained_folders = (
            [
                folder
                for folder in current.folders
                if not folder.endswith(f"/division={value}")
            ]
            if current
            else []
        )
        self._commit(
            table,
            current,
            rows.filter(F.col(table.divided_by) == value),
            retained_folders,
            notes,
        )

    def pin_settings(self, job: str, fingerprint: str) -> None:
        """Record an incremental job's settings on its first run, and raise if a later run uses different ones."""
        if job not in self._files.names(_SETTINGS):
            self._files.create_text(f"{_SETTINGS}/{job}", fingerprint)
        elif (pinned := self._files.read_text(f"{_SETTINGS}/{job}")) != fingerprint:
            raise ValueError(
                f"{job} was started in {self.root} with other settings; use a new destination or {pinned}"
            )

    def publish(self, tables: Sequence[Table], database: str) -> None:
        """Register the tables as SQL views in a catalog database, immediately or on their first commit.

        The registration is persisted in the warehouse, so every later write by any job refreshes the table's view.
        """
        if unpublished_names := [
            table.name for table in tables if database not in self._databases(table)
        ]:
            self._files.create_text(
                f"{_PUBLICATIONS}/{uuid4().hex}.json",
                json.dumps([database, unpublished_names]),
            )
        for table in tables:
            self.renew_views(table)

    def renew_views(self, table: Table) -> None:
        """Point the table's views at its latest version. They are only stale if a job stopped right after a commit."""
        databases = self._databases(table)
        if databases and (manifest := self.manifest(table)):
            schema = StructType.fromJson(manifest.schema)
            paths = self._paths(table, manifest)
            for database in databases:
                location = f"{self._files.uri}/catalog"
                create_or_replace_view(
                    self.spark,
                    database,
                    location,
                    table.name,
                    manifest.description,
                    schema,
                    paths,
                )

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders of superseded and uncommitted writes. They are safe to delete while no job uses the table.

        The table's views are refreshed first, so that none of them references these folders.
        """
        self.renew_views(table)
        manifest = self.manifest(table)
        active_write_ids = (
            {folder.partition("/")[0] for folder in manifest.folders}
            if manifest
            else set()
        )
        write_ids = self._files.names(f"{table.name}/data")
        return [
            f"{self.root}/{table.name}/data/{write_id}"
            for write_id in write_ids
            if write_id not in active_write_ids
        ]

    def _commit(
        self,
        table: Table,
        current: Manifest | None,
        rows: DataFrame,
        retained_folders: list[str],
        notes: dict[str, Any],
    ) -> Manifest:
        manifest = Manifest(
            version=current.version + 1 if current else 1,
            description=table.description,
            clustered_by=list(table.clustered_by),
            ordered_by=list(table.ordered_by),
            schema=rows.schema.jsonValue(),
            folders=retained_folders + self._write(table, rows),
            notes=notes,
        )
        manifest_path = f"{table.name}/manifests/{manifest.version:010d}.json"
        self._files.create_text(manifest_path, json.dumps(asdict(manifest), indent=1))
        self.renew_views(table)
        return manifest

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        write_id = uuid4().hex
        folder = f"{table.name}/data/{write_id}"
        table.write(rows, f"{self.root}/{folder}")
        return (
            [f"{write_id}/{name}" for name in self._files.names(folder)]
            if table.divided_by
            else [write_id]
        )

    def _databases(self, table: Table) -> set[str]:
        publications = (
            self._files.read_text(f"{_PUBLICATIONS}/{name}")
            for name in self._files.names(_PUBLICATIONS)
        )
        return {
            database
            for database, table_names in map(json.loads, publications)
            if table.name in table_names
        }

    def _required_manifest(self, table: Table) -> Manifest:
        manifest = self.manifest(table)
        if manifest is None:
            raise FileNotFoundError(f"{self.root} holds no finished table {table.name}")
        return manifest

    def _paths(self, table: Table, manifest: Manifest) -> list[str]:
        root = self._files.uri
        return [f"{root}/{table.name}/data/{folder}" for folder in manifest.folders]
