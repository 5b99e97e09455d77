"""Run streaming queries over all available data and write each micro-batch exactly once.

These queries use neither watermarks nor Spark's state store. Files may arrive in any order, so state could never be
evicted; instead, each micro-batch is aggregated and merged with the affected rows of a stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bidtrail.incremental.keyed_table import KeyedTable
from bidtrail.session import PARQUET_TIMESTAMP_OPTIONS, session_options
from bidtrail.sources.scratch import ScratchSpace
from bidtrail.sources.warehouse import Table, Warehouse


def run_available_now(
    warehouse: Warehouse, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named queries concurrently over all files that have arrived since their last run."""
    queries = []
    try:
        with session_options(warehouse.spark, PARQUET_TIMESTAMP_OPTIONS):
            for name, writer in writers.items():
                # Store checkpoints alongside the output so that the two stay in sync.
                checkpoint_path = f"{warehouse.root}/checkpoints/{name}"
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=checkpoint_path
                    )
                )
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int, ScratchSpace], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch, its ID and scratch space scoped to the call."""

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace() as scratch:
            process_batch(batch_df, batch_id, scratch)

    return stream_df.writeStream.foreachBatch(process_with_scratch)


def is_batch_written(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    """Return whether a previous attempt already committed this micro-batch to the table."""
    return warehouse.notes(table).get("batch", -1) >= batch_id


def append_batch_once(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently append a micro-batch with its ID in ``batch``; return its stored rows without that column."""
    if not is_batch_written(warehouse, table, batch_id):
        warehouse.append(
            table, batch_df.withColumn("batch", F.lit(batch_id)), batch=batch_id
        )
    manifest = warehouse.manifest(table)
    last_write_df = warehouse.read(
        table, replace(manifest, folders=manifest.folders[-1:])
    )
    return last_write_df.filter(F.col("batch") == batch_id).drop("batch")


def merge_batch_once(
    table: KeyedTable,
    batch_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Idempotently merge a micro-batch into the table's running totals.

    ``aggregate`` must reduce ``batch_df``, or any union of its own outputs, to one table row per key.
    """
    if is_batch_written(table.warehouse, table.table, batch_id):
        return
    with ScratchSpace() as scratch:
        totals_df = scratch.materialize(aggregate(batch_df), "batch-totals")
        if table.exists:
            totals_df = aggregate(
                totals_df.unionByName(table.read_among(totals_df.select(*table.keys)))
            )
        table.merge(totals_df, batch=batch_id)
