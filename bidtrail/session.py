"""Spark session helpers. The jobs run on any session; this module defines the recommended configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# The default INT96 timestamp encoding has no statistics, which prevents time filters from skipping row groups.
PARQUET_TIMESTAMP_OPTIONS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split partitions skewed by hot lot, user and session keys, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when one side's runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **PARQUET_TIMESTAMP_OPTIONS,
    # Parquet write throughput is only a few MB/s, so even small tables benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Every sort, hash table and broadcast starts by zeroing one memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # With artifact isolation, executors resolve each name in generated code through a remote class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # A refresh compiles more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options; ``options`` override them."""
    builder = SparkSession.builder.appName("bidtrail").config(
        map={**RECOMMENDED_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options within a ``with`` block, skipping any already set on the session."""
    added_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
