"""Count the rows that a block of code scans from files or shuffles, using Spark's event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from bidtrail.sources.scratch import new_scratch_path


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter of Parquet scan output rows by location, populated when the block exits."""
    counts: Counter[str] = Counter()
    with _capture_spark_events(spark) as events:
        yield counts
    locations = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _find_scans(event["sparkPlanInfo"])
    )
    for event in events:
        for metric in (
            event["Task Info"]["Accumulables"]
            if event["Event"] == "SparkListenerTaskEnd"
            else []
        ):
            if metric["ID"] in locations:
                counts[locations[metric["ID"]]] += int(metric["Update"])


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records written."""
    with _capture_spark_events(spark) as events:
        action()
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


@contextmanager
def _capture_spark_events(spark: SparkSession) -> Iterator[list[dict]]:
    log_dir = Path(new_scratch_path(spark, "events").removeprefix("file:"))
    context = spark._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    events: list[dict] = []
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "log").read_text().splitlines())


def _find_scans(node: dict) -> Iterator[tuple[int, str]]:
    if node["nodeName"].startswith("Scan parquet"):
        output_rows_metric = next(
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield output_rows_metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _find_scans(child)
