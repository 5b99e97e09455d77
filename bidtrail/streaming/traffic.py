"""Windowed aggregations of tracker traffic: hourly counts, visits and click bursts.

Lateness is determined from each row's own ``ts`` and ``loaded_at``, never from previously received data, so the
results are independent of batch size and file arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.terms import is_partner, is_placed_bid, is_registration
from bidtrail.incremental.keyed_table import KeyedTable
from bidtrail.incremental.pruning import build_overlap_filter
from bidtrail.operators.keyed import lookup_join, union_by_name
from bidtrail.settings import Settings
from bidtrail.sources.scratch import ScratchSpace
from bidtrail.sources.warehouse import Table, Warehouse
from bidtrail.streaming.runner import (
    append_batch_once,
    run_available_now,
    merge_batch_once,
    is_batch_written,
    build_foreach_batch_writer,
)

ALLOWED_DELAY_HOURS = 48
VISIT_GAP_SECONDS = 30 * 60
BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_CLICKS = 30

HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    "Clicks, registrations and bids per program and hour",
    ("hour_start",),
)
LATE_TRAFFIC = "late_traffic"
VISITS = Table(
    "visits", "Each browser's runs of events without a long pause", ("first_ts",)
)
CLICK_WINDOWS = Table(
    "click_windows",
    "The clicks so far of each address in each window",
    ("window_start",),
)
BURST_ALERTS = Table(
    "burst_alerts", "Each burst once, as it stood when it was first noticed"
)

_SESSION_KEY = ["program_id", "session_id"]


def is_on_time() -> Column:
    """Return whether the row was loaded at or after its event time and within the allowed delay."""
    # Avoid interval arithmetic: it counts days in the session time zone, where a day can have 23 or 25 hours.
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("ts")
    return delay_micros.between(0, ALLOWED_DELAY_HOURS * 3_600 * 1_000_000)


def update_hourly_traffic(
    warehouse: Warehouse, clicks_df: DataFrame, events_df: DataFrame, settings: Settings
) -> DataFrame:
    """Update the hourly counts from both logs, route rows that are not on time to a separate sink, and return all hours."""
    event_kind = F.when(is_placed_bid(), "bid").when(is_registration(), "registration")
    traffic_df = union_by_name(
        clicks_df.withColumn("kind", F.lit("click")),
        events_df.withColumn("kind", event_kind),
    )
    traffic_df = traffic_df.dropna(subset=["program_id", "ts", "kind"])
    metric_conditions = {
        "clicks": F.col("kind") == "click",
        "registrations": F.col("kind") == "registration",
        "bids": F.col("kind") == "bid",
        "partner_bids": (F.col("kind") == "bid") & is_partner("source", settings),
    }
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("ts") / 3_600) * 3_600
    ).alias("hour_start")
    indicator_cols = [
        _indicator(condition).alias(name)
        for name, condition in metric_conditions.items()
    ]
    hourly_table = KeyedTable(warehouse, HOURLY_TRAFFIC, ["program_id", "hour_start"])

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*hourly_table.keys).agg(
            *[F.sum(name).alias(name) for name in metric_conditions]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_once(hourly_table, batch_df, sum_metrics, batch_id)

    on_time_df = traffic_df.filter(is_on_time()).select(
        "program_id", hour_start, *indicator_cols
    )
    late_df = traffic_df.filter(~is_on_time())
    writers = {
        HOURLY_TRAFFIC.name: on_time_df.writeStream.foreachBatch(process_batch),
        LATE_TRAFFIC: late_df.writeStream.format("parquet").option(
            "path", f"{warehouse.root}/{LATE_TRAFFIC}"
        ),
    }
    run_available_now(warehouse, writers)
    return hourly_table.read()


def update_visits(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Sessionize new events by extending, merging or inserting stored visits, and return all visits."""
    visits_table = KeyedTable(warehouse, VISITS, [*_SESSION_KEY, "first_ts"])
    valid_df = events_df.dropna(subset=_SESSION_KEY).filter(is_on_time())
    single_event_visits_df = valid_df.select(
        *_SESSION_KEY,
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("event_count"),
        _indicator(is_placed_bid()).alias("bids"),
        _indicator(is_registration()).alias("registrations"),
        F.when(F.col("source").isNotNull(), F.struct("ts", "source")).alias("entry"),
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        if is_batch_written(warehouse, VISITS, batch_id):
            return
        # Events in the same half hour belong to one visit, so pre-aggregating leaves at most 48 rows per browser per day.
        half_hour_bucket = F.floor(F.unix_seconds("first_ts") / VISIT_GAP_SECONDS)
        parts_df = scratch.materialize(
            _aggregate_visit_parts(batch_df.withColumn("visit", half_hour_bucket)),
            "visit-parts",
        )
        existing_df = None
        if visits_table.exists:
            # Visits only grow, so if the filter matches one version of a visit, it also matches all later versions.
            overlap_filter = build_overlap_filter(
                "first_ts",
                "last_ts",
                parts_df.select("first_ts", "last_ts"),
                VISIT_GAP_SECONDS,
            )
            existing_df = lookup_join(
                visits_table.read(overlap_filter),
                parts_df.select(*_SESSION_KEY).distinct(),
                _SESSION_KEY,
                "left_semi",
            )
            parts_df = parts_df.unionByName(existing_df)
        visits_table.exchange(existing_df, _merge_visits(parts_df), batch=batch_id)

    run_available_now(
        warehouse,
        {
            VISITS.name: build_foreach_batch_writer(
                single_event_visits_df, process_batch
            )
        },
    )
    return (
        visits_table.read()
        .withColumn("entry_source", F.col("entry.source"))
        .drop("entry")
    )


def update_click_bursts(warehouse: Warehouse, clicks_df: DataFrame) -> DataFrame:
    """Update click counts per IP and window, alert once when a count reaches the threshold, and return all bursts."""
    windows_table = KeyedTable(warehouse, CLICK_WINDOWS, ["client_ip", "window_start"])
    valid_df = (
        clicks_df.filter("client_ip IS NOT NULL")
        .filter(is_on_time())
        .select("client_ip", "ts")
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        if is_batch_written(warehouse, CLICK_WINDOWS, batch_id):
            return
        counts_df = (
            batch_df.groupBy(
                "client_ip",
                F.window("ts", BURST_WINDOW, BURST_SLIDE).alias("window_start"),
            )
            .agg(
                F.count("*").alias("clicks"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            .withColumns(
                {"window_start": F.col("window_start.start"), "earlier": F.lit(0)}
            )
        )
        counts_df = scratch.materialize(counts_df, "click-counts")
        if windows_table.exists:
            existing_df = windows_table.read_among(
                counts_df.select(*windows_table.keys)
            ).withColumn("earlier", F.col("clicks"))
            agg_funcs = {
                "clicks": F.sum,
                "first_ts": F.min,
                "last_ts": F.max,
                "earlier": F.sum,
            }
            counts_df = (
                union_by_name(counts_df, existing_df)
                .groupBy(*windows_table.keys)
                .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
            )
        new_bursts_df = counts_df.filter(
            (F.col("earlier") < BURST_CLICKS) & (F.col("clicks") >= BURST_CLICKS)
        )
        append_batch_once(
            warehouse, BURST_ALERTS, new_bursts_df.drop("earlier"), batch_id
        )
        windows_table.merge(counts_df.drop("earlier"), batch=batch_id)

    run_available_now(
        warehouse,
        {CLICK_WINDOWS.name: build_foreach_batch_writer(valid_df, process_batch)},
    )
    # Counts only increase, so the many rows below the threshold can be filtered out before resolving row versions.
    return windows_table.read(F.col("clicks") >= BURST_CLICKS)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _aggregate_visit_parts(parts_df: DataFrame) -> DataFrame:
    """Aggregate partial visits into one row per session key and ``visit``."""
    sum_cols = [
        F.sum(name).alias(name) for name in ("event_count", "bids", "registrations")
    ]
    time_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    return (
        parts_df.groupBy(*_SESSION_KEY, "visit")
        .agg(*time_bounds, *sum_cols, F.min("entry").alias("entry"))
        .drop("visit")
    )


def _merge_visits(parts_df: DataFrame) -> DataFrame:
    """Merge partial visits that overlap or are at most ``VISIT_GAP_SECONDS`` apart."""
    window_spec = Window.partitionBy(*_SESSION_KEY).orderBy("first_ts")
    max_previous_ts = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = (
        F.unix_micros("first_ts") - F.unix_micros(max_previous_ts)
        > VISIT_GAP_SECONDS * 1_000_000
    )
    return _aggregate_visit_parts(
        parts_df.withColumn("is_new", is_new_visit).withColumn(
            "visit", F.count_if("is_new").over(window_spec)
        )
    )
