"""Route incoming tracker events for all houses into bid, registration and rejected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import parse_integer
from bidtrail.functions.terms import is_placed_bid, is_registration
from bidtrail.functions.times import month_of
from bidtrail.quality.tracker import flag_known_programs
from bidtrail.sources.warehouse import Warehouse
from bidtrail.streaming.runner import run_available_now

ROUTED_EVENTS = "routed_events"


def route_events(events: DataFrame, houses: DataFrame) -> DataFrame:
    """Add a ``route`` to each event and an ``amount`` to each bid, dropping events that match no route."""
    route = (
        F.when(F.expr("ts IS NULL OR is_known IS NULL"), "rejected")
        .when(is_placed_bid(), "bid")
        .when(is_registration(), "registration")
    )
    amount = F.when(route == "bid", parse_integer(F.col("value")))
    routed_events = flag_known_programs(events, houses).withColumns(
        {"amount": amount, "route": route}
    )
    return routed_events.filter("route IS NOT NULL").drop("is_known")


def ingest_events(
    warehouse: Warehouse, events: DataFrame, houses: DataFrame
) -> DataFrame:
    """Append new events to a Parquet sink partitioned by route, and return all events ingested so far."""
    output_path = f"{warehouse.root}/{ROUTED_EVENTS}"
    routed_events = route_events(events, houses)
    writer = (
        routed_events.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output_path)
    )
    run_available_now(warehouse, {ROUTED_EVENTS: writer})
    return warehouse.spark.read.schema(routed_events.schema).parquet(output_path)


def compute_route_totals(routed_events: DataFrame) -> DataFrame:
    """Count rows and sum bid amounts per route, program and month."""
    return routed_events.groupBy(
        "route", "program_id", month_of("ts").alias("month")
    ).agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount_sum"))
