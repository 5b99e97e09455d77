"""Run the full pipeline for multiple auction houses, each with its own ledger.

Lot, user and bid ids are only unique within a ledger, so each house runs as a separate study, stored under
``<destination>/programs/<program>``. This isolates each house's data, and rerunning one house does not modify the
files of the others.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.terms import is_bid_event, is_registration
from bidtrail.operators.keyed import union_by_name
from bidtrail.plans.refresh import refresh
from bidtrail.plans.study import Study
from bidtrail.session import run_concurrently
from bidtrail.settings import Settings
from bidtrail.sources.files import Folder
from bidtrail.sources.parquet import Source, get_source_tables
from bidtrail.sources.schemas import LEDGER_TABLES
from bidtrail.sources.scratch import PARQUET_CODEC, new_scratch_path
from bidtrail.sources.warehouse import Table, Warehouse

_PROGRAMS = "programs"


@dataclass(frozen=True)
class House:
    """An auction house's ledger source and settings, including its program, lot id rule and excluded months."""

    settings: Settings
    ledger: Source


def refresh_houses(
    spark: SparkSession, source: Source, destination: str, houses: Sequence[House]
) -> None:
    """Rebuild all tables for the given houses from their ledgers and the logs and catalogues in ``source``."""
    programs = [house.settings.program_id for house in houses]
    if len(set(programs)) < len(programs):
        raise ValueError("each program may be given only once")
    shared_tables = get_source_tables(spark, source)
    if len(houses) > 1:
        events_df = shared_tables["event_log"].filter(
            is_bid_event() | is_registration()
        )
        logs = {"event_log": events_df, "click_log": shared_tables["click_log"]}
        partitioned = run_concurrently(
            spark,
            *[partial(_partition_by_program, log, programs) for log in logs.values()],
        )
        shared_tables = ChainMap(dict(zip(logs, partitioned)), shared_tables)

    def refresh_house(house: House) -> None:
        ledger_tables = get_source_tables(spark, house.ledger)
        sources = ChainMap(
            {name: ledger_tables[name] for name in LEDGER_TABLES}, shared_tables
        )
        refresh(
            Study(
                spark,
                sources,
                get_house_folder(destination, house.settings.program_id),
                house.settings,
            )
        )

    run_concurrently(spark, *[partial(refresh_house, house) for house in houses])


def get_house_folder(destination: str, program_id: str) -> str:
    """Return a house's output path, which any single-house job can use as its destination."""
    return f"{destination}/{_PROGRAMS}/id-{quote(program_id, safe='')}"


def read_all_houses(spark: SparkSession, destination: str, table: Table) -> DataFrame:
    """Union a table across all houses that have it, adding ``program_id``. Filtering on it prunes the other houses."""
    house_dfs = []
    for folder_name in Folder(spark, destination).names(_PROGRAMS):
        program_id = unquote(folder_name.removeprefix("id-"))
        warehouse = Warehouse(spark, get_house_folder(destination, program_id))
        if manifest := warehouse.manifest(table):
            df = warehouse.read(table, manifest)
            if "program_id" in df.columns:
                df = df.filter(F.col("program_id") == program_id).drop("program_id")
            house_dfs.append(df.select(F.lit(program_id).alias("program_id"), "*"))
    if not house_dfs:
        raise FileNotFoundError(
            f"no house in {destination} has a finished table {table.name}"
        )
    return union_by_name(*house_dfs)


def _partition_by_program(log: DataFrame, programs: Sequence[str]) -> DataFrame:
    """Stage the given programs' rows partitioned by ``program_id`` to avoid a full log scan per house."""
    spark = log.sparkSession
    path = new_scratch_path(spark, "log-by-program")
    filtered_df = log.filter(F.col("program_id").isin(*programs))
    filtered_df.write.partitionBy("program_id").parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(log.schema).parquet(path)
