"""Incremental updates must match a full rebuild regardless of batching, replays or interruptions."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from bidtrail import PILOT, Study
from bidtrail.cli import all_jobs
from bidtrail.definitions import get_job_sql
from bidtrail.incremental import bids, jobs, listings, settlement
from bidtrail.incremental.keyed_table import KeyedTable
from bidtrail.incremental.pruning import build_proximity_filter
from bidtrail.plans.tables import TIERS, UPLIFT
from bidtrail.sources.warehouse import Table, Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.failures import stopping_at
from tests.frames import time_at, make_bid_event, create_df
from tests.tangled_tables import generate_edge_case_tables, write_rows, write_tables


def write_source_loaded_before(cutoff, folder):
    tables = generate_edge_case_tables(seed=1)
    tables["event_log"] = [row for row in tables["event_log"] if row[-1] < cutoff]
    return write_tables(tables, folder)


def test_keyed_table_upserts_and_deletes_across_compactions(spark, monkeypatch):
    monkeypatch.setattr("bidtrail.sources.warehouse.FOLDERS_PER_MERGE", 2)
    table = KeyedTable(Warehouse(spark), Table("letters", "", ("key",)), ["key"])
    changes = [
        ({1: "a", 2: "b", None: "n"}, []),
        ({1: "c"}, [2]),
        ({3: "d"}, [None]),
        ({2: "e"}, [9]),
        ({}, [1]),
    ]
    expected = {}
    for upserts, deletes in changes:
        keys_df = create_df(spark, "key INT", [(key,) for key in [*deletes, *upserts]])
        existing_df = table.read_among(keys_df) if table.exists else None
        table.exchange(
            existing_df,
            create_df(spark, "key INT, letter STRING", list(upserts.items())),
        )
        expected = {
            key: letter
            for key, letter in {**expected, **upserts}.items()
            if key not in deletes
        }
        assert_same_rows(table.read(), expected.items())
        assert len(table.warehouse.manifest(table.table).folders) < 3


def test_proximity_filter_covers_all_values_and_excludes_wide_gaps(spark):
    rng = random.Random(1)
    clustered = [
        None,
        *(
            centre + rng.randrange(1000)
            for centre in (-(10**7), 0, 10**8)
            for _ in range(300)
        ),
    ]
    sparse = [-(2**63), 2**63 - 1, *(rng.getrandbits(63) for _ in range(300))]
    for values, excluded in (
        (clustered, [(10**6,), (-(10**6),)]),
        (sparse, [(-(2**62),), (None,)]),
        ([], [(0,)]),
    ):
        included = [(value,) for value in values]
        condition = build_proximity_filter(
            "n", create_df(spark, "n BIGINT", included), reach=5
        )
        assert_same_rows(
            create_df(spark, "n BIGINT", included + excluded).filter(condition),
            included,
        )


STATEFUL_JOBS = [
    name
    for name, job in all_jobs().items()
    if job.__module__ == jobs.__name__ or "stream_" in name
]


@pytest.mark.parametrize("job", STATEFUL_JOBS)
def test_stateful_job_rejects_changed_settings(spark, tangled, tmp_path, job):
    Warehouse(spark, str(tmp_path)).pin_settings(job, PILOT.fingerprint)
    with pytest.raises(ValueError, match="other settings"):
        all_jobs()[job](
            spark, tangled, str(tmp_path), replace(PILOT, program_id="7002")
        )


def test_listing_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, tangled
):
    study = Study(spark, tangled)
    table = listings.get_listings_table(study.warehouse)
    early_df, late_df, archive_df = (
        study.listing_extracts.filter(condition)
        for condition in (
            "store = 'live' AND listing_id < 220",
            "store = 'live' AND listing_id >= 220",
            "store < 'l'",
        )
    )
    listings.upsert_listings(study.warehouse, late_df)
    before_df = table.read()
    with stopping_at(listings.CURRENT_LISTINGS, published=False):
        listings.upsert_listings(study.warehouse, archive_df)
    assert_same_rows(table.read(), before_df)

    listings.upsert_listings(study.warehouse, archive_df)
    listings.upsert_listings(study.warehouse, early_df)
    rows_written = study.warehouse.read(table.table).count()
    listings.upsert_listings(study.warehouse, late_df)
    assert study.warehouse.read(table.table).count() == rows_written
    assert_matches_sql(table.read(), get_job_sql("upsert_listings"), tangled)


def test_clean_bids_match_full_rebuild_after_every_load(spark, tangled, tmp_path):
    study = Study(spark, tangled)
    cutoffs = [
        datetime(2025, 1, 1),
        datetime(2025, 3, 10),
        datetime(2025, 11, 2, 9, 30),
        datetime(2027, 1, 1),
    ]
    loaded_at = F.col("loaded_at")
    for index, (start, end) in enumerate(
        zip([datetime(2000, 1, 1), *cutoffs], cutoffs)
    ):
        is_in_load = (loaded_at >= start.replace(tzinfo=UTC)) & (
            loaded_at < end.replace(tzinfo=UTC)
        )
        bids.apply_load(study, study.sources["event_log"].filter(is_in_load))
        stored_df = bids.get_clean_bids_table(study.warehouse).read()
        assert_matches_sql(
            stored_df,
            get_job_sql("clean_bids"),
            write_source_loaded_before(end, tmp_path / str(index)),
        )

    rows_written = study.warehouse.read(bids.CURRENT_CLEAN_BIDS).count()
    bids.apply_load(
        study,
        study.sources["event_log"].filter(loaded_at < cutoffs[1].replace(tzinfo=UTC)),
    )
    assert study.warehouse.read(bids.CURRENT_CLEAN_BIDS).count() == rows_written


def test_load_split_across_files_and_runs_loses_no_rows(spark, tmp_path):
    source = tmp_path / "source"
    destination = str(tmp_path / "tables")
    for name in ("houses", "categories", "listings_archive", "listings_live"):
        write_rows(name, [], source / f"{name}.parquet")
    files = [
        [(1, time_at(300))],
        [(2, time_at(300)), (3, time_at(600)), (4, time_at(0))],
    ]
    for index, events in enumerate(files):
        rows = [
            make_bid_event(lot_id, 100, loaded_at=loaded_at)
            for lot_id, loaded_at in events
        ]
        write_rows("event_log", rows, source / "event_log.parquet" / f"{index}.parquet")
        stored_df = jobs.incremental_clean_bids(
            spark, str(source), destination, load_boundaries=()
        )
        assert_matches_sql(stored_df, get_job_sql("clean_bids"), str(source))
    assert stored_df.count() == 4
    assert set(
        jobs.incremental_clean_bids(spark, str(source), destination).inputFiles()
    ) == set(stored_df.inputFiles())


@pytest.mark.parametrize(
    "stopped",
    [bids.CURRENT_CLEAN_BIDS, bids.BID_CANDIDATES],
    ids=lambda table: table.name,
)
def test_lower_lot_id_reassigns_backfilled_bids_and_restores_former_duplicates(
    spark, tmp_path, stopped
):
    events = [
        make_bid_event(None, 100, 0, label="vase", session_id=1),
        make_bid_event(9, 100, 5, label="vase", session_id=2),
        make_bid_event(None, 200, 9, label="vase", session_id=3),
        make_bid_event(
            7, 300, 20, label="vase", session_id=4, loaded_at=datetime(2025, 8, 1)
        ),
    ]
    source = write_tables({"event_log": events}, tmp_path / "source")
    destination = str(tmp_path / "tables")
    study = Study(spark, source, destination)
    bids.apply_load(study, study.sources["event_log"].filter("session_id < 4"))
    columns = ["lot_id", "amount", "session_id"]
    assert_same_rows(
        bids.get_clean_bids_table(study.warehouse).read().select(columns),
        [(9, 100, 1), (9, 200, 3)],
    )
    with stopping_at(stopped, published=False):
        bids.apply_load(study, study.sources["event_log"].filter("session_id = 4"))
    resumed_df = jobs.incremental_clean_bids(
        spark, source, destination, load_boundaries=()
    )
    assert_same_rows(
        resumed_df.select(columns), [(7, 100, 1), (9, 100, 2), (7, 200, 3), (7, 300, 4)]
    )


def test_only_reloaded_month_partition_is_overwritten(spark, sample):
    study = Study(spark, sample)
    settlement.initialize_settled_lots(study, date(2025, 12, 15))
    before_df = study.warehouse.read(settlement.SETTLED_LOTS)
    for _ in range(2):
        totals_df = jobs.replace_settlement_month(spark, sample, study.warehouse.root)
        assert_matches_sql(totals_df, get_job_sql("replace_settlement_month"), sample)
    after_df = study.warehouse.read(settlement.SETTLED_LOTS)
    assert_matches_sql(after_df, get_job_sql("normalize_amounts"), sample)
    assert before_df.count() < after_df.count()
    assert all(
        "=2025-12/" in path
        for path in set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    )
    with pytest.raises(ValueError, match="outside the period"):
        settlement.overwrite_month_partition(study, "2026-01", 3)


def test_restatement_lists_differences_between_two_rebuilds(spark, tangled, tmp_path):
    def query_reported_lots(source):
        statement = f"SELECT lot_id, month, user_source, uplift, price_tier FROM ({get_job_sql('price_uplift')})"
        return {
            row[:2]: row[2:]
            for row in connect_duckdb(source).sql(statement).fetchall()
            if row[1] < "2025-12"
        }

    old = query_reported_lots(
        write_source_loaded_before(datetime(2025, 12, 1), tmp_path / "earlier")
    )
    new = query_reported_lots(tangled)
    expected = []
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            old_new_pairs = zip(old.get(key, [None] * 3), new.get(key, [None] * 3))
            expected.append(
                (
                    *key,
                    change_type,
                    *(value for pair in old_new_pairs for value in pair),
                )
            )

    destination = str(tmp_path / "tables")
    assert expected
    Study(spark, str(tmp_path / "earlier"), destination).store(Study.tiers)
    assert_same_rows(
        jobs.attribution_restatement(spark, tangled, destination), expected
    )
    assert_matches_sql(
        Warehouse(spark, destination).read(UPLIFT), get_job_sql("price_uplift"), tangled
    )
    assert_matches_sql(
        Warehouse(spark, destination).read(TIERS), get_job_sql("price_tiers"), tangled
    )
    assert_same_rows(
        jobs.attribution_restatement(spark, tangled, destination), expected
    )
