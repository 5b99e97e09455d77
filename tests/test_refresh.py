"""Tests for rerunning, interrupting and resuming a refresh."""

import random
from dataclasses import replace
from datetime import date

import pytest

from bidtrail import PILOT, Study
from bidtrail.definitions import get_job_sql
from bidtrail.operators import outcomes
from bidtrail.plans import jobs, refresh
from bidtrail.plans.refresh import ANALYTICS, PROCESSED, RAW
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.tangled_tables import generate_edge_case_tables, write_tables


def assert_tables_match_definitions(study, source):
    tables = refresh.read_stored_tables(study, RAW, PROCESSED, ANALYTICS)
    assert len(tables) == 18
    for name, df in tables.items():
        assert_matches_sql(
            df, "FROM houses" if name == "houses" else get_job_sql(name), source
        )


def test_rerun_on_reordered_input_overwrites_tables_with_identical_rows(
    spark, tangled, tmp_path
):
    rng = random.Random(1)
    destination = str(tmp_path / "tables")
    shuffled = {
        name: rng.sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    initial_df = jobs.full_refresh(spark, tangled, destination)
    rerun_df = jobs.full_refresh(
        spark, write_tables(shuffled, tmp_path / "shuffled"), destination
    )
    assert initial_df.inputFiles() != rerun_df.inputFiles()
    assert collect_sorted_rows(initial_df) == collect_sorted_rows(rerun_df)
    assert_tables_match_definitions(Study(spark, tangled, destination), tangled)


def test_resume_reuses_only_tables_from_interrupted_refresh(
    spark, tangled, tmp_path, monkeypatch
):
    destination = str(tmp_path / "tables")
    jobs.full_refresh(
        spark,
        write_tables(generate_edge_case_tables(seed=2), tmp_path / "earlier"),
        destination,
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(
            outcomes,
            "add_commissions",
            lambda df, _: df.filter("lot_id < 50 OR raise_error('lost')"),
        )
        jobs.full_refresh(spark, tangled, destination)

    report = jobs.resume_refresh(spark, tangled, destination).collect()
    reused = {row.table_name for row in report if row.reused}
    assert len(report) == 11
    assert reused == {
        "merge_listings",
        "clean_bids",
        "normalize_amounts",
        "attach_bids",
        "attributed_bids",
    }
    assert_tables_match_definitions(Study(spark, tangled, destination), tangled)


def test_downstream_layers_read_stored_tables_instead_of_source(
    spark, tangled, tmp_path
):
    destination = str(tmp_path / "tables")
    missing_source = str(tmp_path / "nowhere")
    jobs.load_raw_layer(spark, tangled, destination)
    assert len(list(tmp_path.glob("tables/exports/*/*"))) == 7
    for layer in ("build_processed_layer", "build_analytics_layer"):
        assert_matches_sql(
            getattr(jobs, layer)(spark, missing_source, destination),
            get_job_sql(layer),
            tangled,
        )
    assert_tables_match_definitions(Study(spark, missing_source, destination), tangled)


def test_stored_tables_are_reused_only_when_relevant_settings_match(
    spark, refreshed, tangled
):
    destination = refreshed(tangled).warehouse.root
    short_period_study = Study(
        spark, tangled, destination, replace(PILOT, period_end=date(2025, 4, 1))
    )
    assert {row.month for row in short_period_study.lots.collect()} == {
        "2025-01",
        "2025-03",
    }
    full_year_study = Study(
        spark, tangled, destination, replace(PILOT, excluded_months=())
    )
    assert full_year_study.is_stored(Study.outcomes) and not full_year_study.is_stored(
        Study.funnel
    )


def test_empty_sources_produce_zero_counts_and_totals(spark, tmp_path):
    source = write_tables({}, tmp_path / "empty")
    destination = str(tmp_path / "tables")
    profile_df = jobs.load_raw_layer(spark, source, destination)
    assert_same_rows(profile_df.drop("table_name", "column_name"), [(0, 0, 0)] * 58)
    assert_same_rows(
        jobs.build_processed_layer(spark, source, destination).drop("table_name"),
        [(0, 0, None)] * 6,
    )
    assert_same_rows(
        jobs.headline_results(spark, source, destination).select("total_value"),
        [(0,)] * 5,
    )
