"""Published views reflect later writes, and auction houses that share a destination stay isolated."""

from dataclasses import replace
from decimal import Decimal

import pytest

from bidtrail import PILOT, Study
from bidtrail.definitions import get_job_sql
from bidtrail.plans import jobs
from bidtrail.plans.houses import House, read_all_houses, refresh_houses
from bidtrail.plans.tables import CLEAN_BIDS, DASHBOARD, LISTING_EXTRACTS
from bidtrail.sources.warehouse import Table, Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.failures import stopping_at
from tests.frames import make_bid_event
from tests.tangled_tables import generate_edge_case_tables, write_tables
from tests.test_worked_reports import make_example_tables

NUMBERS = Table("numbers", "The test's numbers")


def test_step_jobs_propagate_corrected_sale_to_published_funnel(spark, tmp_path):
    tables = make_example_tables()
    destination = str(tmp_path / "tables")
    totals_df = jobs.publish_dashboard_tables(
        spark, write_tables(tables, tmp_path / "old"), destination, database="steps"
    )
    expected_totals = [
        (12, 3000),
        (10, 3500),
        (7, 2270),
        (12, 3000),
        (10, 3500),
        (6, 2200),
        (64, 1700),
    ]
    assert_same_rows(
        totals_df,
        [(table.name, *totals) for table, totals in zip(DASHBOARD, expected_totals)],
    )

    tables["won_lots"].append((99, 6, Decimal(900), None, 6, Decimal(20), Decimal(10)))
    corrected_source = write_tables(tables, tmp_path / "new")
    for step in (
        jobs.extract_lot_results,
        jobs.normalize_amounts,
        jobs.attach_bids,
        jobs.attributed_bids,
    ):
        step(spark, corrected_source, destination)
    assert (
        spark.table("steps.attributed_bids").filter("lot_id = 6").first().hammer_price
        == 900
    )
    assert (
        spark.table("steps.lot_outcomes").filter("lot_id = 6").first().hammer_price
        == 100
    )

    jobs.lot_outcomes(spark, corrected_source, destination)
    jobs.build_analytics_layer(spark, corrected_source, destination)
    for table in DASHBOARD:
        assert_matches_sql(
            spark.table(f"steps.{table.name}"),
            get_job_sql(table.name),
            corrected_source,
        )
        assert (
            spark.catalog.getTable(f"steps.{table.name}").description
            == table.description
        )


def test_view_stays_consistent_after_interrupted_write_and_never_reads_unused_folders(
    spark,
):
    warehouse = Warehouse(spark)
    warehouse.publish([NUMBERS], "stops")
    warehouse.append(NUMBERS, spark.range(1))
    warehouse.append(NUMBERS, spark.range(1, 2))
    for published in (False, True):
        with stopping_at(NUMBERS, published=published):
            warehouse.replace(
                NUMBERS, spark.range(7, 8).selectExpr("string(id) AS text")
            )
        assert_same_rows(spark.table("stops.numbers"), [(0,), (1,)])
    assert len(warehouse.unused_folders(NUMBERS)) == 3
    assert_same_rows(spark.table("stops.numbers"), [("7",)])


def test_house_without_listings_publishes_empty_view_with_schema(spark, tangled):
    study = Study(spark, tangled, settings=replace(PILOT, program_id="idle"))
    study.warehouse.publish([LISTING_EXTRACTS], "idle")
    stored_df = study.store(Study.listing_extracts)
    view_df = spark.table("idle.extract_listings")
    assert view_df.dtypes == stored_df.dtypes and view_df.isEmpty()


def test_each_house_funnel_matches_standalone_run_and_reruns_independently(
    spark, tangled, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    second_house_tables = make_example_tables()
    for name in ("listings_archive", "listings_live", "categories"):
        second_house_tables[name] = tables[name]
    for name in ("event_log", "click_log", "houses"):
        tables[name] += [
            ("b/2", *row[1:]) for row in second_house_tables[name] if row[0] == "7001"
        ]
    source = write_tables(tables, tmp_path / "shared")
    ledger = write_tables(second_house_tables, tmp_path / "second")
    destination = str(tmp_path / "tables")

    combined_df = jobs.multi_house_attribution(
        spark, source, destination, houses=[f"7001={source}", f"b/2={ledger}"]
    )
    for program, standalone_source in (("7001", tangled), ("b/2", ledger)):
        program_filter = f"program_id = '{program}'"
        assert_matches_sql(
            combined_df.filter(program_filter).drop("program_id"),
            get_job_sql("source_funnel"),
            standalone_source,
        )
        bids_df = read_all_houses(spark, destination, CLEAN_BIDS).filter(program_filter)
        assert bids_df.count() == len(
            connect_duckdb(standalone_source).sql(get_job_sql("clean_bids")).fetchall()
        )

    full_year_house = House(
        replace(PILOT, program_id="b/2", excluded_months=()), ledger
    )
    rerun_df = jobs.multi_house_attribution(
        spark, source, destination, houses=[full_year_house]
    )
    assert (
        rerun_df.filter("program_id = 'b/2' AND event_type = 'total_winning_value'")
        .first()
        .total_value
        == 2400
    )
    assert {path for path in combined_df.inputFiles() if "id-7001" in path} == set(
        combined_df.inputFiles()
    ) & set(rerun_df.inputFiles())


@pytest.mark.parametrize("houses", [["7001"], ["7001=a", "7001=b"]])
def test_malformed_or_duplicate_houses_are_rejected(spark, tangled, houses):
    with pytest.raises(ValueError):
        jobs.multi_house_attribution(spark, tangled, houses=houses)


def test_partitioned_event_log_contains_only_required_event_types(
    spark, tmp_path, monkeypatch
):
    required_types = [("bid", "placed"), ("registration", "completed")]
    event_types = [*required_types, ("bid", "started"), ("registration", "started")]
    source = write_tables(
        {
            "event_log": [
                make_bid_event(1, 5, category=c, action=a) for c, a in event_types
            ]
        },
        tmp_path,
    )
    studies = []
    monkeypatch.setattr("bidtrail.plans.houses.refresh", studies.append)
    houses = [
        House(replace(PILOT, program_id=program), source)
        for program in ("7001", "7002")
    ]
    refresh_houses(spark, source, str(tmp_path / "tables"), houses)
    assert_same_rows(
        studies[0].sources["event_log"].select("category", "action"), required_types
    )
