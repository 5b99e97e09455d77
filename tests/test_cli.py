"""Test the CLI and the tables that the data quality jobs write to the destination."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from bidtrail import cli
from bidtrail.quality import jobs as quality
from bidtrail.sources.parquet import SourceTables
from bidtrail.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_parses_flags_into_typed_settings_and_options():
    command_line = (
        "incremental_clean_bids --source s --load-boundaries 2025-02-01 --house-id 5 --excluded-months "
        "--tier-percentiles 40 90 --house-fee-rate 0.02 --no-default-is-client"
    )
    parsed = cli.build_parser().parse_args(command_line.split())
    assert (parsed.load_boundaries, parsed.house_id, parsed.excluded_months) == (
        [date(2025, 2, 1)],
        5,
        [],
    )
    assert (parsed.tier_percentiles, parsed.house_fee_rate) == (
        [40, 90],
        Decimal("0.02"),
    )
    assert (parsed.default_is_client, parsed.period_start) == (False, date(2025, 1, 1))


def test_job_runs_with_custom_program_and_period(spark, tangled, tmp_path):
    output = str(tmp_path / "clicks")
    settings = [
        "--program-id",
        "7002",
        "--period-start",
        "2024-11-01",
        "--period-end",
        "2025-10-01",
    ]
    cli.main(["extract_clicks", "--source", tangled, "--output", output, *settings])
    expected = SourceTables(spark, tangled)["click_log"].filter(
        "program_id = '7002' AND ts < '2025-10-01 00:00:00Z'"
    )
    assert not expected.isEmpty()
    assert_same_rows(spark.read.parquet(output), expected.drop("loaded_at"))


def test_conflicting_settings_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["extract_clicks", "--source", "s", "--period-end", "2020-01-01"])
    assert "period_start must lie before period_end" in capsys.readouterr().err


def test_full_refresh_registers_catalog_views(spark, tangled, tmp_path, capsys):
    spark.sql(f"CREATE DATABASE pilot LOCATION '{tmp_path}'")
    cli.main(["full_refresh", "--source", tangled, "--database", "pilot"])
    assert "percentage_of_clicks" in capsys.readouterr().out
    views = [
        table for table in spark.catalog.listTables("pilot") if not table.isTemporary
    ]
    assert len(views) == 18 and all(view.description for view in views)
    assert (
        spark.table("pilot.tiered_bids").count()
        == spark.table("pilot.attributed_bids").count()
        > 0
    )


def test_validation_preserves_all_events_and_reports_ledger_violations(
    spark, tangled, tmp_path
):
    for job in ("validate_tracker_events", "validate_ledger"):
        cli.main([job, "--source", tangled, "--destination", str(tmp_path)])
    warehouse = Warehouse(spark, str(tmp_path))
    tables = SourceTables(spark, tangled)
    assert_same_rows(
        warehouse.read(quality.CHECKED_EVENTS).drop("verdict", "status"),
        tables["event_log"],
    )
    (quarantine_dir,) = tmp_path.glob("checked_events/data/*/division=quarantined")
    verdicts = {
        row.verdict for row in spark.read.parquet(str(quarantine_dir)).collect()
    }
    assert verdicts == {
        "unknown_program",
        "no_time",
        "future_time",
        "no_kind",
        "blank_value",
        "bad_amount",
    }

    violations = warehouse.read(quality.LEDGER_VIOLATIONS).filter(
        "rule = 'bid_incomplete'"
    )
    incomplete_bids = tables["entered_bids"].filter(
        "user_id IS NULL OR amount IS NULL OR bid_time IS NULL"
    )
    assert_same_rows(
        violations.select("row_id"), incomplete_bids.select("ledger_bid_id")
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in cli.all_jobs() if f"`{job}`" not in readme] == []
