"""Test edge cases of the column expressions and settings."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bidtrail import PILOT, Settings
from bidtrail.functions import numbers, parsing, times
from tests.frames import time_at, create_df


def evaluate(spark, expression, cases, schema="text STRING"):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    return dict(
        zip(
            cases,
            (
                row[0]
                for row in create_df(spark, schema, rows).select(expression).collect()
            ),
        )
    )


def test_parse_integer_requires_ascii_digits_within_64_bits(spark):
    cases = {
        "1200": 1200,
        " \t+12\r\n": 12,
        "-5": -5,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [
                str(2**63),
                "1200.00",
                "1200 kr",
                "1\xa0200",
                "５００",
                "\x0112",
                "",
                "-",
                None,
            ]
        ),
    }
    assert evaluate(spark, parsing.parse_integer(F.col("text")), cases) == cases


def test_parse_number_rejects_java_specific_formats(spark):
    cases = {
        "12.50": 12.5,
        " -.5 ": -0.5,
        "1e3": 1000.0,
        **dict.fromkeys(["NULL", "NaN", "12d", "1,5", None]),
    }
    assert (
        evaluate(spark, parsing.parse_number(F.col("text"), "double"), cases) == cases
    )


def test_has_text_treats_only_ascii_whitespace_as_blank(spark):
    cases = {"": False, " \t\n\x0b\f\r": False, "\xa0": True, "x": True, None: None}
    assert evaluate(spark, parsing.has_text("text"), cases) == cases


def test_url_lot_id_extracts_trailing_number(spark):
    cases = {
        "/12?x=3": 12,
        "/7/lot-012": 12,
        "/12#photo3": 3,
        "/" + "1" * 5000 + "/8": 8,
        **dict.fromkeys(
            ["/12/", "/12#top", "/12\n", "/" + "9" * 20, "?lot=4", "", None]
        ),
    }
    assert evaluate(spark, parsing.url_lot_id("text"), cases) == cases


def test_listing_lot_id_parses_entire_last_segment(spark):
    cases = {
        "/lot/12": 12,
        "/lot/12 ": 12,
        "12": 12,
        **dict.fromkeys(["/12?lang=en", "/12/", "/lot-12", None]),
    }
    assert evaluate(spark, parsing.listing_lot_id("text"), cases) == cases


def test_custom_lot_id_pattern_applies_to_tracker_and_listing_urls(spark):
    cases = {"/view?lot=12&page=3": 12, "/lot/12": None, None: None}
    for parse_lot_id in (parsing.url_lot_id, parsing.listing_lot_id):
        assert evaluate(spark, parse_lot_id("text", r"[?&]lot=(\d+)"), cases) == cases


def test_parse_generic_lot_id_ignores_host_and_fragment(spark):
    cases = {
        "https://h2.example/item/12/#photo3": 12,
        "https://h2.example/3/l/12-details?lot=9": 12,
        "https://h2.example:81/view?slot=1&lot=4x&lot=12&lot=13": 12,
        "https://h2.example?lot=12": 12,
        "https://h2.example/view?next=?lot=12": None,
        "https://h2.example/view#?lot=12": None,
        "https://h2.example/" + "9" * 20 + "?lot=12": None,
    }
    assert evaluate(spark, parsing.parse_generic_lot_id("text"), cases) == cases


def test_ratios_round_half_up_exactly(spark):
    cases = {
        (201, 200): 1.01,
        (107, 40): 2.68,
        (1, 3): 0.33,
        (-201, 200): -1.01,
        (1, 0): None,
    }
    ratio = numbers.rounded_ratio(F.col("a"), F.col("b"), 2)
    assert evaluate(spark, ratio, cases, "a BIGINT, b BIGINT") == cases


def test_periods_and_months_are_in_utc(spark):
    last_instant = datetime(2024, 12, 31, 23, 59, 59, 999_999)
    cases = {
        last_instant: None,
        datetime(2025, 1, 1): "2025-01",
        datetime(2026, 1, 1): None,
    }
    month = F.when(
        times.in_time_range("ts", PILOT.period_start, PILOT.period_end),
        times.month_of("ts"),
    )
    assert evaluate(spark, month, cases, "ts TIMESTAMP") == cases


def test_abs_diff_seconds_floors_inputs_but_seconds_between_floors_difference(spark):
    cases = {
        (time_at(0), time_at(1.999)): [1, 1],
        (time_at(0.999), time_at(2)): [2, 1],
        (time_at(0.5), time_at(0)): [0, -1],
    }
    differences = F.array(
        times.abs_diff_seconds("a", "b"), times.seconds_between("a", "b")
    )
    assert evaluate(spark, differences, cases, "a TIMESTAMP, b TIMESTAMP") == cases


def test_settings_derive_lookback_start_and_report_months():
    settings = Settings(
        period_start=date(2024, 11, 1),
        period_end=date(2025, 2, 15),
        excluded_months=("2024-12",),
    )
    assert settings.lookback_start == date(2024, 10, 1)
    assert settings.report_months == ["2024-11", "2025-01", "2025-02"]


@pytest.mark.parametrize(
    "mistake",
    [
        {"period_end": date(2025, 1, 1)},
        {"excluded_months": ("2025-6",)},
        {"tier_percentiles": (80, 50)},
        {"tier_percentiles": (50,)},
        {"match_tolerance_seconds": -1},
    ],
)
def test_settings_reject_invalid_values(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)
