"""Unit tests for the pipeline's business rules."""

from dataclasses import replace
from decimal import Decimal

from bidtrail import PILOT
from bidtrail.operators import (
    attribution,
    extract,
    matching,
    outcomes,
    prepare,
    tiers,
    uplift,
)
from bidtrail.sources.schemas import SCHEMAS
from tests.comparison import assert_same_rows
from tests.frames import time_at, make_bid_event, create_df

P, O = "partner", "other"


def test_blank_values_are_dropped_and_unparseable_values_become_null(spark):
    events_df = create_df(
        spark,
        SCHEMAS["event_log"],
        [make_bid_event(1, value) for value in (None, "", " \t", "12.00", " 12")],
    )
    assert_same_rows(
        extract.extract_tracked_bids(events_df, PILOT).select("amount"),
        [(None,), (12,)],
    )


def test_backfill_uses_min_lot_id_per_program_and_label(spark):
    known = [
        ("a", "vase", 9),
        ("a", "vase", 7),
        ("b", "vase", 1),
        ("a", "", 4),
        ("a", None, 5),
    ]
    missing = [
        ("a", "vase", None),
        ("a", "", None),
        ("a", None, None),
        ("a", "rug", None),
    ]
    bids_df = create_df(
        spark, "program_id STRING, label STRING, lot_id BIGINT", known + missing
    )
    backfilled = [("a", "vase", 7), ("a", "", 4), ("a", None, None), ("a", "rug", None)]
    assert_same_rows(extract.backfill_lot_ids(bids_df), known + backfilled)


def test_lot_results_use_latest_sale_and_only_sold_lots_have_opening_price(spark):
    rate = Decimal("22.50")
    ledger = {
        "auctions": [(1, time_at(0), time_at(1))],
        "inventory": [(1, 1, None, None), (2, 1, None, None), (3, 99, None, None)],
        "categories": [],
        "won_lots": [
            (1, 1, Decimal(900), None, 1, rate, None),
            (2, 1, Decimal("100.01"), None, 2, rate, None),
        ],
        "winner_refs": [(1, 11), (2, 22)],
        "bid_audit": [(1, None), (2, Decimal(50))],
    }
    results_df = extract.extract_lot_results(
        *[create_df(spark, SCHEMAS[n], rows) for n, rows in ledger.items()], PILOT
    )
    assert_same_rows(
        results_df.select("lot_id", "winner_id", "opening_price", "buyers_premium"),
        [(1, 22, Decimal("100.01"), Decimal("22.502250")), (2, None, None, None)],
    )


def test_latest_listing_is_selected_by_created_not_updated(spark):
    rows = [
        (1, 1, time_at(0), time_at(9)),
        (2, 1, time_at(1), None),
        (3, None, time_at(0), None),
        (4, None, time_at(0), None),
    ]
    listings_df = create_df(
        spark,
        "listing_id BIGINT, lot_id BIGINT, created TIMESTAMP, updated TIMESTAMP",
        rows,
    )
    assert_same_rows(
        prepare.merge_listings(listings_df).select("listing_id"), [(2,), (4,)]
    )


def test_normalize_amounts_rounds_half_away_from_zero_and_is_idempotent(spark):
    columns = ("hammer_price", "opening_price", "buyers_premium", "commission")
    row = (Decimal("12.50"), Decimal("-0.50"), Decimal("2.81"), None)
    normalized_df = prepare.normalize_amounts(
        create_df(spark, ", ".join(f"{name} DECIMAL(18,2)" for name in columns), [row])
    )
    renormalized_df = prepare.normalize_amounts(normalized_df)
    assert renormalized_df.dtypes == normalized_df.dtypes
    assert_same_rows(renormalized_df, [(13, -1, 2.81, None)])


def test_text_amounts_are_cast_and_unparseable_prices_are_flagged(spark):
    schema = "hammer_price STRING, opening_price STRING, buyers_premium STRING, commission STRING"
    rows = [
        ("1200", "12.50", "2.5", "NULL"),
        ("1200.50", "x", "", None),
        ("NULL", "9" * 30, "1", "1"),
        (None,) * 4,
    ]
    assert_same_rows(
        prepare.parse_text_amounts(create_df(spark, schema, rows)),
        [
            (1200, 13, 2.5, None, False),
            (None, None, None, None, True),
            (None, None, 1.0, 1.0, False),
            (None, None, None, None, False),
        ],
    )


def run_bid_matching(spark, settings):
    tracked = [
        (lot, 100, "/lot", time_at(seconds), P)
        for lot, seconds in ((1, 0), (2, 0.999), (3, 0), (4, 0), (5, 0))
    ]
    entered = [
        (1, 1, 1.999),
        (2, 2, 2),
        (9, 3, 0),
        (10, 3, 1),
        (11, 4, 60),
        (8, 4, -30),
    ]
    return matching.match_bids(
        create_df(
            spark,
            "lot_id BIGINT, amount BIGINT, url STRING, ts TIMESTAMP, source STRING",
            tracked,
        ),
        create_df(
            spark,
            SCHEMAS["entered_bids"],
            [(bid, 7, lot, 100, time_at(s), "web") for bid, lot, s in entered],
        ),
        settings,
    ).select("lot_id", "ledger_bid_id", "match_type")


def test_strict_matches_rank_by_string_id_and_relaxed_matches_by_time(spark):
    expected = [
        (1, 1, "strict"),
        (2, 2, "relaxed"),
        (3, 10, "strict"),
        (4, 8, "relaxed"),
        (5, None, "unmatched"),
    ]
    assert_same_rows(run_bid_matching(spark, PILOT), expected)


def test_wider_tolerance_yields_more_strict_matches(spark):
    expected = [
        (1, 1, "strict"),
        (2, 2, "strict"),
        (3, 10, "strict"),
        (4, 11, "strict"),
        (5, None, "unmatched"),
    ]
    assert_same_rows(
        run_bid_matching(spark, replace(PILOT, match_tolerance_seconds=60)), expected
    )


def make_sequential_bids(spark, rows):
    schema = "user_id BIGINT, lot_id BIGINT, source STRING, amount BIGINT, ts TIMESTAMP"
    return create_df(
        spark, schema, [(*row, index, time_at(index)) for index, row in enumerate(rows)]
    )


def test_missing_source_is_inferred_from_majority_then_first_bid(spark):
    histories = {
        1: [O, P, P],
        2: [O, P],
        3: [],
        4: ["email", P, O],
        5: ["email", "email", O],
        None: [P],
    }
    rows = [
        (user, 1, source) for user, sources in histories.items() for source in sources
    ]
    bids_df = make_sequential_bids(
        spark, rows + [(user, 2, None) for user in histories]
    )
    filled_df = attribution.fill_missing_sources(
        bids_df, attribution.infer_user_source(bids_df, PILOT)
    )
    inferred = [
        (1, 2, P),
        (2, 2, O),
        (3, 2, None),
        (4, 2, "email"),
        (5, 2, O),
        (None, 2, None),
    ]
    assert_same_rows(filled_df.select("user_id", "lot_id", "source"), rows + inferred)


def test_first_touch_carries_forward_only_for_partner_within_same_lot(spark):
    rows = [
        (1, 1, P),
        (1, 1, O),
        (1, 2, O),
        (2, 1, O),
        (2, 1, P),
        (None, 1, P),
        (None, 1, O),
    ]
    bids_df = make_sequential_bids(spark, rows)
    attributed_df = attribution.attribute_bids(
        bids_df, attribution.infer_user_source(bids_df, PILOT), PILOT
    ).orderBy("ts")
    assert [row.user_source for row in attributed_df.collect()] == [P, P, O, O, P, P, O]


def test_inferred_source_can_be_first_touch(spark):
    bids_df = make_sequential_bids(
        spark, [(1, 1, None), (1, 1, O), (1, 2, P), (1, 3, P)]
    )
    attributed_df = attribution.attribute_bids(
        bids_df, attribution.infer_user_source(bids_df, PILOT), PILOT
    )
    assert_same_rows(
        attributed_df.filter("lot_id = 1").select("source", "user_source"),
        [(P, P), (O, P)],
    )


def test_fees_are_exact_and_set_on_wins_only(spark):
    schema = "winning_sign STRING, hammer_price BIGINT, buyers_premium DOUBLE, commission DOUBLE"
    outcomes_df = create_df(
        spark,
        schema,
        [("win", 1001, 200.0, None), ("win", 67, 1.5, 2.0), ("not_win", 100, 1.0, 1.0)],
    )
    fees_df = outcomes.add_commissions(outcomes_df, PILOT).select(
        "total_commission", "house_fee"
    )
    assert_same_rows(fees_df, [(None, 15.02), (3.5, 1.01), (None, None)])


def compute_tiers(spark, prices, settings=PILOT):
    rows = [(lot, price, None) for lot, price in enumerate(prices)]
    return tiers.price_tiers(
        create_df(spark, "lot_id BIGINT, hammer_price BIGINT, amount BIGINT", rows),
        settings,
    )


def test_equal_and_null_prices_are_assigned_high_tier(spark):
    assert_same_rows(
        compute_tiers(spark, [5, 5, None]).select("price_tier", "tier_range"),
        [("High", "5 - 5")] * 3,
    )


def test_thresholds_are_null_when_all_prices_are_null(spark):
    for settings in (PILOT, replace(PILOT, approximate_tiers=True)):
        tiers_df = compute_tiers(spark, [None], settings).select(
            "price_tier", "tier_range", "p50_threshold"
        )
        assert_same_rows(tiers_df, [("High", None, None)])


def test_uplift_can_be_negative_and_ignores_bids_above_hammer_price(spark):
    schema = "lot_id BIGINT, amount BIGINT, user_source STRING, winning_sign STRING, ts TIMESTAMP"
    rows = [
        (0, 80, P, "not_win", time_at(0)),
        (1, 300, O, "win", time_at(0)),
        (1, 350, P, "not_win", time_at(1)),
    ]
    outcomes_df = create_df(spark, schema, rows).selectExpr(
        "*",
        "'2025-03' AS month",
        "300L AS hammer_price",
        "100L AS opening_price",
        "amount AS ledger_bid_id",
    )
    uplift_df = uplift.price_uplift(
        outcomes_df, compute_tiers(spark, [300, 300]), PILOT
    )
    expected = [(0, -20, "partner_first"), (1, None, "none_valid")]
    assert_same_rows(
        uplift_df.select("lot_id", "uplift", "calculation_method"), expected
    )
