"""Check hand-calculated results for six lots to catch bugs shared by the Spark jobs and their SQL definitions."""

from dataclasses import replace
from decimal import Decimal

import pytest

from bidtrail import PILOT, Study
from tests.comparison import assert_same_rows
from tests.frames import time_at, make_bid_event
from tests.tangled_tables import write_tables

P, O = "partner", "other"
# (lot ID, amount, source, time offset in seconds, ledger bid ID, user ID)
BIDS = [
    (1, 100, O, 10, 11, 2),
    (1, 200, P, 20, 12, 1),
    (1, 320, O, 30, 13, 1),
    (2, 150, P, 40, 21, 1),
    (4, 200, P, 50, 41, 4),
    (4, 250, O, 60, 42, 2),
    (4, 260, P, 70, 43, 4),
    (5, 50, P, 80, 51, 5),
    (5, 60, None, 90, None, None),
]
# (lot ID, hammer price, winning bid ID, winner ID). Lots 5 and 6 are unsold; lots 3 and 6 have no website bids.
SALES = [(1, 300, 13, 1), (2, 500, 29, 3), (3, 400, 31, 2), (4, 200, None, 4)]


def write_example(output_dir, partner=P):
    source_names = {P: partner, O: O}
    fees = (Decimal(20), Decimal(10))
    tables = {
        "event_log": [
            make_bid_event(lot, amount, s, source=source_names.get(source))
            for lot, amount, source, s, *_ in BIDS
        ],
        "entered_bids": [
            (bid, user, lot, amount, time_at(s), "web")
            for lot, amount, _, s, bid, user in BIDS
            if bid
        ],
        "houses": [("7001", 71, "House", True, None)],
        "auctions": [(1, time_at(0), time_at(100))],
        "inventory": [(lot, 1, None, time_at(100)) for lot in range(1, 7)],
        "won_lots": [
            (lot, lot, Decimal(price), bid, user, *fees)
            for lot, price, bid, user in SALES
        ],
        "winner_refs": [(user, user) for *_, user in SALES],
        "bid_audit": [(lot, Decimal(100)) for lot in range(1, 7)],
    }
    return write_tables(tables, output_dir)


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    return Study(spark, write_example(tmp_path_factory.mktemp("example")))


def test_bids_are_attributed_to_bidder_and_source(study):
    assert_same_rows(
        study.attributed_bids.select(
            "lot_id", "amount", "user_id", "match_type", "source", "user_source"
        ),
        [
            (1, 100, 2, "strict", O, O),
            (1, 200, 1, "strict", P, P),
            (1, 320, 1, "strict", O, P),
            (2, 150, 1, "strict", P, P),
            (3, 400, 2, "winning", O, O),
            (4, 200, 4, "strict", P, P),
            (4, 250, 2, "strict", O, O),
            (4, 260, 4, "strict", P, P),
            (5, 50, 5, "strict", P, P),
            (5, 60, None, "unmatched", None, None),
        ],
    )


def test_wins_are_matched_by_id_or_amount_or_derived_from_sale(study):
    assert study.outcomes.count() == 8
    wins = study.outcomes.filter("winning_sign = 'win'")
    assert_same_rows(
        wins.select(
            "lot_id",
            "amount",
            "ledger_bid_id",
            "user_id",
            "match_type",
            "total_commission",
            "house_fee",
        ),
        [
            (1, 300, 13, 1, "strict", 70.0, 4.5),
            (2, 500, 29, 3, "synthetic", 110.0, 7.5),
            (3, 400, 31, 2, "winning", 90.0, 6.0),
            (4, 200, 41, 4, "strict", 50.0, 3.0),
            (4, 200, 42, 2, "strict", 50.0, 3.0),
        ],
    )


def test_tiers_split_at_median_and_80th_percentile(study):
    assert_same_rows(
        study.tiers.select("lot_id", "max_bid_price", "price_tier", "tier_range"),
        [
            (1, 300, "Mid", "300 - 400"),
            (2, 500, "High", "400 - 500"),
            (3, 400, "High", "400 - 500"),
            (4, 200, "Low", "60 - 300"),
            (5, 60, "Low", "60 - 300"),
        ],
    )


def test_uplift_is_highest_partner_bid_minus_baseline(study):
    columns = [
        "baseline_price",
        "partner_final_bid",
        "uplift",
        "user_source",
        "first_bid_source",
    ]
    assert_same_rows(
        study.uplift.select("lot_id", *columns, "calculation_method"),
        [
            (1, 100, 300, 200, P, O, "prior_bid"),
            (2, 100, 150, 50, None, None, "opening_price"),
            (3, 100, None, None, O, O, "no_partner_bid"),
            (4, 100, 200, 100, O, P, "partner_first"),
        ],
    )


def test_stored_funnel_has_expected_values_in_order(study):
    funnel = study.store(Study.funnel).collect()
    assert [row.user_source for row in funnel] == [P, O, "uncertain", "Total"] * 16
    assert [row.event_order for row in funnel[::4]] == list(range(1, 17))
    expected = {
        "total_items_with_bids": [5, 5, 5, 5],
        "bidders": [3, 1, 0, 4],
        "bid": [6, 3, 1, 10],
        "unique_underbidders": [1, 0, 0, 1],
        "avg_bids_per_user": [2, 3, 0, 2.5],
        "users_bid_more_than_one_lot": [1, 1, 0, 2],
        "winners": [2, 1, 1, 4],
        "total_winning_lots": [2, 2, 1, 5],
        "total_winning_value": [500, 600, 500, 1600],
        "avg_winning_lots_per_user": [1, 2, 1, 1.25],
        "uplift": [200, 100, 50, 350],
    }
    assert {
        metric: [row.value for row in funnel if row.event_type == metric]
        for metric in expected
    } == expected
    shares = {
        row.event_type: row.percentage_of_total
        for row in funnel
        if row.percentage_of_total is not None
    }
    assert shares == {
        "bidders": 0.75,
        "bid": 0.6,
        "winners": 0.5,
        "total_winning_lots": 0.4,
        "total_winning_value": 0.3125,
    }


def test_settings_override_partner_source_fee_and_tiers(spark, tmp_path):
    settings = replace(
        PILOT,
        partner_source="guide",
        house_fee_rate=Decimal("0.02"),
        tier_percentiles=(40, 90),
    )
    study = Study(spark, write_example(tmp_path, partner="guide"), settings=settings)
    first_lot = study.uplift.filter("lot_id = 1").select(
        "uplift", "user_source", "tier_range"
    )
    assert_same_rows(first_lot, [(200, "guide", "200 - 500")])
    assert study.outcomes.filter("lot_id = 3").first().house_fee == 8.0


def test_sold_lot_without_a_win_adds_no_unknown_source(spark, tmp_path):
    tables = {
        "auctions": [(1, time_at(0), time_at(100))],
        "inventory": [(1, 1, None, None)],
        "won_lots": [(1, 1, Decimal(100), None, None, None, None)],
        "event_log": [make_bid_event(1, "unreadable", source=P)],
    }
    study = Study(spark, write_tables(tables, tmp_path))
    study.attributed_bids = study.attributed_bids.fillna(7, "user_id")
    assert_same_rows(study.uplift.select("lot_id", "user_source"), [(1, None)])
    assert_same_rows(study.wide_funnel().select("user_source"), [(P,), ("Total",)])


def test_storing_a_result_invalidates_downstream_steps(spark, tmp_path):
    study = Study(spark, write_example(tmp_path))
    assert study.filled_bids.count() == 10
    study.store(Study.clean_bids, study.clean_bids.filter("lot_id <> 5"))
    assert study.filled_bids.count() == 8
