"""Test every report, audit and stream against hand-calculated results for eight synthetic lots."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from bidtrail.cli import all_jobs
from tests.comparison import assert_same_rows
from tests.frames import time_at, make_bid_event, make_source_row
from tests.tangled_tables import write_tables

P = "partner"
O = "other"
U = "uncertain"
T = "Total"
MAR, APR, JUN = "2025-03", "2025-04", "2025-06"
JUNE_FIRST = datetime(2025, 6, 1)
MIDNIGHT = time_at(12 * 3600)
TWO_DAYS_ON = time_at(48 * 3600)

# (lot ID, amount, source, event seconds, session ID, ledger bid ID, ledger user ID, ledger seconds)
BIDS = [
    (1, 100, O, 10, 2, 11, 2, 10),
    (1, 200, P, 20, 1, 12, 1, 20),
    (1, 320, O, 30, 1, 13, 1, 30),
    (2, 150, None, 40, 1, 21, 1, 100),
    (4, 200, P, 50, 4, 41, 4, 50),
    (4, 250, O, 60, 2, 42, 2, 61),
    (5, 50, P, 80, 1, 51, 1, 80),
    (5, 70, O, 95, 5, 52, 5, 95),
    (7, 700, P, 100, 4, 71, 4, 100),
]
UNTRACKED_BIDS = [
    (14, 3, 1, 200, time_at(21), "auto"),
    (29, 3, 2, 500, MIDNIGHT, "phone"),
    (31, 2, 3, 400, TWO_DAYS_ON, "max"),
]
# (lot ID, hammer price, winning bid ID, winner ID). Lot 4 has two winners by amount, 5 is unsold, and 6 sold in person.
SALES = [
    (1, 300, 13, 1),
    (2, 500, 29, 3),
    (3, 400, 31, 2),
    (4, 200, None, 4),
    (6, 100, None, 6),
    (7, 700, 71, 4),
]


def make_example_tables():
    def make_registration(session, source, seconds):
        event_fields = {"category": "registration", "action": "completed"}
        return make_bid_event(
            None, None, seconds, session_id=session, source=source, **event_fields
        )

    def make_click(lot, ts, placement, program="7001"):
        return (program, f"https://house.example/lot/{lot}", None, placement, ts, ts)

    def make_listing(
        listing_id,
        lot,
        category=None,
        created=time_at(0),
        title="Lot",
        house=71,
        updated=None,
    ):
        return (
            listing_id,
            title,
            f"https://house.example/lot/{lot}",
            house,
            category,
            created,
            updated,
        )

    events = [
        make_bid_event(
            lot,
            amount,
            seconds,
            source=source,
            session_id=session,
            label="mixed" if lot in (5, 7) else None,
        )
        for lot, amount, source, seconds, session, *_ in BIDS
    ]
    events += [
        make_bid_event(1, 100, 15, source=P, session_id=7),
        make_bid_event(None, 60, 90, session_id=5, label="mixed"),
        make_bid_event(
            1,
            100,
            program_id="7002",
            url="https://b.example/item/1/view#p3",
            source=P,
            session_id=8,
        ),
        make_bid_event(
            2, 100, program_id="7002", url="https://b.example/v?lot=2", session_id=8
        ),
        *[
            make_registration(*args)
            for args in ((1, P, 0), (1, P, 0), (2, O, 60), (9, None, 0), (None, P, 0))
        ],
        make_source_row(
            "event_log",
            program_id="stray",
            category="lot",
            action="viewed",
            loaded_at=time_at(0),
        ),
    ]
    clicks = [
        (1, time_at(5), "search"),
        (1, time_at(20), "alert"),
        (1, time_at(20), "Search "),
        (4, time_at(51), None),
        (7, time_at(39.5), ""),
    ]
    return {
        "event_log": events,
        "click_log": [
            *(make_click(*args) for args in clicks),
            make_click(5, JUNE_FIRST, "search"),
            make_click(1, time_at(0), "", "7002"),
        ],
        "houses": [
            ("7001", 71, "House", True, None),
            ("7002", 72, "Other", False, None),
            ("idle", *[None] * 4),
        ],
        "categories": [(1, "Art"), (2, "Art"), (3, "Rugs")],
        "listings_archive": [
            *map(make_listing, (1, 2, 3, 4), (1, 2, 3, 4), (1, 1, 3, 2)),
            make_listing(5, 5, 1, JUNE_FIRST),
        ],
        "listings_live": [
            make_listing(1, 1, 1, updated=time_at(9)),
            make_listing(2, 2, 1, title="LOT"),
            make_listing(6, 8, created=JUNE_FIRST),
            make_listing(7, 9, created=None, house=None),
        ],
        "auctions": [
            (1, time_at(0), time_at(1000)),
            (2, time_at(0), datetime(2025, 4, 1)),
            (3, time_at(0), JUNE_FIRST),
        ],
        "inventory": [
            (lot, {5: 2, 6: 2, 7: 3}.get(lot, 1), None, None) for lot in range(1, 9)
        ],
        "entered_bids": [
            *(
                (bid, user, lot, amount, time_at(s), "web")
                for lot, amount, *_, bid, user, s in BIDS
            ),
            *UNTRACKED_BIDS,
        ],
        "won_lots": [
            (
                lot,
                lot,
                Decimal(price),
                bid,
                user,
                Decimal(20),
                None if lot == 3 else Decimal(10),
            )
            for lot, price, bid, user in SALES
        ],
        "winner_refs": [(user, user) for user in range(1, 7)],
        "bid_audit": [(lot, Decimal(100)) for lot in range(1, 9)],
    }


REPORTED_ATTRIBUTION = [(P, 2, 500), (O, 2, 600), (U, 2, 600)]
SINGLE_LOSING_BID_FUNNEL = (0, 1, 1, 1, 1.0, 0, 0, 0, 0, None, 0, 0, 0, 0)
JUNE_FUNNEL = (1, 1, 0, 1, 1, 0, 1.0, 0, 1, 1, 700, 1.0, 140, 10, 150, 600)

# Expected rows per job. All columns are compared unless the key lists a subset after the job name.
EXPECTED = {
    "revenue_by_month_and_source": [
        (MAR, P, 2, 2, 500, 100, 20, 120, 7.5),
        (MAR, O, 2, 1, 600, 120, 10, 50, 9),
        (MAR, U, 1, 1, 500, 100, 10, 110, 7.5),
        (MAR, T, 5, 4, 1600, 320, 40, 280, 24),
        *[(APR, source, 1, 1, 100, 20, 10, 30, 1.5) for source in (U, T)],
        *[(JUN, source, 1, 1, 700, 140, 10, 150, 10.5) for source in (P, T)],
        (T, P, 3, 2, 1200, 240, 30, 270, 18),
        (T, O, 2, 1, 600, 120, 10, 50, 9),
        (T, U, 2, 2, 600, 120, 20, 140, 9),
        (T, T, 7, 5, 2400, 480, 60, 460, 36),
    ],
    "tier_source_summary": [
        ("Low", P, 2, 2, 2, 1, 200, 1 / 3, 0.4),
        ("Low", O, 2, 2, 2, 1, 200, 1 / 3, 0.4),
        ("Low", U, 2, 1, 2, 1, 100, 1 / 3, 0.2),
        ("Mid", P, 2, 1, 1, 1, 300, 0.5, 3 / 7),
        ("Mid", O, 2, 1, 2, 1, 400, 0.5, 4 / 7),
        ("High", P, 1, 1, 1, 0, 0, 1, 0),
        ("High", U, 0, 0, 0, 1, 500, 0, 1),
    ],
    "category_source_summary": [
        ("Art", 3, 6, 4, 1200, 500, 4 / 6, 5 / 12, 1),
        (None, 3, 5, 1, 500, 0, 0.2, 0, 2),
    ],
    "uplift_summary": [
        ("Low", "partner_first", 0, 1, 200, 1, 0, 100, 100, 0.5),
        ("Low", "no_partner_bid", 0, 1, 100, 0, 0, None, None, None),
        ("Mid", "prior_bid", 1, 1, 300, 1, 0, 200, 200, 2 / 3),
        ("Mid", "no_partner_bid", 0, 1, 400, 0, 0, None, None, None),
        ("High", "opening_price", 0, 1, 500, 1, 0, 50, 50, 0.1),
    ],
    "auction_statements": [
        (1, MAR, 5, 4, 0.8, 1400, 280, 30, 3, 1, 300, 350),
        (2, APR, 2, 1, 0.5, 100, 20, 10, 0, 0, 0, 0),
        (3, JUN, 1, 1, 1, 700, 140, 10, 1, 1, 700, 600),
    ],
    "bidder_profiles": [
        (1, P, 4, 4, 3, 1, time_at(20), time_at(80), 1, 300, False),
        (2, O, 3, 0, 3, 1, time_at(10), time_at(60), 2, 600, False),
        (3, U, 0, 0, 0, 0, None, None, 1, 500, False),
        (4, P, 2, 2, 2, 1, time_at(50), time_at(100), 2, 900, False),
        (5, O, 1, 0, 1, 1, time_at(95), time_at(95), 0, 0, True),
        (6, U, 1, 0, 1, 0, None, None, 1, 100, False),
    ],
    "top_buyers": [
        (P, 1, 4, 2, 900, 0.75),
        (P, 2, 1, 1, 300, 1),
        (O, 1, 2, 2, 600, 1),
        (U, 1, 3, 1, 500, 5 / 6),
        (U, 2, 6, 1, 100, 1),
    ],
    "bidder_retention": [
        (P, MAR, 0, 2, 2, 1),
        (P, MAR, 1, 1, 2, 0.5),
        (P, MAR, 3, 1, 2, 0.5),
        *[
            (source, month, 0, 1, 1, 1)
            for source, month in ((O, MAR), (O, APR), (U, APR))
        ],
    ],
    "outbid_matrix": [
        (P, O, 1, 0, 100, 10),
        (P, P, 1, 1, 120, 10),
        (O, P, 2, 0, 70, 10),
    ],
    "click_to_bid": [
        (1, 200, time_at(20), time_at(20), "Search ", 0, 3),
        (4, 200, time_at(50), None, None, None, 0),
        (5, 50, time_at(80), None, None, None, 0),
        (7, 700, time_at(100), time_at(39.5), "", 60, 1),
    ],
    "placement_performance": [
        ("search", 2, 1, 0, 0.5),
        ("alert", 1, 0, None, 0),
        (None, 2, 1, 60, 0.5),
    ],
    "registration_conversion": [
        (MAR, P, 1, 1, 1, 20),
        (MAR, O, 1, 1, 1, 0),
        (MAR, U, 1, 0, 0, None),
    ],
    "attribution_model_comparison": [
        *[
            (model, *credit)
            for model in ("reported", "first_touch", "first_ever")
            for credit in REPORTED_ATTRIBUTION
        ],
        *[
            ("last_touch", *credit)
            for credit in ((P, 1, 200), (O, 3, 900), (U, 2, 600))
        ],
        *[
            ("linear", *credit)
            for credit in ((P, 1.5, 350), (O, 2.5, 750), (U, 2, 600))
        ],
    ],
    "all_houses_clean_bids house_name lot_id amount source copies": [
        ("House", 1, 100, O, 2),
        *[("House", *bid[:3], 1) for bid in BIDS[1:]],
        ("House", 5, 60, None, 1),
        ("Other", 1, 100, P, 1),
        ("Other", 2, 100, None, 1),
    ],
    "all_houses_funnel": [
        ("7001", "House", True, 5, 4, 2, 10, 4, 5, 4, 0.4, 0.4),
        ("7002", "Other", False, 1, 0, 0, 2, 1, 2, 1, 0.5, 0),
        ("idle", None, None, 0, 0, 0, 0, 0, 0, 0, None, None),
    ],
    "funnel_bidder_stats": [
        (P, 2, 5, 0, 2.5, 1),
        (O, 2, 4, 1, 2, 1),
        (U, 1, 2, 0, 2, 0),
    ],
    "funnel_winner_stats": [
        (P, 2, 2, 500, 1, 100, 20, 120, 200),
        (O, 1, 2, 600, 2, 120, 10, 50, 100),
        (U, 2, 2, 600, 1, 120, 20, 140, 50),
    ],
    "monthly_funnel": [
        (MAR, P, 5, 4, 2, 2, 4, 0, 2, 1, 2, 2, 500, 1, 100, 20, 120, 200),
        (MAR, O, 5, 4, 1, 1, 3, 0, 3, 1, 1, 2, 600, 2, 120, 10, 50, 100),
        (MAR, U, 5, 4, 1, 0, 0, 0, 0, 0, 1, 1, 500, 1, 100, 10, 110, 50),
        (MAR, T, 5, 4, 4, 3, 7, 0, 2.33, 2, 4, 5, 1600, 1.25, 320, 40, 280, 350),
        *[(APR, source, 0, 2, *SINGLE_LOSING_BID_FUNNEL) for source in (P, O)],
        (APR, U, 0, 2, 0, 1, 2, 0, 2, 0, 1, 1, 100, 1, 20, 10, 30, 0),
        (APR, T, 0, 2, 0, 3, 4, 2, 1.33, 0, 1, 1, 100, 1, 20, 10, 30, 0),
        *[(JUN, source, *JUNE_FUNNEL) for source in (P, T)],
    ],
    "tiered_outcomes lot_id user_id user_source winning_sign amount price_tier tier_range": [
        (1, 2, O, "not_win", 100, "Mid", "300 - 500"),
        (1, 1, P, "not_win", 200, "Mid", "300 - 500"),
        (1, 1, P, "win", 300, "Mid", "300 - 500"),
        (2, 1, P, "not_win", 150, "High", "500 - 700"),
        (2, 3, None, "win", 500, "High", "500 - 700"),
        (3, 2, O, "win", 400, "Mid", "300 - 500"),
        (4, 4, P, "win", 200, "Low", "70 - 300"),
        (4, 2, O, "win", 200, "Low", "70 - 300"),
        (6, 6, None, "win", 100, "Low", "70 - 300"),
        (7, 4, P, "win", 700, "High", "500 - 700"),
    ],
    "url_shape_coverage": [
        ("7001", "https://house.example/lot/{n}", 10, 10, 5, 10 / 11),
        ("7001", "https://house.example/mine", 1, 0, 0, 1 / 11),
        ("7002", "https://b.example/item/{n}/view#p{n}", 1, 1, 1, 0.5),
        ("7002", "https://b.example/v", 1, 0, 0, 0.5),
    ],
    "conflicting_labels": [("mixed", 2, 5, 7, 5, 4, 1)],
    "backfilled_bids": [
        (
            "mixed",
            "https://house.example/mine",
            5,
            60,
            None,
            5,
            time_at(90),
            "unconfirmed",
        )
    ],
    "catalogue_migration_diff": [
        (71, "same", 1, 0),
        (71, "changed", 1, 0),
        (71, "archive_only", 3, 1),
        (71, "live_only", 1, 0),
        (None, "live_only", 1, 1),
    ],
    "ambiguous_matches": [
        (12, 1, 200, P, 1, 0, True, 2),
        (14, 1, 200, P, 3, 1, False, 2),
    ],
    "untracked_ledger_bids ledger_bid_id reason is_winning_bid": [
        (14, "rival_chosen", False),
        (29, "amount_untracked", True),
        (31, "lot_untracked", True),
    ],
    "untracked_wins": [
        (2, MAR, 500, 3, None, "synthetic", "phone", MIDNIGHT),
        (3, MAR, 400, 2, O, "winning", "max", TWO_DAYS_ON),
        (6, APR, 100, 6, None, "winning", None, None),
    ],
    "tracking_outages": [(date(2025, 3, 11), date(2025, 3, 12), 2, 2, 0)],
    "reconcile_tracker_ledger": [
        (1, 3, 4, 320, 320, 3, 300, "both"),
        (2, 1, 2, 150, 500, 1, 500, "both"),
        (3, 0, 1, None, 400, 0, 400, "ledger_only"),
        (4, 2, 2, 250, 250, 2, 200, "both"),
        (5, 3, 2, 70, 70, 2, None, "both"),
        (6, 0, 0, None, None, 0, 100, "sale_only"),
        (7, 1, 1, 700, 700, 1, 700, "both"),
    ],
    "match_quality_by_month": [
        (MAR, "strict", 5, 0, 5 / 6, 0, 1, 1),
        (MAR, "relaxed", 1, 1, 1 / 6, 60, 60, 60),
        (APR, "strict", 2, 0, 2 / 3, 0, 0, 0),
        (APR, "unmatched", 1, 1, 1 / 3, None, None, None),
        (JUN, "strict", 1, 0, 1, 0, 0, 0),
    ],
    "revenue_reconciliation": [
        (MAR, 4, 1400, 1600, 1, 200, 0, 1, 1, 1),
        (APR, 1, 100, 100, 0, 0, 0, 0, 1, 0),
        (JUN, 1, 700, 700, 0, 0, 0, 0, 0, 0),
    ],
    "source_inference_backtest": [
        ("0", O, "none", 1, 1, 1),
        ("1-2", P, "tie", 2, 1, 2 / 7),
        ("1-2", P, P, 2, 1, 2 / 7),
        ("1-2", O, P, 1, 1, 1 / 7),
        ("1-2", O, O, 2, 1, 2 / 7),
    ],
    "settlement_month_shift": [
        (MAR, MAR, P, 0, 4, 3, 2),
        (MAR, MAR, O, 0, 2, 2, 1),
        (MAR, APR, P, 1, 1, 1, 1),
        (MAR, APR, O, 1, 1, 1, 1),
        (MAR, APR, U, 1, 1, 1, 0),
        (MAR, JUN, P, 3, 1, 1, 1),
    ],
    "source_provenance": [
        (P, "tracked", 3, 1, 200),
        (P, "first_touch", 1, 1, 300),
        (P, "inferred", 1, 0, 0),
        (O, "tracked", 3, 1, 200),
        (O, "inferred", 1, 1, 400),
        (U, "none", 2, 2, 600),
    ],
    "stream_event_ingest": [
        ("bid", "7001", MAR, 11, 2200),
        ("bid", "7002", MAR, 2, 200),
        ("registration", "7001", MAR, 5, None),
        ("rejected", "stray", None, 1, None),
    ],
    "stream_first_bids program_id lot_id amount source copies": [
        ("7001", 1, 100, O, 2),
        *[("7001", *bid[:3], 1) for bid in BIDS[1:]],
        ("7002", 3, 100, P, 1),
    ],
    "stream_bid_matching ledger_bid_id gap_seconds": [
        *[(bid, 0) for bid in (11, 12, 13, 41, 51, 52, 71)],
        *[(bid, 1) for bid in (14, 42)],
    ],
    "stream_user_source": [
        (1, 2, 1, P, P),
        (2, 0, 2, O, O),
        (3, 1, 0, P, P),
        (4, 2, 0, P, P),
        (5, 0, 1, O, O),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(make_example_tables(), tmp_path_factory.mktemp("reports"))


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_job_returns_expected_rows(spark, refreshed, example, case):
    job_name, *columns = case.split()
    result = all_jobs()[job_name](spark, example, refreshed(example).warehouse.root)
    assert_same_rows(result.select(columns or "*"), EXPECTED[case])


def test_funnel_has_all_sixteen_metrics_and_both_shares(refreshed, example):
    # Values for partner, other, uncertain and Total, followed by the partner's share of the total and of clicks.
    expected = {
        "clicks": [5, 5, 5, 5, None, None],
        "total_items_with_bids": [6, 6, 6, 6, None, None],
        "registered": [2, 1, 1, 4, 0.5, 0.4],
        "bidders": [2, 2, 1, 5, 0.4, 0.4],
        "bid": [5, 4, 2, 11, 0.4545, None],
        "unique_underbidders": [0, 1, 0, 1, None, None],
        "avg_bids_per_user": [2.5, 2, 2, 2.2, None, None],
        "users_bid_more_than_one_lot": [1, 1, 0, 2, None, None],
        "winners": [2, 1, 2, 5, 0.4, 0.4],
        "total_winning_lots": [2, 2, 2, 6, 0.3333, None],
        "total_winning_value": [500, 600, 600, 1700, 0.2941, None],
        "avg_winning_lots_per_user": [1, 2, 1, 1.2, None, None],
        "buyers_premium": [100, 120, 120, 340, None, None],
        "commission": [20, 10, 20, 50, None, None],
        "total_commission": [120, 50, 140, 310, None, None],
        "uplift": [200, 100, 50, 350, None, None],
    }
    rows = {
        (row.event_type, row.user_source): row
        for row in refreshed(example).funnel.collect()
    }
    assert len(rows) == 64
    assert {
        m: [*(rows[m, source].value for source in (P, O, U, T)), *rows[m, P][-2:]]
        for m in expected
    } == expected
