"""Generate small, random, synthetic source tables for the tests.

Values come from low-cardinality domains, so that ties, duplicates, nulls, orphaned foreign keys and boundary
timestamps occur in combinations that are rare in realistic data.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bidtrail.sources.schemas import SCHEMAS

LOT_IDS = range(1, 161)
USER_IDS = range(1, 60)
AMOUNTS = [100, 200, 300, 400, 500, 600]
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2024-11-30 23:59:59",
        "2024-12-01 00:00:00",
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
        "2025-03-09 10:00:00",
        "2025-03-09 10:30:00",
        "2025-03-10 09:00:00",
        "2025-05-31 23:59:59",
        "2025-06-01 00:00:00",
        "2025-08-01 00:00:00",
        "2025-10-01 00:00:00",
        "2025-11-02 08:30:00",
        "2025-11-02 09:30:00",
        "2025-12-10 12:00:00",
        "2025-12-31 23:59:59",
        "2026-01-01 00:00:00",
    )
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    r"\N",
    r"\\N",
    "a,b",
    'say "no"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "Öl",
    "#1",
    "😀",
]
DIRTY_VALUES = [
    "",
    " \t",
    " 200\n",
    "+300",
    "-100",
    "0",
    "200.00",
    "2 kr",
    "５００",
    "9" * 19,
    "\x01100",
    " ",
]
URL_SUFFIXES = ["?x=3", "/", "#top", "#p3", " ", "\n", "?a=1?b=2"]
URLS_WITHOUT_LOT_ID = [
    "",
    "https://h7.example/mine",
    "https://h7.example/v?slot=1&lot=x&lot=12#3",
    "/lot/" + "9" * 20,
    "7",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve source tables. The log tables are sorted by load time."""
    rng = random.Random(seed)

    def pick_or_null(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def maybe_use(value, default, probability=0.1):
        return value if rng.random() < probability else default

    def pick_skewed_lot_id():
        return min(rng.choice(LOT_IDS), rng.choice(LOT_IDS), rng.choice(LOT_IDS))

    def make_timestamp(lot_id):
        base = maybe_use(
            rng.choice(BOUNDARY_TIMESTAMPS),
            BOUNDARY_TIMESTAMPS[lot_id % len(BOUNDARY_TIMESTAMPS)],
            0.3,
        )
        return pick_or_null(
            [base + timedelta(seconds=s) for s in (0, 0, 0.999, 1, 1.999999, 2, 40)],
            0.03,
        )

    def make_url(lot_id):
        lot_url = f"https://h7.example/lot/{lot_id}" + maybe_use(
            rng.choice(URL_SUFFIXES), "", 0.15
        )
        return maybe_use(pick_or_null(URLS_WITHOUT_LOT_ID, 0.5), lot_url)

    def make_loaded_at(ts):
        lag_hours = maybe_use(
            rng.choice([-1, 48, 48.001, 900, 5000]), rng.choice([0, 1, 30]), 0.25
        )
        return (ts or rng.choice(BOUNDARY_TIMESTAMPS)) + timedelta(hours=lag_hours)

    def pick_program_id():
        return maybe_use(pick_or_null(["7002", "site_a", "stray"], 0.2), "7001")

    def make_event():
        lot_id = pick_skewed_lot_id()
        ts = make_timestamp(lot_id)
        edge_case_kind = (
            pick_or_null(["bid", "Bid", "lot", "registration"]),
            pick_or_null(["placed", "viewed", "completed"]),
        )
        kind = maybe_use(
            edge_case_kind, maybe_use(("registration", "completed"), ("bid", "placed"))
        )
        label = maybe_use(pick_or_null(EDGE_CASE_TEXTS, 0.4), f"lot {lot_id}", 0.15)
        value = maybe_use(pick_or_null(DIRTY_VALUES), str(rng.choice(AMOUNTS)))
        source = pick_or_null(["partner", "partner", "other", "other", "email"], 0.3)
        details = (
            pick_or_null(["SEK", "EUR"]),
            source,
            pick_or_null(range(1, maybe_use(12, 900, 0.3)), 0.15),
        )
        return (
            pick_program_id(),
            make_url(lot_id),
            *kind,
            label,
            value,
            *details,
            ts,
            make_loaded_at(ts),
        )

    def make_click():
        lot_id = pick_skewed_lot_id()
        ts = make_timestamp(maybe_use(4, lot_id, 0.3))
        return (
            pick_program_id(),
            make_url(lot_id),
            pick_or_null(["192.0.2.1", "2001:db8::1"]),
            pick_or_null(EDGE_CASE_TEXTS, 0.3),
            ts,
            make_loaded_at(ts),
        )

    def make_log(make_row, size):
        rows = [make_row() for _ in range(size)]
        rows += [
            (*row[:-1], maybe_use(make_loaded_at(row[-2]), row[-1], 0.5))
            for row in rng.sample(rows, size // 10)
        ]
        return sorted(rows, key=lambda row: row[-1])

    def make_listing(listing_id):
        details = (
            make_url(rng.choice(LOT_IDS)),
            pick_or_null([71, 71, 71, 72]),
            pick_or_null(range(1, 7)),
        )
        return (
            listing_id,
            pick_or_null(EDGE_CASE_TEXTS),
            *details,
            pick_or_null(BOUNDARY_TIMESTAMPS),
            pick_or_null(BOUNDARY_TIMESTAMPS[9:12], 0.3),
        )

    def make_entered_bid(bid_id):
        lot_id = pick_skewed_lot_id()
        return (
            bid_id,
            pick_or_null(USER_IDS, 0.1),
            pick_or_null([lot_id]),
            pick_or_null(AMOUNTS),
            make_timestamp(lot_id),
            pick_or_null(["web", "max"]),
        )

    def pick_amount(values, null_rate=0.1):
        return pick_or_null(
            [Decimal(value) + Decimal(maybe_use("0.50", "0")) for value in values],
            null_rate,
        )

    def make_sale(sale_id):
        bid = rng.choice(entered_bids)
        lot_id = maybe_use(pick_or_null(range(1, 170)), bid[2], 0.5)
        fees = (pick_amount([15, 22]), pick_amount([30, 45]))
        return (
            sale_id,
            lot_id,
            pick_amount([0, *AMOUNTS, 900, 1001]),
            pick_or_null([bid[0]], 0.3),
            pick_or_null(range(1, 45)),
            *fees,
        )

    entered_bids = [
        make_entered_bid(bid_id) for bid_id in rng.sample(range(1, 2000), 800)
    ]
    archived_listings = [make_listing(listing_id) for listing_id in range(200)]
    overlapping_listings = [
        maybe_use(make_listing(row[0]), row, 0.4) for row in archived_listings[120:]
    ]
    return {
        "event_log": make_log(make_event, 1500),
        "click_log": make_log(make_click, 700),
        "listings_archive": archived_listings,
        "listings_live": overlapping_listings
        + [make_listing(listing_id) for listing_id in range(200, 330)],
        "categories": [
            (1, "Rugs"),
            (2, "Rugs"),
            (3, None),
            (4, "Objets d’art"),
            (5, ""),
        ],
        "houses": [
            ("7001", 71, 'The "Öl" Rooms', False, "two;\nsites"),
            ("7002", 7001, " padded ", None, ""),
            ("site_a", None, None, True, "cr\r\nlf, and more\r"),
            ("idle", 73, "NULL", True, None),
        ],
        "auctions": [
            (
                auction_id,
                pick_or_null(BOUNDARY_TIMESTAMPS),
                pick_or_null(BOUNDARY_TIMESTAMPS[2:]),
            )
            for auction_id in range(1, 41)
        ],
        "inventory": [
            (
                lot_id,
                pick_or_null(range(1, 43)),
                pick_or_null(range(1, 7)),
                pick_or_null(BOUNDARY_TIMESTAMPS),
            )
            for lot_id in LOT_IDS
        ],
        "entered_bids": entered_bids,
        "bid_audit": [
            (pick_or_null(LOT_IDS), pick_amount([0, 50, 99, 150, 350], 0.3))
            for _ in range(250)
        ],
        "won_lots": [make_sale(sale_id) for sale_id in range(1, 220)],
        "winner_refs": [
            (ref, pick_or_null(range(1, 70), 0.15)) for ref in range(1, 41)
        ],
    }


def write_rows(name: str, rows: list[tuple], path: Path) -> None:
    """Write rows of a source table as one Parquet file, with timezone-naive timestamps."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE declared ({SCHEMAS[name]})")
        schema = connection.table("declared").to_arrow_table().schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(tables: Mapping[str, list[tuple]], source_dir: Path) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(name, tables.get(name, []), source_dir / f"{name}.parquet")
    return str(source_dir)
