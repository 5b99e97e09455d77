"""Explicit schemas for the twelve source tables. Schema inference is not used; timestamps are UTC."""

_LISTINGS_SCHEMA = (
    "listing_id BIGINT, title STRING, url STRING, house_id BIGINT, category_id BIGINT, "
    "created TIMESTAMP, updated TIMESTAMP"
)

SCHEMAS = {
    # The partner's web tracker records the traffic source and browser session, but not the user.
    "event_log": (
        "program_id STRING, url STRING, category STRING, action STRING, label STRING, value STRING, "
        "currency STRING, source STRING, session_id BIGINT, ts TIMESTAMP, loaded_at TIMESTAMP"
    ),
    "click_log": (
        "program_id STRING, url STRING, client_ip STRING, dimension1 STRING, "
        "ts TIMESTAMP, loaded_at TIMESTAMP"
    ),
    # The partner's catalogue and its lookup tables.
    "listings_archive": _LISTINGS_SCHEMA,
    "listings_live": _LISTINGS_SCHEMA,
    "categories": "category_id BIGINT, name STRING",
    "houses": "program_id STRING, house_id BIGINT, house_name STRING, is_client BOOLEAN, note STRING",
    # The house's ledger records users and sales, but not the traffic source.
    "auctions": "auction_id BIGINT, start_date TIMESTAMP, end_date TIMESTAMP",
    "inventory": "lot_id BIGINT, auction_id BIGINT, category_id BIGINT, end_date TIMESTAMP",
    "entered_bids": (
        "ledger_bid_id BIGINT, user_id BIGINT, lot_id BIGINT, amount BIGINT, "
        "bid_time TIMESTAMP, bid_type STRING"
    ),
    "bid_audit": "lot_id BIGINT, current_high_bid DECIMAL(18,2)",
    "won_lots": (
        "sale_id BIGINT, lot_id BIGINT, amount DECIMAL(18,2), winning_bid_id BIGINT, winner_ref BIGINT, "
        "premium_rate DECIMAL(5,2), commission DECIMAL(18,2)"
    ),
    "winner_refs": "winner_ref BIGINT, user_id BIGINT",
}

LEDGER_TABLES = (
    "auctions",
    "inventory",
    "entered_bids",
    "bid_audit",
    "won_lots",
    "winner_refs",
)
