"""Definitions of the tables written by a refresh. Each is named after the job that populates it."""

from bidtrail.sources.warehouse import Table

_BY_LOT_AND_HOUSE = ("lot_id", "house_id")
_TIER_AND_SOURCE_LAYOUT = {
    "clustered_by": ("price_tier", "user_source"),
    "divided_by": "price_tier",
}

# Raw layer
HOUSES = Table("houses", "Auction houses, one row per tracking program")
CLICKS = Table("extract_clicks", "Referral clicks of the period")
REGISTRATIONS = Table(
    "extract_registrations", "Completed registrations of the period", ordered_by=("ts",)
)
TRACKED_BIDS = Table(
    "extract_tracked_bids",
    "Bids seen by the tracker, repeats included",
    ordered_by=("ts",),
)
LISTING_EXTRACTS = Table(
    "extract_listings", "The house's listings in both catalogues", divided_by="store"
)
LOT_RESULTS = Table(
    "extract_lot_results",
    "Lots with prices, buyer and fees",
    ordered_by=("start_date",),
)
LEDGER_BIDS = Table(
    "extract_ledger_bids",
    "Bids accepted by the house",
    ordered_by=("lot_id", "bid_time"),
)

# Processed layer
LISTINGS = Table(
    "merge_listings", "The newest listing of each lot", ("lot_id", "category_id")
)
CLEAN_BIDS = Table(
    "clean_bids", "The earliest tracked bid per lot and amount", _BY_LOT_AND_HOUSE
)
LOTS = Table("normalize_amounts", "Lot results with whole-number prices")
LOT_BIDS = Table(
    "attach_bids",
    "Lots with their tracked bids, and sold lots without any",
    _BY_LOT_AND_HOUSE,
)
ATTRIBUTED_BIDS = Table(
    "attributed_bids", "Bids with their bidder and traffic source", _BY_LOT_AND_HOUSE
)
OUTCOMES = Table(
    "lot_outcomes", "Winning and losing bids of sold lots, with fees", _BY_LOT_AND_HOUSE
)

# Analytics layer
TIERS = Table(
    "price_tiers",
    "The price tier of each lot that has a bid or a sale",
    ordered_by=("lot_id",),
)
TIERED_BIDS = Table(
    "tiered_bids",
    "Attributed bids with their lot's price tier",
    **_TIER_AND_SOURCE_LAYOUT
)
TIERED_OUTCOMES = Table(
    "tiered_outcomes",
    "Bids on sold lots with the lot's price tier",
    **_TIER_AND_SOURCE_LAYOUT
)
UPLIFT = Table(
    "price_uplift",
    "How far the partner's bidders raised each sold lot's price",
    ("lot_id",),
)
FUNNEL = Table(
    "source_funnel", "Sixteen metrics from clicks to revenue, by traffic source"
)

# Tables queried by dashboards
DASHBOARD = (
    ATTRIBUTED_BIDS,
    OUTCOMES,
    TIERS,
    TIERED_BIDS,
    TIERED_OUTCOMES,
    UPLIFT,
    FUNNEL,
)

# Not part of a refresh
UPLOADED_LOT_RESULTS = Table(
    "uploaded_lot_results", "Prices and fees that were uploaded by hand"
)
