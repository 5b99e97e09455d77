"""Canonical definitions of the business terms shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidtrail.functions.parsing import has_text
from bidtrail.settings import Settings

TOTAL = "Total"
WIN = "win"
NOT_WIN = "not_win"

# A lot cannot be bid up to the same amount twice, so these two columns uniquely identify a bid.
BID_KEY = ["lot_id", "amount"]


def is_bid_event() -> Column:
    """Match tracker events for placed bids, with or without a value."""
    return F.expr("category = 'bid' AND action = 'placed'")


def is_placed_bid() -> Column:
    """Match bid events with a non-blank value, even if it cannot be parsed."""
    return is_bid_event() & has_text("value")


def is_registration() -> Column:
    """Match tracker events for completed registrations."""
    return F.expr("category = 'registration' AND action = 'completed'")


def is_win() -> Column:
    """Match the winning rows of sold lots."""
    return F.col("winning_sign") == WIN


def is_partner(source_col: str, settings: Settings) -> Column:
    """Check whether the source is the partner. Null-safe: a null source returns false."""
    return F.col(source_col).eqNullSafe(settings.partner_source)


def format_source(source_col: Column | str, settings: Settings) -> Column:
    """Format a source for reports, replacing null with the unknown-source label."""
    return F.coalesce(source_col, F.lit(settings.unknown_source))


def is_in_report_months(settings: Settings) -> Column:
    """Match rows whose ``month`` is one of the funnel's reporting months."""
    return F.col("month").isin(settings.report_months)
