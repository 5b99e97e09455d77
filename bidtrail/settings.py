"""Study configuration: the auction house, reporting period and business constants."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Settings:
    """Configuration for one study. The defaults describe the pilot auction house in 2025.

    Dates are interpreted as midnight UTC. Periods are start-inclusive and end-exclusive.

    Attributes:
        program_id: The house's tracking program id.
        house_id: The house's catalogue id. By default it is looked up by program in the house list.
        period_start: Earliest auction end date to report on (inclusive).
        period_end: End of the reporting period (exclusive).
        excluded_months: Months (``yyyy-MM``) excluded from the funnel because of tracking outages.
        lookback_months: Number of months before the period to read bids and listings from, because an
            auction is settled in the month it ends but opens earlier.
        catalogue_cutover: Listings created before this date are read from the archived catalogue, the
            rest from the live catalogue.
        partner_source: The traffic source being evaluated.
        other_source: The traffic source to compare it with.
        unknown_source: Label used in reports for a missing source.
        lot_id_pattern: Java regular expression whose first capture group extracts the lot id from tracker and
            listing URLs, for houses whose URLs do not end in the lot id.
        match_tolerance_seconds: Maximum clock skew for a strict match between a tracked bid and a ledger bid.
        default_currency: Fallback currency for untracked sales.
        default_is_client: Fallback client flag for untracked sales.
        house_fee_rate: Fraction of the hammer price that the house pays on each win.
        tier_percentiles: Lot price percentiles used as the lower bounds of the Mid and High tiers.
        approximate_tiers: Use single-pass approximate percentiles instead of exact ones.
    """

    program_id: str = "7001"
    house_id: int | None = None
    period_start: date = date(2025, 1, 1)
    period_end: date = date(2026, 1, 1)
    excluded_months: tuple[str, ...] = ("2025-06", "2025-07")
    lookback_months: int = 1
    catalogue_cutover: date = date(2025, 6, 1)
    partner_source: str = "partner"
    other_source: str = "other"
    unknown_source: str = "uncertain"
    lot_id_pattern: str | None = None
    match_tolerance_seconds: int = 1
    default_currency: str = "SEK"
    default_is_client: bool = True
    house_fee_rate: Decimal = Decimal("0.015")
    tier_percentiles: tuple[int, int] = (50, 80)
    approximate_tiers: bool = False

    def __post_init__(self) -> None:
        if self.period_start >= self.period_end:
            raise ValueError("period_start must lie before period_end")
        if self.lookback_months < 0 or self.match_tolerance_seconds < 0:
            raise ValueError(
                "lookback_months and match_tolerance_seconds must not be negative"
            )
        if (
            len(self.tier_percentiles) != 2
            or not 0 < self.tier_percentiles[0] <= self.tier_percentiles[1] < 100
        ):
            raise ValueError(
                "tier_percentiles must be two ascending numbers between 0 and 100"
            )
        for month in self.excluded_months:
            parse_month_start(month)

    @property
    def fingerprint(self) -> str:
        """A comparable representation of the settings, ignoring excluded months, which only affect the funnel."""
        return repr(replace(self, excluded_months=()))

    @property
    def lookback_start(self) -> date:
        """Start date of the lookback window for bids and listings."""
        return add_months(self.period_start, -self.lookback_months)

    @property
    def months(self) -> list[str]:
        """All months that overlap the period, as ``yyyy-MM``."""
        months, day = [], self.period_start
        while day < self.period_end:
            months.append(f"{day:%Y-%m}")
            day = add_months(day, 1)
        return months

    @property
    def report_months(self) -> list[str]:
        """The months included in the funnel."""
        return [month for month in self.months if month not in self.excluded_months]


def parse_month_start(month: str) -> date:
    """Parse a ``yyyy-MM`` string into the first day of that month."""
    try:
        return date.fromisoformat(f"{month}-01")
    except ValueError:
        raise ValueError(f"{month!r} is not a month in the form yyyy-MM") from None


PILOT = Settings()
