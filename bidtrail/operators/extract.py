"""Raw layer: extract tracker, catalogue and ledger data for one auction house and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import listing_lot_id, parse_integer, url_lot_id
from bidtrail.functions.terms import is_placed_bid, is_registration
from bidtrail.functions.times import month_of, in_time_range
from bidtrail.operators.keyed import first_per_key, lookup_join
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize


def get_house_id(houses: DataFrame, settings: Settings) -> int | None:
    """Return the catalogue id of the configured house, which may differ from its program id."""
    if settings.house_id is not None:
        return settings.house_id
    house = _filter_by_program(houses, settings).select("house_id").first()
    return house.house_id if house else None


def extract_clicks(click_log: DataFrame, settings: Settings) -> DataFrame:
    """Extract the program's referral clicks for the period, including duplicates."""
    return (
        _filter_by_program(click_log, settings)
        .filter(in_time_range("ts", settings.period_start, settings.period_end))
        .select("program_id", "url", "client_ip", "dimension1", "ts")
    )


def extract_registrations(event_log: DataFrame, settings: Settings) -> DataFrame:
    """Extract the program's completed registrations for the period, including duplicates."""
    return (
        _filter_by_program(event_log, settings)
        .filter(
            is_registration()
            & in_time_range("ts", settings.period_start, settings.period_end)
        )
        .select("program_id", "category", "action", "source", "session_id", "ts")
    )


def parse_placed_bids(event_log: DataFrame, settings: Settings) -> DataFrame:
    """Filter to placed bids and parse ``lot_id`` (from the URL) and ``amount``. Unparseable values become null."""
    return event_log.filter(is_placed_bid()).withColumns(
        {
            "lot_id": url_lot_id("url", settings.lot_id_pattern),
            "amount": parse_integer(F.col("value")),
        }
    )


def extract_placed_bids(event_log: DataFrame, settings: Settings) -> DataFrame:
    """Extract the program's placed bids for the period and its lookback window, with lot ids from URLs only."""
    events = _filter_by_program(event_log, settings).filter(
        in_time_range("ts", settings.lookback_start, settings.period_end)
    )
    return parse_placed_bids(events, settings).select(
        "program_id",
        "lot_id",
        "url",
        "category",
        "action",
        "label",
        "amount",
        "currency",
        "source",
        "session_id",
        "ts",
    )


def backfill_lot_ids(bids: DataFrame) -> DataFrame:
    """Backfill null lot ids with the lowest id seen for the same label.

    Bids placed outside the lot's page have no id in their URL. Those with a null label are never filled, as that would
    assign them to an unrelated lot. Nearly all bids already have an id, and these are not shuffled.
    """
    label_key = ["program_id", "label"]
    labels = bids.groupBy(label_key).agg(
        F.min("lot_id").alias("lot_id"), F.expr("any(lot_id IS NULL) AS is_needed")
    )
    min_lot_ids = labels.filter("is_needed").drop("is_needed")
    filled_bids = lookup_join(
        bids.filter("lot_id IS NULL").drop("lot_id"), min_lot_ids, label_key
    )
    return bids.filter("lot_id IS NOT NULL").unionByName(filled_bids)


def extract_tracked_bids(event_log: DataFrame, settings: Settings) -> DataFrame:
    """Extract the program's placed bids, including duplicates, with lot ids from the URL or backfilled by label."""
    parallelism = event_log.sparkSession.sparkContext.defaultParallelism
    if 2 * event_log.rdd.getNumPartitions() <= parallelism:
        # Parsing and writing cost more than scanning, so repartition a log with few input splits to use all cores.
        event_log = event_log.repartition(parallelism, "ts")
    # Sorting by lot clusters repeated URLs and labels, which improves file and shuffle compression.
    bids = extract_placed_bids(event_log, settings).sortWithinPartitions("lot_id", "ts")
    # The backfill reads its input three times. Materialize the parsed bids so the log is scanned only once.
    return backfill_lot_ids(materialize(bids, "placed-bids"))


def extract_listings(
    archive: DataFrame,
    live: DataFrame,
    categories: DataFrame,
    house_id: int | None,
    settings: Settings,
) -> DataFrame:
    """Extract the house's listings with lot id and category name, each from the catalogue covering its creation date."""
    archived = extract_catalogue("archive", archive, categories, house_id, settings)
    return archived.unionByName(
        extract_catalogue("live", live, categories, house_id, settings)
    )


def extract_catalogue(
    store: str,
    listings: DataFrame,
    categories: DataFrame,
    house_id: int | None,
    settings: Settings,
) -> DataFrame:
    """Extract the house's listings from one ``store``: ``archive`` before the cutover date, ``live`` from then on."""
    cutover = min(
        max(settings.catalogue_cutover, settings.lookback_start), settings.period_end
    )
    start, end = {
        "archive": (settings.lookback_start, cutover),
        "live": (cutover, settings.period_end),
    }[store]
    house_listings = listings.filter(
        in_time_range("created", start, end) & (F.col("house_id") == F.lit(house_id))
    )
    return lookup_join(house_listings, categories, ["category_id"]).select(
        F.lit(store).alias("store"),
        "listing_id",
        "title",
        listing_lot_id("url", settings.lot_id_pattern).alias("lot_id"),
        "url",
        "house_id",
        "category_id",
        F.col("name").alias("category_name"),
        "created",
        "updated",
    )


def extract_lot_results(
    auctions: DataFrame,
    inventory: DataFrame,
    categories: DataFrame,
    won_lots: DataFrame,
    winner_refs: DataFrame,
    bid_audit: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Extract all lots from auctions that ended in the period, with prices, buyer and fees for sold lots.

    ``month`` is the month the auction ended, which is when the house settles all its sales.
    """
    lots = inventory.withColumnRenamed("end_date", "lot_end_date")
    lots = lookup_join(
        lots.join(_filter_settled_auctions(auctions, settings), "auction_id"),
        categories,
        ["category_id"],
    )
    return lots.join(
        _get_latest_sales(won_lots, winner_refs, bid_audit), "lot_id", "left"
    ).select(
        "auction_id",
        "start_date",
        "end_date",
        month_of("end_date").alias("month"),
        "lot_id",
        F.col("name").alias("ledger_category"),
        "lot_end_date",
        "winning_bid_id",
        "winner_id",
        "hammer_price",
        "opening_price",
        "buyers_premium",
        "commission",
    )


def extract_ledger_bids(
    auctions: DataFrame,
    inventory: DataFrame,
    entered_bids: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Extract timestamped ledger bids for auctions that ended in the period, regardless of when they were placed."""
    lots = (
        inventory.select("lot_id", "auction_id")
        .join(_filter_settled_auctions(auctions, settings), "auction_id")
        .drop("start_date")
    )
    return lookup_join(
        entered_bids.filter("bid_time IS NOT NULL"), lots, ["lot_id"], "inner"
    ).select(
        "auction_id",
        "end_date",
        "lot_id",
        "ledger_bid_id",
        "user_id",
        "amount",
        "bid_time",
        "bid_type",
    )


def _filter_by_program(df: DataFrame, settings: Settings) -> DataFrame:
    return df.filter(F.col("program_id") == settings.program_id)


def _filter_settled_auctions(auctions: DataFrame, settings: Settings) -> DataFrame:
    return auctions.filter(
        in_time_range("end_date", settings.period_start, settings.period_end)
    )


def _get_latest_sales(
    won_lots: DataFrame, winner_refs: DataFrame, bid_audit: DataFrame
) -> DataFrame:
    """Return the latest sale per lot. A later record supersedes an earlier sale whose buyer defaulted."""
    latest_sales = first_per_key(won_lots, ["lot_id"], [F.desc("sale_id")])
    lowest_bids = bid_audit.groupBy("lot_id").agg(
        F.min("current_high_bid").alias("lowest_bid")
    )
    return lookup_join(
        latest_sales.join(lowest_bids, "lot_id", "left"), winner_refs, ["winner_ref"]
    ).selectExpr(
        "lot_id",
        "winning_bid_id",
        "user_id AS winner_id",
        "amount AS hammer_price",
        "coalesce(lowest_bid, amount) AS opening_price",
        "CAST(amount * premium_rate / 100 AS DECIMAL(28,6)) AS buyers_premium",
        "commission",
    )
