"""Upsert batches of catalogue listings into a table holding the latest listing per lot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.incremental.keyed_table import KeyedTable
from bidtrail.operators.prepare import LISTING_RECENCY_ORDER
from bidtrail.sources.warehouse import Table, Warehouse

CURRENT_LISTINGS = Table(
    "current_listings",
    "The newest listing of each lot, kept current by merging",
    ("lot_id", "category_id"),
)


def get_listings_table(warehouse: Warehouse) -> KeyedTable:
    """Return the listings table maintained by ``upsert_listings``."""
    return KeyedTable(warehouse, CURRENT_LISTINGS, ["lot_id"])


def upsert_listings(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert extracted listings. Older rows never overwrite newer ones, so batches can be replayed or reordered.

    ``change`` records where a lot has appeared: ``kept`` for the archive only, ``inserted`` for the live catalogue
    only, and ``replaced`` for both.
    """
    table = get_listings_table(warehouse)
    incoming = batch.withColumn(
        "change", F.expr("IF(store = 'archive', 'kept', 'inserted')")
    ).drop("store")
    if not table.exists:
        table.merge(_get_latest_listings(incoming))
        return
    existing = table.read_among(incoming.select("lot_id"))
    table.exchange(existing, _get_latest_listings(existing.unionByName(incoming)))


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    latest_listing = F.max_by(
        F.struct(listings.drop("change").columns), F.struct(LISTING_RECENCY_ORDER)
    )
    change_type = F.expr("IF(min(change) = max(change), min(change), 'replaced')")
    latest_per_lot = listings.groupBy("lot_id").agg(
        latest_listing.alias("newest"), change_type.alias("change")
    )
    return latest_per_lot.select("newest.*", "change")
