"""Attribute each bid to a traffic source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.terms import is_partner
from bidtrail.operators.keyed import lookup_join
from bidtrail.operators.ranges import find_hot_keys_from_counts, left_join_by_range
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize

_JOURNEY_KEY = ["lot_id", "user_id"]


def infer_user_source(bids: DataFrame, settings: Settings) -> DataFrame:
    """Infer each bidder's source by majority vote between partner and other, breaking ties by their first bid.

    Any third source is excluded from the vote, but can win the tie-break if it comes first.
    """
    votes = (
        bids.filter("user_id IS NOT NULL AND source IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("source") == settings.partner_source).alias(
                "partner_votes"
            ),
            F.count_if(F.col("source") == settings.other_source).alias("other_votes"),
            F.expr("min(struct(ts, lot_id, amount, source)).source AS first_source"),
        )
    )
    return with_majority_source(votes, settings)


def with_majority_source(votes: DataFrame, settings: Settings) -> DataFrame:
    """Add ``inferred_source``, derived from ``partner_votes``, ``other_votes`` and ``first_source``."""
    majority_source = (
        F.when(F.expr("partner_votes > other_votes"), settings.partner_source)
        .when(F.expr("other_votes > partner_votes"), settings.other_source)
        .otherwise(F.col("first_source"))
    )
    return votes.withColumn("inferred_source", majority_source)


def fill_missing_sources(bids: DataFrame, user_sources: DataFrame) -> DataFrame:
    """Fill null sources with the bidder's inferred source. Bids that already have a source are not shuffled."""
    inferred_sources = user_sources.selectExpr("user_id", "inferred_source AS source")
    filled_bids = lookup_join(
        bids.filter("source IS NULL").drop("source"), inferred_sources, ["user_id"]
    )
    return bids.filter("source IS NOT NULL").unionByName(filled_bids)


def attribute_bids(
    bids: DataFrame, user_sources: DataFrame, settings: Settings
) -> DataFrame:
    """Fill null sources as in ``fill_missing_sources``, and add ``user_source`` using first-touch attribution.

    If a bidder's first touch on a lot is the partner, all their bids on that lot are attributed to it. Other bids keep
    their own source, and the attribution does not carry over to the bidder's other lots.

    Both rules are evaluated on a five-column projection. The full rows are then joined once, to only the journeys that
    need updating, and the output is range-partitioned by lot.
    """
    projected_bids = bids.selectExpr(
        *_JOURNEY_KEY, "ts", "amount", "source", "source AS tracked"
    )
    journeys = (
        fill_missing_sources(projected_bids, user_sources)
        .groupBy(*_JOURNEY_KEY)
        .agg(
            F.expr("max(source) FILTER (WHERE tracked IS NULL) AS usual_source"),
            F.expr("min(struct(ts, amount, source)).source AS first_touch"),
            F.bool_and(is_partner("source", settings)).alias("is_all_partner"),
            F.count("*").alias("count"),
        )
        .withColumn(
            "is_referred",
            is_partner("first_touch", settings) & ~F.col("is_all_partner"),
        )
        .select(*_JOURNEY_KEY, "usual_source", "is_referred", "count")
    )
    journeys = materialize(journeys, "journeys")
    updates = journeys.filter("is_referred OR usual_source IS NOT NULL").drop("count")
    source = F.coalesce("source", "usual_source")
    user_source = F.when(F.col("is_referred"), settings.partner_source).otherwise(
        source
    )
    joined = left_join_by_range(
        bids, updates, _JOURNEY_KEY, find_hot_keys_from_counts(journeys, _JOURNEY_KEY)
    )
    return joined.withColumns({"source": source, "user_source": user_source}).select(
        *bids.columns, "user_source"
    )
