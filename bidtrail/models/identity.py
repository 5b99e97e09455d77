"""Resolve bidder identities through shared browser sessions. Sessions expire, so on their own they overcount users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.graph import connected_components, find_nearest_seeds
from bidtrail.operators.keyed import lookup_join
from bidtrail.sources.scratch import materialize


def cluster_identities(matched_bids: DataFrame) -> DataFrame:
    """Assign each user with a session to a cluster: their connected component in the user-session graph."""
    edges_df = _build_user_session_edges(matched_bids)
    session_counts_df = edges_df.groupBy("member").agg(
        F.count("*").alias("own_sessions")
    )
    # Attribute each session to its lowest user ID, so summing over a cluster does not double-count shared sessions.
    session_owners_df = edges_df.groupBy("hub").agg(F.min("member").alias("member"))
    users_df = (
        connected_components(edges_df)
        .join(session_counts_df, "member")
        .join(
            session_owners_df.groupBy("member").agg(
                F.count("*").alias("counted_sessions")
            ),
            "member",
            "left",
        )
    )
    cluster_sizes_df = users_df.groupBy("component").agg(
        F.count("*").alias("cluster_users"),
        F.sum("counted_sessions").alias("cluster_sessions"),
    )
    return lookup_join(users_df, cluster_sizes_df, ["component"], "inner").selectExpr(
        "member AS user_id",
        "component AS cluster_id",
        "cluster_users",
        "cluster_sessions",
        "own_sessions",
    )


def propagate_source(matched_bids: DataFrame, user_sources: DataFrame) -> DataFrame:
    """Label each user with a session with the nearest seed user's inferred source, or null if none is reachable."""
    edges_df = _build_user_session_edges(matched_bids)
    nearest_seeds_df = find_nearest_seeds(
        edges_df, user_sources.selectExpr("user_id AS member")
    )
    labeled_df = lookup_join(
        nearest_seeds_df,
        user_sources.selectExpr("user_id AS seed", "inferred_source"),
        ["seed"],
    )
    return (
        edges_df.select("member")
        .distinct()
        .join(labeled_df, "member", "left")
        .selectExpr(
            "member AS user_id",
            "inferred_source AS source",
            "seed AS seed_user_id",
            "hops",
        )
    )


def _build_user_session_edges(matched_bids: DataFrame) -> DataFrame:
    edges_df = (
        matched_bids.selectExpr("user_id AS member", "session_id AS hub")
        .dropna()
        .distinct()
    )
    return materialize(edges_df, "links")
