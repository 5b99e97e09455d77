"""Markov chain attribution: credit each traffic source by the drop in win probability when it is removed."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.terms import is_win, format_source
from bidtrail.operators.keyed import union_by_name
from bidtrail.operators.running import add_running_aggregates
from bidtrail.settings import Settings

_RESULT_SCHEMA = (
    "price_tier STRING, source STRING, win_probability DOUBLE, probability_without DOUBLE, "
    "removal_effect DOUBLE, credit_share DOUBLE"
)


def count_journey_transitions(
    outcomes: DataFrame, tiers: DataFrame, settings: Settings
) -> DataFrame:
    """Count, per tier, the transitions between sources in each bidder's sequence of bids on a lot.

    A null ``origin`` marks the start of a journey and a null ``target`` its end. ``wins`` counts the winning journeys.
    """
    journey_key = ["lot_id", "user_id"]
    order_by = ["ts", "amount", "source"]
    bids = outcomes.where("user_id IS NOT NULL")
    touchpoints = add_running_aggregates(
        bids.select(*journey_key, *order_by),
        journey_key,
        order_by,
        greatest={"previous": F.struct(order_by)},
    )
    origin = F.when(
        F.col("previous").isNotNull(), format_source("previous.source", settings)
    )
    transitions = touchpoints.select(
        "lot_id",
        origin.alias("origin"),
        format_source("source", settings).alias("target"),
    )
    terminal_transitions = bids.groupBy(journey_key).agg(
        format_source(F.max(F.struct(order_by))["source"], settings).alias("origin"),
        F.bool_or(is_win()).alias("won"),
    )
    return (
        union_by_name(transitions, terminal_transitions)
        .groupBy("lot_id", "origin", "target")
        .agg(F.count("*").alias("moves"), F.count_if("won").alias("wins"))
        .join(tiers, "lot_id")
        .groupBy("price_tier", "origin", "target")
        .agg(F.sum("moves").alias("moves"), F.sum("wins").alias("wins"))
    )


def compute_markov_attribution(
    outcomes: DataFrame, tiers: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each source's removal effect from a first-order Markov chain of the journeys in each tier.

    Spark aggregates the transition counts, leaving a linear system per tier with one equation per source.
    """
    transitions = count_journey_transitions(outcomes, tiers, settings)
    return transitions.groupBy("price_tier").applyInPandas(
        _make_chain_solver(), _RESULT_SCHEMA
    )


def _make_chain_solver() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return the solver as a closure, which Spark serializes by value, so executors don't need this package."""

    def solve(counts: pd.DataFrame) -> pd.DataFrame:
        sources = pd.Index(sorted(counts["origin"].dropna().unique()))
        # Index 0 is the start state for origins and the end state for targets.
        origin_idx, target_idx = (
            sources.get_indexer(counts[column]) + 1 for column in ("origin", "target")
        )
        outgoing_counts = np.bincount(origin_idx, counts["moves"])
        transition_matrix = np.zeros((len(outgoing_counts), len(outgoing_counts)))
        transition_matrix[origin_idx, target_idx] = (
            counts["moves"] / outgoing_counts[origin_idx]
        )
        transition_matrix[:, 0] = 0
        expected_visits = np.linalg.inv(
            np.eye(len(outgoing_counts)) - transition_matrix
        )
        win_probs = expected_visits @ (
            np.bincount(origin_idx, counts["wins"]) / outgoing_counts
        )
        # Removing a source removes the wins of exactly those journeys that visit it at least once.
        visit_probs = expected_visits[0, 1:] / np.diag(expected_visits)[1:]
        probs_without_source = win_probs[0] - visit_probs * win_probs[1:]
        probs_without_source[probs_without_source < 1e-12 * win_probs[0]] = 0
        removal_effects = (
            1 - probs_without_source / win_probs[0]
            if win_probs[0] > 0
            else np.full(len(sources), np.nan)
        )
        return pd.DataFrame(
            {
                "price_tier": counts["price_tier"].iloc[0],
                "source": sources,
                "win_probability": win_probs[0],
                "probability_without": probs_without_source,
                "removal_effect": removal_effects,
                "credit_share": removal_effects / removal_effects.sum(),
            }
        )

    return solve
