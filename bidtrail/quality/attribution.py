"""Measure how much the attribution rules make reported figures deviate from the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.numbers import sum_or_zero
from bidtrail.functions.terms import is_in_report_months, is_win, format_source
from bidtrail.functions.times import month_of, months_apart
from bidtrail.operators.attribution import attribute_bids
from bidtrail.operators.keyed import union_by_name
from bidtrail.operators.outcomes import resolve_outcomes
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize


def revenue_reconciliation(lots_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Reconcile ledger sales with the reported winning value for each month.

    ``attributed_value`` equals ``ledger_value`` plus the value double-counted on lots with multiple wins, minus the
    value of sold lots with no win.
    """
    checks = {
        "synthetic_wins": "match_type = 'synthetic'",
        "stand_in_wins": "match_type = 'winning'",
        "wrong_buyer_wins": "user_id <> winner_id",
    }
    win_counts_df = (
        outcomes_df.filter(is_win())
        .groupBy("lot_id")
        .agg(
            F.count("*").alias("wins"),
            *[F.count_if(F.expr(expr)).alias(name) for name, expr in checks.items()],
        )
    )
    return (
        lots_df.filter("hammer_price IS NOT NULL")
        .join(win_counts_df, "lot_id", "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("sold_lots"),
            sum_or_zero("hammer_price").alias("ledger_value"),
            sum_or_zero(F.expr("hammer_price * wins")).alias("attributed_value"),
            F.expr("count_if(wins > 1) AS multi_win_lots"),
            sum_or_zero(F.expr("hammer_price * (wins - 1)")).alias(
                "double_counted_value"
            ),
            sum_or_zero(F.expr("IF(wins IS NULL, hammer_price, 0)")).alias(
                "lost_value"
            ),
            *[sum_or_zero(name).alias(name) for name in checks],
        )
    )


def source_inference_backtest(
    user_sources_df: DataFrame, settings: Settings
) -> DataFrame:
    """Run a leave-one-out backtest of majority-vote source inference on bids with a known source.

    All of a user's bids from one source have the same leave-one-out history, so aggregate vote counts are sufficient.
    """
    partner = F.lit(settings.partner_source)
    other = F.lit(settings.other_source)
    unpivoted_votes = F.stack(
        F.lit(2),
        *(partner, other, "partner_votes", "other_votes"),
        *(other, partner, "other_votes", "partner_votes"),
    ).alias("actual_source", "rival_source", "own", "rival")
    n_votes = F.expr("own - 1 + rival")
    bucket = (
        F.when(n_votes == 0, "0")
        .when(n_votes <= 2, "1-2")
        .when(n_votes <= 9, "3-9")
        .otherwise("10+")
    )
    prediction = (
        F.when(n_votes == 0, "none")
        .when(F.expr("own - 1 > rival"), F.col("actual_source"))
        .when(F.expr("own - 1 < rival"), F.col("rival_source"))
        .otherwise("tie")
    )
    return (
        user_sources_df.select(unpivoted_votes)
        .filter("own > 0")
        .groupBy(
            bucket.alias("history_band"),
            "actual_source",
            prediction.alias("predicted_source"),
        )
        .agg(F.sum("own").alias("bids"), F.count("*").alias("users"))
        .withColumn(
            "band_share",
            F.col("bids") / F.sum("bids").over(Window.partitionBy("history_band")),
        )
    )


def settlement_month_shift(
    attributed_bids_df: DataFrame, settings: Settings
) -> DataFrame:
    """Count bids, lots and bidders by source, bid month and settlement month (the auction month used for reporting)."""
    group_keys = {
        "bid_month": month_of("ts"),
        "settlement_month": F.col("month"),
        "user_source": format_source("user_source", settings),
    }
    months_shifted = months_apart("bid_month", "settlement_month").alias(
        "months_shifted"
    )
    return (
        attributed_bids_df.filter("ts IS NOT NULL")
        .withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS bids"),
            F.expr("count(DISTINCT lot_id) AS lots"),
            F.expr("count(DISTINCT user_id) AS bidders"),
        )
        .select(*group_keys, months_shifted, "bids", "lots", "bidders")
    )


def untracked_wins(outcomes_df: DataFrame, ledger_bids_df: DataFrame) -> DataFrame:
    """Return wins imputed from the sale record, with the winning bid's type and time from the ledger.

    The tracker does not capture phone, absentee or automatic bids. An untracked web bid indicates a tracking gap.
    """
    wins_df = (
        outcomes_df.filter(is_win())
        .filter("match_type IN ('winning', 'synthetic')")
        .drop("bid_type")
    )
    bid_details_df = ledger_bids_df.select(
        "lot_id", "ledger_bid_id", "bid_type", "bid_time"
    )
    return wins_df.join(bid_details_df, ["lot_id", "ledger_bid_id"], "left").select(
        "lot_id",
        "month",
        "hammer_price",
        "user_id",
        "user_source",
        "match_type",
        "bid_type",
        "bid_time",
    )


def source_provenance(
    filled_bids_df: DataFrame, user_sources_df: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate reported bids and wins by source and attribution basis (tracked, first-touch, inferred or none)."""
    bids_df = attribute_bids(
        filled_bids_df.withColumn("tracked_source", F.col("source")),
        user_sources_df,
        settings,
    )
    basis = (
        F.when(F.expr("user_source IS DISTINCT FROM source"), "first_touch")
        .when(F.expr("tracked_source IS NOT NULL"), "tracked")
        .otherwise("inferred")
    )
    bids_df = materialize(
        bids_df.filter(is_in_report_months(settings)).withColumn("basis", basis), "bids"
    )
    wins_df = resolve_outcomes(bids_df).filter(is_win())
    return (
        union_by_name(
            bids_df.select("user_source", "basis"),
            wins_df.select("user_source", "basis", "hammer_price"),
        )
        .groupBy(
            format_source("user_source", settings).alias("user_source"),
            F.expr("IF(user_source IS NULL, 'none', basis) AS basis"),
        )
        .agg(
            F.expr("count_if(hammer_price IS NULL) AS bids"),
            F.expr("count(hammer_price) AS wins"),
            sum_or_zero("hammer_price").alias("winning_value"),
        )
    )
