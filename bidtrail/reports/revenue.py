"""Winning value, fees and uplift, broken down by month, tier, category and auction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.numbers import to_money_decimal, money_total, sum_or_zero
from bidtrail.functions.terms import (
    TOTAL,
    is_partner,
    is_in_report_months,
    is_win,
    format_source,
)
from bidtrail.operators.keyed import lookup_join
from bidtrail.operators.percentiles import summarise_with_percentiles
from bidtrail.settings import Settings


def revenue_by_month_and_source(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate wins, buyers, value and fees by month and source, with subtotals. Buyers are distinct at each level."""
    fee_cols = ("buyers_premium", "commission", "total_commission", "house_fee")
    return (
        outcomes.filter(is_win())
        .groupBy(
            "month",
            format_source("user_source", settings).alias("user_source"),
            "user_id",
        )
        .agg(
            F.count("*").alias("wins"),
            F.sum("hammer_price").alias("winning_value"),
            *[F.sum(to_money_decimal(fee)).alias(fee) for fee in fee_cols],
        )
        .cube("month", "user_source")
        .agg(
            F.sum("wins").alias("wins"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("winning_value").alias("winning_value"),
            *map(money_total, fee_cols),
        )
        .fillna(TOTAL, ["month", "user_source"])
    )


def tier_source_summary(
    tiered_bids: DataFrame, tiered_outcomes: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate bids and wins in the report months by price tier and source."""
    group_keys = [
        "price_tier",
        format_source("user_source", settings).alias("user_source"),
    ]
    bid_stats = (
        tiered_bids.filter(is_in_report_months(settings))
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS bids"),
            F.expr("count(DISTINCT user_id) AS bidders"),
            F.expr("count(DISTINCT lot_id) AS lots"),
        )
    )
    win_stats = (
        tiered_outcomes.filter(is_in_report_months(settings))
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_win()).alias("wins"),
            F.sum(F.when(is_win(), F.col("hammer_price"))).alias("winning_value"),
        )
    )
    tier_window = Window.partitionBy("price_tier")
    shares = {
        "bid_share": F.try_divide("bids", F.sum("bids").over(tier_window)),
        "value_share": F.try_divide(
            "winning_value", F.sum("winning_value").over(tier_window)
        ),
    }
    return (
        bid_stats.join(win_stats, ["price_tier", "user_source"], "full")
        .fillna(0)
        .withColumns(shares)
    )


def category_source_summary(
    attributed_bids: DataFrame, outcomes: DataFrame, settings: Settings
) -> DataFrame:
    """Rank categories by the winning value attributed to the partner in the report months."""
    is_partner_source = is_partner("user_source", settings)
    bid_stats = (
        attributed_bids.filter(is_in_report_months(settings))
        .groupBy("category_name")
        .agg(
            F.count_distinct("lot_id").alias("lots"),
            F.count("*").alias("bids"),
            F.count_if(is_partner_source).alias("partner_bids"),
        )
    )
    win_stats = (
        outcomes.filter(is_in_report_months(settings) & is_win())
        .groupBy("category_name")
        .agg(
            F.sum("hammer_price").alias("winning_value"),
            F.sum(F.when(is_partner_source, F.col("hammer_price"))).alias(
                "partner_value"
            ),
        )
    )
    category_stats = lookup_join(
        bid_stats, win_stats, ["category_name"], nulls_match=True
    ).fillna(0)
    return category_stats.withColumns(
        {
            "partner_bid_share": F.try_divide("partner_bids", "bids"),
            "partner_value_share": F.try_divide("partner_value", "winning_value"),
            # The unpartitioned window is safe: there is one row per category, regardless of bid volume.
            "value_rank": F.rank().over(Window.orderBy(F.desc("partner_value"))),
        }
    )


def uplift_summary(uplift: DataFrame, settings: Settings) -> DataFrame:
    """Summarise uplift in the report months by price tier, method and whether the partner won the lot."""
    group_keys = ["price_tier", "calculation_method", "is_partner_win"]
    aggregates = {
        "lots": F.count("*"),
        "hammer_value": F.sum("hammer_price"),
        "lots_with_uplift": F.count("uplift"),
        "negative_lots": F.count_if(F.col("uplift") < 0),
        "total_uplift": F.sum("uplift"),
    }
    period_uplift = uplift.filter(is_in_report_months(settings))
    summary = summarise_with_percentiles(
        period_uplift, group_keys, "uplift", {"median_uplift": 50}, aggregates
    )
    return summary.withColumn(
        "uplift_share", F.try_divide("total_uplift", "hammer_value")
    )


def auction_statements(lots: DataFrame, uplift: DataFrame) -> DataFrame:
    """Build a settlement statement per auction. Unlike in the funnel, each sold lot is counted exactly once."""
    fee_cols = ("buyers_premium", "commission")
    return (
        lots.withColumns(
            {
                fee: F.when(F.expr("hammer_price IS NOT NULL"), F.col(fee))
                for fee in fee_cols
            }
        )
        .join(
            uplift.select("lot_id", "has_partner", "is_partner_win", "uplift"),
            "lot_id",
            "left",
        )
        .groupBy("auction_id", "month")
        .agg(
            F.expr("count(*) AS lots"),
            F.expr("count(hammer_price) AS sold_lots"),
            F.expr("count(hammer_price) / count(*) AS sell_through"),
            sum_or_zero("hammer_price").alias("hammer_value"),
            *map(money_total, fee_cols),
            sum_or_zero("has_partner").alias("partner_lots"),
            sum_or_zero("is_partner_win").alias("partner_wins"),
            sum_or_zero(F.expr("hammer_price * is_partner_win")).alias("partner_value"),
            sum_or_zero("uplift").alias("uplift"),
        )
    )
