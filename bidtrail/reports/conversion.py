"""Conversion reports: click-to-bid, registration-to-win and attribution model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import url_lot_id
from bidtrail.functions.terms import (
    BID_KEY,
    is_partner,
    is_in_report_months,
    is_win,
    format_source,
)
from bidtrail.functions.times import month_of, seconds_between
from bidtrail.operators.keyed import first_per_key, lookup_join, union_by_name
from bidtrail.operators.percentiles import summarise_with_percentiles
from bidtrail.operators.running import add_running_aggregates
from bidtrail.settings import Settings


def click_to_bid(
    clean_bids: DataFrame, clicks: DataFrame, settings: Settings
) -> DataFrame:
    """Attribute each partner bid to the latest click on its lot at or before the bid time.

    This as-of join unions clicks and bids into one timeline per lot to avoid a many-to-many join.
    """
    partner_bids = (
        clean_bids.filter(is_partner("source", settings))
        .select(*BID_KEY, "ts")
        .dropna(subset=BID_KEY)
    )
    lot_clicks = (
        clicks.groupBy(url_lot_id("url", settings.lot_id_pattern).alias("lot_id"), "ts")
        .agg(
            F.count("*").alias("clicks"),
            F.min(F.struct("ts", "dimension1")).alias("click"),
        )
        .filter("lot_id IS NOT NULL")
    )
    timeline = add_running_aggregates(
        union_by_name(
            lot_clicks.withColumn("is_bid", F.lit(False)),
            partner_bids.withColumn("is_bid", F.lit(True)),
        ),
        ["lot_id"],
        ["ts", "is_bid", "amount"],
        greatest={"last_click": F.col("click")},
        sums={"earlier_clicks": F.col("clicks")},
    )
    return timeline.filter("is_bid").select(
        *BID_KEY,
        "ts",
        F.col("last_click.ts").alias("click_ts"),
        F.col("last_click.dimension1").alias("placement"),
        seconds_between("last_click.ts", "ts").alias("lag_seconds"),
        "earlier_clicks",
    )


def placement_performance(
    clicks: DataFrame, click_attributed_bids: DataFrame, settings: Settings
) -> DataFrame:
    """Count clicks in the report months per placement, with their partner bids from ``click_to_bid``.

    Placement names are trimmed and lowercased, and empty strings become null.
    """
    events = union_by_name(
        clicks.selectExpr("dimension1 AS placement", "ts AS click_ts"),
        click_attributed_bids.select("placement", "click_ts", "lag_seconds"),
    )
    events = events.filter(month_of("click_ts").isin(settings.report_months))
    events = events.withColumn(
        "placement", F.expr("nullif(lower(trim(placement)), '')")
    )
    counts = {
        "clicks": F.expr("count_if(lag_seconds IS NULL)"),
        "bids": F.count("lag_seconds"),
    }
    summary = summarise_with_percentiles(
        events, ["placement"], "lag_seconds", {"median_lag_seconds": 50}, counts
    )
    return summary.withColumn("bids_per_click", F.try_divide("bids", "clicks"))


def registration_conversion(
    registrations: DataFrame,
    tracked_bids: DataFrame,
    outcomes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count sessions by the month and source of their first registration, and how many converted to bids and wins."""
    sessions = first_per_key(
        registrations.filter("session_id IS NOT NULL"), ["session_id"], ["ts", "source"]
    )
    sessions = sessions.select(
        "session_id",
        F.col("ts").alias("registered_at"),
        month_of("ts").alias("month"),
        format_source("source", settings).alias("source"),
    )
    events = union_by_name(
        tracked_bids.selectExpr("session_id", "ts", "false AS is_win"),
        outcomes.filter(is_win()).selectExpr("session_id", "ts", "true AS is_win"),
    )
    conversions = (
        lookup_join(events.distinct(), sessions, ["session_id"], "inner")
        .filter("ts >= registered_at")
        .groupBy("session_id")
        .agg(
            F.expr("min(ts) FILTER (WHERE NOT is_win) AS first_bid_at"),
            F.expr("any(is_win) AS has_won"),
        )
    )
    session_funnel = sessions.join(conversions, "session_id", "left").withColumn(
        "wait", seconds_between("registered_at", "first_bid_at")
    )
    counts = {
        "registered_sessions": F.count("*"),
        "bidding_sessions": F.count("first_bid_at"),
        "winning_sessions": F.count_if("has_won"),
    }
    percentiles = {"median_seconds_to_bid": 50}
    return summarise_with_percentiles(
        session_funnel, ["month", "source"], "wait", percentiles, counts
    )


def attribution_model_comparison(
    attributed_bids: DataFrame,
    outcomes: DataFrame,
    user_sources: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Allocate wins and winning value in the report months to sources under five attribution models.

    A win's touchpoints are the winner's bids on that lot with a known source. ``first_touch``, ``last_touch`` and
    ``linear`` use these; ``first_ever`` uses the winner's first bid on any lot; ``reported`` uses the funnel's rule.
    """
    journey_keys = ["lot_id", "user_id"]
    touchpoint = F.struct("ts", "amount", "source")
    touchpoints = (
        attributed_bids.filter("user_id IS NOT NULL AND source IS NOT NULL")
        .groupBy(*journey_keys, "source")
        .agg(
            F.count("*").alias("touches"),
            F.min(touchpoint).alias("first"),
            F.max(touchpoint).alias("last"),
        )
        .groupBy(*journey_keys)
        .agg(
            F.expr("min(first).source AS first_touch"),
            F.expr("max(last).source AS last_touch"),
            F.expr("sum(touches) AS all_touches"),
            # One entry per source, not per bid.
            F.expr("collect_list(struct(source, touches)) AS by_source"),
        )
    )
    wins = outcomes.filter(is_win() & is_in_report_months(settings)).select(
        *journey_keys, "user_source", "hammer_price"
    )
    wins = lookup_join(
        wins.join(touchpoints, journey_keys, "left"), user_sources, ["user_id"]
    )

    def build_credit_sql(model: str, source_expr: str, share_expr: str = "1D") -> str:
        return f"named_struct('model', '{model}', 'source', {source_expr}, 'share', {share_expr})"

    single_source_models = {
        "reported": "user_source",
        "first_touch": "first_touch",
        "last_touch": "last_touch",
        "first_ever": "first_source",
    }
    linear_credits = F.coalesce(
        F.expr(
            f"transform(by_source, s -> {build_credit_sql('linear', 's.source', 's.touches / all_touches')})"
        ),
        F.array(F.expr(build_credit_sql("linear", "string(NULL)"))),
    )
    credits = F.concat(
        F.array(*[F.expr(build_credit_sql(*m)) for m in single_source_models.items()]),
        linear_credits,
    )
    return (
        wins.select("hammer_price", F.inline(credits))
        .groupBy("model", format_source("source", settings).alias("source"))
        .agg(
            F.expr("sum(share) AS wins"),
            F.expr("sum(share * hammer_price) AS winning_value"),
        )
    )
