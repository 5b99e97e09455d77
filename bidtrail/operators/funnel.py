"""Conversion funnel from clicks to revenue, with sixteen metrics per traffic source.

Every metric is computed per ``period``: either all report months combined or each month separately. Users and lots
are first aggregated to one row per period and source, so every metric except the two averages is additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.numbers import to_money_decimal, rounded_ratio, sum_or_zero
from bidtrail.functions.terms import TOTAL, is_partner, is_win, format_source
from bidtrail.functions.times import month_of
from bidtrail.operators.keyed import union_by_name
from bidtrail.settings import Settings

BIDDER_METRICS = [
    "bidders",
    "bid",
    "unique_underbidders",
    "avg_bids_per_user",
    "users_bid_more_than_one_lot",
]
WINNER_METRICS = [
    "winners",
    "total_winning_lots",
    "total_winning_value",
    "avg_winning_lots_per_user",
    "buyers_premium",
    "commission",
    "total_commission",
    "uplift",
]
METRICS = [
    "clicks",
    "total_items_with_bids",
    "registered",
    *BIDDER_METRICS,
    *WINNER_METRICS,
]
HEADLINE_METRICS = ["clicks", "registered", "bidders", "winners", "total_winning_value"]

_FEE_COLUMNS = ["buyers_premium", "commission", "total_commission"]
_SOURCE_INDEPENDENT_METRICS = ["clicks", "total_items_with_bids"]
_SHARE_OF_TOTAL_METRICS = [
    "registered",
    "bidders",
    "bid",
    "winners",
    "total_winning_lots",
    "total_winning_value",
]
_SHARE_OF_CLICKS_METRICS = ["registered", "bidders", "winners"]
_GROUP_KEY = ["period", "user_source"]


def compute_bidder_stats(
    attributed_bids: DataFrame, outcomes: DataFrame, settings: Settings
) -> DataFrame:
    """Compute bidder metrics per source for the report months.

    A user is counted under every source they bid from. An underbidder has no wins in those months under any source.
    """
    activity = _assign_report_periods(
        union_by_name(_select_bids(attributed_bids), _select_wins(outcomes)), settings
    )
    return (
        _compute_user_measures(activity)
        .filter("bid > 0")
        .groupBy("user_source")
        .agg(*_build_sum_exprs(BIDDER_METRICS))
        .withColumn("avg_bids_per_user", F.zeroifnull(_bids_per_user()))
        .select("user_source", *BIDDER_METRICS)
    )


def compute_winner_stats(
    outcomes: DataFrame, uplift: DataFrame, settings: Settings
) -> DataFrame:
    """Compute winner metrics per source for the report months, including sources with only losing bids.

    A lot with multiple wins contributes its price and fees once per win. Uplift is attributed to the winner's source.
    """
    wins = _assign_report_periods(_select_wins(outcomes), settings)
    other_measures = union_by_name(
        outcomes.select("month", "user_source"), _select_uplifts(uplift)
    )
    measures = union_by_name(
        _compute_user_measures(wins),
        _compute_lot_measures(wins),
        _assign_report_periods(other_measures, settings),
    )
    return (
        union_by_name(_aggregate_counts(measures), _aggregate_monetary_metrics(wins))
        .groupBy("user_source")
        .agg(*_build_sum_exprs(WINNER_METRICS))
        .withColumn("avg_winning_lots_per_user", _lots_per_winner())
        .select("user_source", *WINNER_METRICS)
    )


def build_wide_funnel(
    clicks: DataFrame,
    registrations: DataFrame,
    attributed_bids: DataFrame,
    outcomes: DataFrame,
    uplift: DataFrame,
    settings: Settings,
    *,
    monthly: bool = False,
) -> DataFrame:
    """Build all sixteen metrics in wide format: one row per period and source, plus a ``Total`` row per period.

    Clicks and registrations use the event month; all other metrics use the auction month. ``Total`` is the sum
    of the source rows, so a user with two sources is counted twice.
    """
    activity = _assign_report_periods(
        union_by_name(_select_bids(attributed_bids), _select_wins(outcomes)),
        settings,
        monthly,
    )
    month = month_of("ts").alias("month")
    registered = F.expr("int(session_id IS NOT NULL) AS registered")
    other_measures = union_by_name(
        registrations.select(month, F.col("source").alias("user_source"), registered),
        _select_uplifts(uplift),
    )
    measures = union_by_name(
        _compute_user_measures(activity),
        _compute_lot_measures(activity),
        _assign_report_periods(other_measures, settings, monthly),
        _assign_report_periods(
            clicks.select(month, F.lit(1).alias("clicks")), settings, monthly
        ),
    )
    period_window = Window.partitionBy("period")
    is_total = F.col("is_total")
    return (
        union_by_name(
            _aggregate_counts(measures), _aggregate_monetary_metrics(activity)
        )
        .groupingSets([_GROUP_KEY, ["period"]], *_GROUP_KEY)
        .agg(
            F.expr("grouping(user_source) = 1 AS is_total"), *_build_sum_exprs(METRICS)
        )
        .withColumns(
            {
                **{
                    name: F.max(name).over(period_window)
                    for name in _SOURCE_INDEPENDENT_METRICS
                },
                "sources": F.count("user_source").over(period_window),
                "avg_bids_per_user": F.coalesce(
                    _bids_per_user(), F.when(~is_total, 0.0)
                ),
                "avg_winning_lots_per_user": _lots_per_winner(),
            }
        )
        .filter("sources > 0 AND (is_total OR user_source IS NOT NULL)")
        .fillna(TOTAL, "user_source")
        .selectExpr(*_GROUP_KEY, *METRICS)
    )


def source_funnel(wide_funnel: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot a single-period funnel for the dashboard: one row per metric and source, with the partner's shares."""
    metric = F.col("event_type")
    source = F.col("user_source")
    value = F.col("value")
    total_value = F.max(F.when(source == TOTAL, value)).over(
        Window.partitionBy("period", metric)
    )

    def partner_share_expr(denominator_col: str, metrics: list[str]) -> Column:
        is_partner_metric = is_partner("user_source", settings) & metric.isin(metrics)
        return F.when(
            is_partner_metric, rounded_ratio(value, F.col(denominator_col), 4)
        )

    priority_sources = F.lit(
        [settings.partner_source, settings.other_source, settings.unknown_source]
    )
    source_order = F.nullifzero(
        F.array_position(priority_sources, source)
    ).asc_nulls_last()
    return (
        wide_funnel.withColumn("all_clicks", F.col("clicks"))
        .unpivot([*_GROUP_KEY, "all_clicks"], METRICS, "event_type", "value")
        .withColumn("total_value", total_value)
        .select(
            metric,
            source,
            F.array_position(F.lit(METRICS), metric).cast("int").alias("event_order"),
            value,
            "total_value",
            partner_share_expr("total_value", _SHARE_OF_TOTAL_METRICS).alias(
                "percentage_of_total"
            ),
            partner_share_expr("all_clicks", _SHARE_OF_CLICKS_METRICS).alias(
                "percentage_of_clicks"
            ),
        )
        .orderBy("event_order", source == TOTAL, source_order, source)
    )


def build_headline_results(wide_funnel: DataFrame, settings: Settings) -> DataFrame:
    """Return the five headline metrics of a single-period funnel, with one column per source."""
    source_by_column = {
        "partner_value": settings.partner_source,
        "other_value": settings.other_source,
        "uncertain_value": settings.unknown_source,
        "total_value": TOTAL,
    }

    def metric_value_expr(metric: str, source: str) -> Column:
        if metric == "clicks":
            # Every click comes from the partner's site.
            if source not in (settings.partner_source, TOTAL):
                return F.lit(None).cast("bigint")
            source = TOTAL
        return sum_or_zero(F.when(F.col("user_source") == source, F.col(metric)))

    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(position).alias("metric_order"),
            *[
                metric_value_expr(metric, source).alias(name)
                for name, source in source_by_column.items()
            ],
        )
        for position, metric in enumerate(HEADLINE_METRICS, 1)
    ]
    return wide_funnel.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )


def _assign_report_periods(
    df: DataFrame, settings: Settings, monthly: bool = False
) -> DataFrame:
    """Filter to the months in scope, add ``period``, and format ``user_source`` for display if present."""
    month = F.col("month")
    is_in_scope = month.isin(settings.months if monthly else settings.report_months)
    columns = {
        "period": F.when(
            is_in_scope,
            month if monthly else f"{settings.period_start}/{settings.period_end}",
        )
    }
    if "user_source" in df.columns:
        columns["user_source"] = format_source("user_source", settings)
    return df.filter(is_in_scope).withColumns(columns)


def _select_bids(attributed_bids: DataFrame) -> DataFrame:
    return attributed_bids.selectExpr(
        "month", "user_source", "user_id", "lot_id", "false AS is_win"
    )


def _select_wins(outcomes: DataFrame) -> DataFrame:
    wins = outcomes.filter(is_win())
    return wins.selectExpr(
        "month",
        "user_source",
        "user_id",
        "lot_id",
        "true AS is_win",
        "hammer_price",
        *_FEE_COLUMNS,
    )


def _select_uplifts(uplift: DataFrame) -> DataFrame:
    """Select non-null uplifts. A lot without a winner has no uplift and must not appear as an unknown source."""
    return uplift.filter("uplift IS NOT NULL").select("month", "user_source", "uplift")


def _compute_user_measures(activity: DataFrame) -> DataFrame:
    """Compute each user's contribution to a source's metrics. Null user IDs add to bid counts but not user counts."""
    return (
        activity.groupBy(*_GROUP_KEY, "user_id")
        .agg(
            F.expr("count_if(NOT is_win) AS bid"),
            F.expr("any(is_win) AS has_won"),
            F.expr(
                "min(lot_id) FILTER (WHERE NOT is_win) < max(lot_id) FILTER (WHERE NOT is_win) AS on_several"
            ),
        )
        .selectExpr(
            "*",
            "int(user_id IS NOT NULL AND bid > 0) AS bidders",
            "int(user_id IS NOT NULL AND has_won) AS winners",
            "int(user_id IS NOT NULL AND on_several) AS users_bid_more_than_one_lot",
            # Window partitions are small: after aggregation, each user has only one row per source.
            "any(has_won) OVER (PARTITION BY period, user_id) AS is_buyer",
        )
        .withColumn("unique_underbidders", F.expr("IF(is_buyer, 0, bidders)"))
    )


def _compute_lot_measures(activity: DataFrame) -> DataFrame:
    """Return one row per lot and winning source, plus a null-source row for each lot with bids."""
    lots = activity.selectExpr(
        "period", "IF(is_win, user_source, NULL) AS user_source", "lot_id", "is_win"
    ).distinct()
    return lots.selectExpr(
        *_GROUP_KEY,
        "int(is_win) AS total_winning_lots",
        "int(NOT is_win) AS total_items_with_bids",
    )


def _aggregate_counts(measures: DataFrame) -> DataFrame:
    return measures.groupBy(_GROUP_KEY).agg(
        *_build_sum_exprs([name for name in METRICS if name in measures.columns])
    )


def _aggregate_monetary_metrics(activity: DataFrame) -> DataFrame:
    """Sum winning prices and fees separately from the counts, because decimal sums are slow even over nulls."""
    fee_sums = [F.sum(to_money_decimal(fee)).alias(fee) for fee in _FEE_COLUMNS]
    return (
        activity.filter("is_win")
        .groupBy(_GROUP_KEY)
        .agg(F.expr("sum(hammer_price) AS total_winning_value"), *fee_sums)
    )


def _build_sum_exprs(metrics: list[str]) -> list[Column]:
    data_types = {
        name: "double" if name in _FEE_COLUMNS else "bigint"
        for name in metrics
        if not name.startswith("avg_")
    }
    return [
        F.expr(f"CAST(coalesce(sum({name}), 0) AS {data_type}) AS {name}")
        for name, data_type in data_types.items()
    ]


def _bids_per_user() -> Column:
    return rounded_ratio(F.col("bid"), F.col("bidders"), 2)


def _lots_per_winner() -> Column:
    return rounded_ratio(F.col("total_winning_lots"), F.col("winners"), 2)
