"""Control totals for validating the tables written by a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.numbers import sum_or_zero
from bidtrail.functions.terms import TOTAL
from bidtrail.operators.keyed import union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for every column. Empty tables report zeros."""
    unpivoted_df = _union_with_table_name(
        {name: _unpivot_columns(df) for name, df in tables.items()}
    )
    return (
        unpivoted_df.groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(rows) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return _union_with_table_name(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()}
    )


def compute_lot_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct lot count and sum of ``amount`` (null if the column is missing)."""

    def compute_totals(df: DataFrame) -> DataFrame:
        return _add_missing_columns(df, amount="bigint").selectExpr(
            "count(*) AS row_count",
            "count(DISTINCT lot_id) AS lot_count",
            "sum(amount) AS amount_sum",
        )

    return _union_with_table_name(
        {name: compute_totals(df) for name, df in tables.items()}
    )


def compute_tier_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and distinct lot counts per price tier. Tables without tiers report only a row count."""

    def compute_totals(df: DataFrame) -> DataFrame:
        if "price_tier" not in df.columns:
            return df.selectExpr("count(*) AS row_count")
        return df.groupBy("price_tier").agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT lot_id) AS lot_count"),
        )

    return _union_with_table_name(
        {name: compute_totals(df) for name, df in tables.items()}
    )


def compute_price_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and price sum of each dashboard table, using the total winning value for the funnel."""

    def compute_totals(df: DataFrame) -> DataFrame:
        funnel_expr = f"IF(event_type = 'total_winning_value' AND user_source = '{TOTAL}', bigint(value), NULL)"
        price_expr = next(
            (name for name in ("hammer_price", "max_bid_price") if name in df.columns),
            funnel_expr,
        )
        return df.agg(
            F.count("*").alias("row_count"),
            sum_or_zero(F.expr(price_expr)).alias("price_sum"),
        )

    return _union_with_table_name(
        {name: compute_totals(df) for name, df in tables.items()}
    )


def _union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *[
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
    )


def _add_missing_columns(df: DataFrame, **dtypes: str) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in dtypes.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns)


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot all columns as strings, adding a zero-weight null row per column so empty tables are still profiled."""
    cast_exprs = [
        f"string({f'unix_micros({c})' if dtype == 'timestamp' else c}) AS {c}"
        for c, dtype in df.dtypes
    ]
    unpivoted_df = df.selectExpr(cast_exprs).unpivot(
        [], df.columns, "column_name", "value"
    )
    placeholder_df = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return union_by_name(
        unpivoted_df.withColumn("weight", F.lit(1)),
        placeholder_df.withColumn("weight", F.lit(0)),
    )
