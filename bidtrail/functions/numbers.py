"""Sums and ratios that are independent of row order and handle empty groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def to_money_decimal(fee: str) -> Column:
    """Cast a floating-point fee column to decimal so its sum does not depend on row order."""
    return F.col(fee).cast("decimal(28,6)")


def money_total(fee: str) -> Column:
    """Sum a floating-point fee column using exact decimal arithmetic, keeping the column name."""
    return sum_or_zero(to_money_decimal(fee)).cast("double").alias(fee)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers and round half up without floating-point error. Division by zero returns null."""
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, scale).cast("double")
