"""Statistical inference for the partner: a bootstrap confidence interval for its share, and its effect on prices."""

from __future__ import annotations

import math
from itertools import accumulate, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.numbers import sum_or_zero
from bidtrail.functions.terms import TOTAL, is_in_report_months
from bidtrail.settings import Settings

_NUM_RESAMPLES = 1_000
_BUCKETS_PER_TIER = 4_096
# Tolerance below which a regressor is treated as constant, or as collinear with the other one.
_SINGULARITY_TOLERANCE = 1e-12


def bootstrap_partner_share(uplift: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the partner's share of reported sales value per tier and overall, with a 95% confidence interval.

    Uses a Poisson bootstrap over random buckets of lots (Chamandy et al., "Estimating Uncertainty for Massive
    Data Streams", 2012). All lots are included, but the resampling cost is independent of their number. Buckets and
    weights are hash-based, so results are deterministic across reruns and task retries.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("lots", "value", "partner_value")]
    buckets = (
        uplift.filter(is_in_report_months(settings))
        .filter("hammer_price > 0")
        .groupBy(
            "price_tier",
            F.pmod(F.xxhash64("lot_id"), F.lit(_BUCKETS_PER_TIER)).alias("bucket"),
        )
        .agg(
            F.expr("count(*) AS lots"),
            F.expr("sum(hammer_price) AS value"),
            F.expr("sum(hammer_price * is_partner_win) AS partner_value"),
        )
        # The buckets would fit in one partition; repartition to parallelize the expensive explode below.
        .repartition(uplift.sparkSession.sparkContext.defaultParallelism, "bucket")
    )
    # Resample 0 is the original, unweighted sample.
    weight = F.when(F.col("resample") == 0, 1).otherwise(_sample_poisson(F.col("draw")))
    resamples = (
        buckets.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(_NUM_RESAMPLES)))
        )
        .withColumn(
            "draw", F.xxhash64("price_tier", "bucket", "resample") / 2.0**64 + 0.5
        )
        .withColumns(
            {name: weight * F.col(name) for name in ("value", "partner_value")}
        )
        .groupBy("resample", "price_tier")
        .agg(*sum_exprs)
        .groupingSets(
            [["resample", "price_tier"], ["resample"]], "resample", "price_tier"
        )
        .agg(*sum_exprs)
        .withColumn("share", F.try_divide("partner_value", "value"))
    )
    return resamples.groupBy(
        F.coalesce("price_tier", F.lit(TOTAL)).alias("price_tier")
    ).agg(
        F.expr("max(lots) AS lots"),
        F.expr("max(share) FILTER (WHERE resample = 0) AS partner_share"),
        F.expr("percentile(share, 0.025) FILTER (WHERE resample > 0) AS share_low"),
        F.expr("percentile(share, 0.975) FILTER (WHERE resample > 0) AS share_high"),
    )


def estimate_partner_price_effect(
    uplift: DataFrame, lots: DataFrame, settings: Settings
) -> DataFrame:
    """Regress log hammer price on partner participation and log opening price, by OLS with category fixed effects.

    Demeaning within each category absorbs its intercept. The two remaining coefficients are solved in closed form
    from six sums of cross products; they are null if the data does not identify them.
    """
    variables = {
        "x": F.col("has_partner"),
        "z": F.log("opening_price"),
        "y": F.log("hammer_price"),
    }
    cross_products = {
        left + right: F.covar_pop(variables[left], variables[right]) * F.count("*")
        for left, right in combinations_with_replacement(variables, 2)
    }
    moments = (
        uplift.filter(is_in_report_months(settings))
        .filter("hammer_price > 0 AND opening_price > 0")
        .join(lots.select("lot_id", "ledger_category"), "lot_id")
        .groupBy("ledger_category")
        .agg(
            F.count("*").alias("lots"),
            *[product.alias(name) for name, product in cross_products.items()],
        )
        .agg(
            F.expr("sum(lots) - count(*) - 2 AS freedom"),
            *[sum_or_zero(n).alias(n) for n in ("lots", *cross_products)],
        )
    )
    is_identified = f"freedom > 0 AND least(xx, zz) > {_SINGULARITY_TOLERANCE} AND xx * zz - xz * xz > {_SINGULARITY_TOLERANCE} * xx * zz"
    return (
        moments.withColumn(
            "det", F.expr(f"IF({is_identified}, xx * zz - xz * xz, NULL)")
        )
        .withColumns(
            {
                "bx": F.expr("(zz * xy - xz * zy) / det"),
                "bz": F.expr("(xx * zy - xz * xy) / det"),
            }
        )
        .withColumn(
            "variance",
            F.expr("try_divide(greatest(yy - bx * xy - bz * zy, 0), freedom)"),
        )
        .selectExpr(
            "stack(2, 'has_partner', bx, sqrt(variance * zz / det),"
            " 'log_opening_price', bz, sqrt(variance * xx / det)) AS (term, coefficient, std_error)",
            "lots",
        )
    )


def _sample_poisson(uniform: Column) -> Column:
    """Sample Poisson(1) by inverse CDF, capped at 12. Larger values have a probability below 1e-10."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum((uniform > threshold).cast("int") for threshold in cdf)
