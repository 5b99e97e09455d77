"""Predict a lot's hammer price from features available before bidding starts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.models.training import FitResult, split_by_time, build_tokenize_sql
from bidtrail.operators.tiers import SKETCH_ACCURACY
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize

# Opening price is more predictive than any text feature, so lots with and without one get separate terms and weights.
_FEATURE_SQL = f"""
    SELECT *,
           coalesce(ln(opening_price), 0) AS log_opening_price,
           array_compact(IF(
               opening_price > 0,
               array('opened:', 'opened:' || ledger_category),
               array('ledger:' || ledger_category, 'listed:' || category_name) || {build_tokenize_sql("title")}
           )) AS terms
    FROM __THIS__
"""
# Log-scale bounds that clamp predicted prices to the range of a positive 64-bit integer.
_LOG_PRICE_RANGE = (0.0, 43.0)
_OUTPUT_COLUMNS = ["lot_id", "split", "hammer_price"]


def fit_hammer_price(
    lots: DataFrame, listings: DataFrame, settings: Settings
) -> FitResult:
    """Fit a ridge regression on the log hammer price and score every lot with a ``predicted_price``.

    Unsold lots have no recorded opening price. To predict those from title and category, the training set is
    augmented with a copy of each lot whose opening price is masked.
    """
    examples_df = (
        lots.withColumn(
            "split", split_by_time(F.col("hammer_price") > 0, "end_date", settings)
        )
        .join(listings, "lot_id", "left")
        .select(
            *_OUTPUT_COLUMNS,
            "opening_price",
            "ledger_category",
            "category_name",
            "title",
        )
    )
    examples_df = materialize(examples_df, "examples").withColumn(
        "label", F.log("hammer_price")
    )
    train_df = examples_df.filter("split = 'train'")
    median_log_price = train_df.agg(
        F.percentile_approx("label", 0.5, SKETCH_ACCURACY)
    ).first()[0]
    if median_log_price is None:
        return FitResult(
            examples_df.selectExpr(
                *_OUTPUT_COLUMNS,
                "double(greatest(opening_price, 1)) AS predicted_price",
            ),
            None,
            {},
        )

    stages = [
        SQLTransformer(statement=_FEATURE_SQL),
        HashingTF(
            inputCol="terms", outputCol="description", numFeatures=1024, binary=True
        ),
        VectorAssembler(
            inputCols=["log_opening_price", "description"], outputCol="features"
        ),
        LinearRegression(solver="normal", regParam=0.002, standardization=False),
    ]
    masked_df = train_df.withColumn("opening_price", F.lit(None).cast("bigint"))
    model = Pipeline(stages=stages).fit(train_df.unionByName(masked_df))
    min_log_price, max_log_price = map(F.lit, _LOG_PRICE_RANGE)
    scored_df = model.transform(examples_df).withColumn(
        "prediction", F.greatest(min_log_price, F.least("prediction", max_log_price))
    )
    metrics_df = scored_df.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias(
            "mean_absolute_log_error"
        ),
        F.avg(F.abs(F.col("label") - median_log_price)).alias("error_of_median_price"),
    )
    predictions_df = scored_df.select(
        *_OUTPUT_COLUMNS, F.exp("prediction").alias("predicted_price")
    )
    return FitResult(predictions_df, model, metrics_df.first().asDict())
