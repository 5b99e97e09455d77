"""Predict categories from listing titles, so that uncategorized lots can be included in the category reports."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.models.training import FitResult, split_by_time, build_tokenize_sql
from bidtrail.operators.keyed import lookup_join
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize

_OUTPUT_COLUMNS = ["listing_id", "split", "category_name"]


def fit_listing_category(
    archive: DataFrame, live: DataFrame, categories: DataFrame, settings: Settings
) -> FitResult:
    """Fit naive Bayes on title tokens and assign a ``predicted_category`` to every listing in either catalogue."""
    listings = live.unionByName(archive.join(live, "listing_id", "left_anti"))
    examples = (
        lookup_join(
            listings,
            categories.withColumnRenamed("name", "category_name"),
            ["category_id"],
        )
        .withColumn(
            "split",
            split_by_time(F.col("category_name").isNotNull(), "created", settings),
        )
        .select(*_OUTPUT_COLUMNS, "title")
    )
    examples = materialize(examples, "examples")
    train_df = examples.filter("split = 'train'")
    if train_df.isEmpty():
        return FitResult(
            examples.selectExpr(*_OUTPUT_COLUMNS, "string(NULL) AS predicted_category"),
            None,
            {},
        )

    label_indexer = StringIndexer(inputCol="category_name", outputCol="label").fit(
        train_df
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {build_tokenize_sql('title')} AS words FROM __THIS__"
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**14, binary=True
        ),
        # Keep smoothing low, or the many unused hash buckets would outweigh a small category's observed tokens.
        NaiveBayes(smoothing=0.05),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
    predictions = model.transform(examples).select(
        *_OUTPUT_COLUMNS, "predicted_category"
    )
    metrics = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_category = category_name)) AS accuracy",
    )
    return FitResult(predictions, model, metrics.first().asDict())
