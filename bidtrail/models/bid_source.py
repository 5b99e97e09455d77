"""Train a classifier for partner versus other bids, to score bids whose tracked source is missing."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.models.training import FitResult, split_by_time
from bidtrail.operators.keyed import lookup_join
from bidtrail.settings import Settings
from bidtrail.sources.scratch import materialize

_FEATURE_COLUMNS = ["user_bids", "session_bids", "session_pages"]
_OUTPUT_COLUMNS = ["lot_id", "amount", "source", "split"]


def fit_bid_source(
    matched_bids: DataFrame, event_log: DataFrame, settings: Settings
) -> FitResult:
    """Fit a logistic regression and score every matched bid with a ``partner_probability``.

    The three features encode the sources of the user's training bids, the session's training bids, and the
    session's page views and registrations.
    """
    examples_df = materialize(
        _build_features(matched_bids, event_log, settings), "examples"
    )
    train_df = examples_df.filter("split = 'train'")
    if train_df.isEmpty():
        return FitResult(
            examples_df.select(
                *_OUTPUT_COLUMNS, F.lit(0.5).alias("partner_probability")
            ),
            None,
            {},
        )
    classifier = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
            classifier,
        ]
    ).fit(train_df)
    scored_df = model.transform(examples_df).withColumn(
        "partner_probability", vector_to_array("probability")[1]
    )
    n_test_rows = examples_df.filter("split = 'test'").count()
    auc = (
        BinaryClassificationEvaluator().evaluate(scored_df.filter("split = 'test'"))
        if n_test_rows
        else None
    )
    metrics = {"test_rows": n_test_rows, "area_under_roc": auc}
    return FitResult(
        scored_df.select(*_OUTPUT_COLUMNS, "partner_probability"), model, metrics
    )


def _build_features(
    matched_bids: DataFrame, event_log: DataFrame, settings: Settings
) -> DataFrame:
    source = F.col("source")
    label = F.when(source == settings.partner_source, 1.0).when(
        source == settings.other_source, 0.0
    )
    bids_df = matched_bids.withColumns(
        {"label": label, "split": split_by_time(label.isNotNull(), "ts", settings)}
    )
    train_df = bids_df.filter("split = 'train'")
    pages_df = event_log.filter("category IN ('lot', 'registration')")

    def count_labels(df: DataFrame, key: str, output_col: str) -> DataFrame:
        counts = F.struct(
            F.sum(label).alias("partner"), F.sum(1 - label).alias("other")
        )
        return df.groupBy(key).agg(counts.alias(output_col))

    session_counts_df = count_labels(train_df, "session_id", "session_bids").join(
        count_labels(pages_df, "session_id", "session_pages"), "session_id", "full"
    )
    joined_df = lookup_join(
        lookup_join(
            bids_df, count_labels(train_df, "user_id", "user_bids"), ["user_id"]
        ),
        session_counts_df,
        ["session_id"],
    )
    # Leave-one-out encoding: subtract each training bid's own label from its counts to avoid target leakage.
    excluded_label = F.when(F.col("split") == "train", label)
    return joined_df.select(
        *_OUTPUT_COLUMNS,
        "label",
        _log_odds("user_bids", excluded_label),
        _log_odds("session_bids", excluded_label),
        _log_odds("session_pages", F.lit(None).cast("double")),
    )


def _log_odds(counts_col: str, excluded_label: Column) -> Column:
    """Compute smoothed partner log odds from the label counts minus ``excluded_label``; 0 with no observations."""
    partner_count = F.zeroifnull(
        F.col(f"{counts_col}.partner") - F.zeroifnull(excluded_label)
    )
    other_count = F.zeroifnull(
        F.col(f"{counts_col}.other") - F.zeroifnull(1 - excluded_label)
    )
    return F.log((partner_count + 0.5) / (other_count + 0.5)).alias(counts_col)
