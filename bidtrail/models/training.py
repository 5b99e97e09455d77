"""Shared training utilities: the time-based train/test split, and persistence of models and their test metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.times import start_of_day
from bidtrail.settings import Settings, add_months
from bidtrail.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

TEST_MONTHS = 3


@dataclass(frozen=True)
class FitResult:
    """The result of training. ``model`` is None if there was no usable training data."""

    predictions: DataFrame
    model: PipelineModel | None
    test_metrics: Mapping[str, float | None]


def get_test_start_date(settings: Settings) -> date:
    """Return the train/test cutoff date. The last ``TEST_MONTHS`` months of the period are held out for testing."""
    return add_months(settings.period_end, -TEST_MONTHS)


def split_by_time(
    is_labelled: Column, timestamp_col: str, settings: Settings
) -> Column:
    """Assign labelled rows to ``train`` or ``test`` (``train`` if the timestamp is null), others to ``unlabelled``."""
    is_test_period = F.col(timestamp_col) >= start_of_day(get_test_start_date(settings))
    return (
        F.when(is_labelled & is_test_period, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )


def build_tokenize_sql(text_col: str) -> str:
    """Build a SQL expression that splits a text column into lowercase tokens. Null yields an empty array."""
    return (
        rf"regexp_extract_all(lower(coalesce({text_col}, '')), r'[\p{{L}}\p{{N}}]+', 0)"
    )


def get_report_table(name: str) -> Table:
    """Return the table that stores a model's test metrics."""
    return Table(
        f"{name}_report", f"Quality of the {name} model on rows it was not trained on"
    )


def publish(warehouse: Warehouse, name: str, fit_result: FitResult) -> DataFrame:
    """Save the model to a new directory, record its metrics and path in the report table, and return the predictions."""
    path = None
    if fit_result.model:
        path = f"{warehouse.root}/models/{name}/{uuid4().hex}"
        fit_result.model.save(path)
    metrics = [
        F.lit(value).cast("double").alias(metric)
        for metric, value in fit_result.test_metrics.items()
    ]
    report = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(name).alias("model"), *metrics
    )
    warehouse.replace(get_report_table(name), report, model=path)
    log.info("%s model on its test rows: %s", name, dict(fit_result.test_metrics))
    return fit_result.predictions


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model published under this name."""
    path = warehouse.notes(get_report_table(name)).get("model")
    if path is None:
        raise FileNotFoundError(f"{warehouse.root} holds no {name} model")
    return PipelineModel.load(path)
