"""Check estimates against exact or brute-force results, and trained models against holdout data."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bidtrail import PILOT
from bidtrail.definitions import build_standalone_sql
from bidtrail.functions.times import start_of_day
from bidtrail.models import inference, markov, sketches, training
from bidtrail.models.bid_source import fit_bid_source
from bidtrail.models.hammer_price import fit_hammer_price
from bidtrail.plans.jobs import approx_price_tiers
from tests.comparison import assert_same_rows, connect_duckdb
from tests.frames import time_at, create_df
from tests.tangled_tables import write_tables

REPORT_MONTHS_FILTER = "month NOT IN ('2025-06', '2025-07')"


class StudyHarness:
    """Run jobs and SQL queries against a source folder and its stored study."""

    def __init__(self, study, source):
        self.study, self.source = study, source

    def run(self, job):
        return job(self.study.spark, self.source, self.study.warehouse.root)

    def result(self, job):
        return pd.DataFrame([row.asDict() for row in self.run(job).collect()])

    def query(self, statement):
        return (
            connect_duckdb(self.source).sql(build_standalone_sql(statement)).fetchall()
        )

    def report(self, model):
        return self.study.warehouse.read(training.get_report_table(model)).first()


@pytest.fixture(params=["tangled", "sample"])
def any_tables(request, refreshed):
    source = request.getfixturevalue(request.param)
    return StudyHarness(refreshed(source), source)


@pytest.fixture
def tables(refreshed, sample):
    return StudyHarness(refreshed(sample), sample)


def assert_within_a_point_of_rank(estimate, percentile, values):
    values = np.array(values)
    assert estimate in values
    assert (
        100 * np.mean(values <= estimate) >= percentile - 1
        and 100 * np.mean(values < estimate) <= percentile + 1
    )


def test_approximate_tiers_use_thresholds_close_to_exact_percentiles(any_tables):
    lots = any_tables.run(approx_price_tiers).collect()
    prices = dict(any_tables.query("SELECT lot_id, max_bid_price FROM price_tiers"))
    assert {lot.lot_id: lot.max_bid_price for lot in lots} == prices
    (thresholds,) = {(lot.p50_threshold, lot.p80_threshold) for lot in lots}
    for threshold, percentile in zip(thresholds, (50, 80)):
        assert_within_a_point_of_rank(
            threshold,
            percentile,
            [price for price in prices.values() if price is not None],
        )
    for lot in lots:
        tier_index = sum(
            lot.max_bid_price is None or lot.max_bid_price >= threshold
            for threshold in thresholds
        )
        assert (lot.tier_order, lot.price_tier) == (
            tier_index + 1,
            ["Low", "Mid", "High"][tier_index],
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    label_expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 1300 THEN 'bunched' WHEN id % 1001 = 1 THEN 'rare' END"
    events_df = spark.range(0, 600_000, 1, 8).selectExpr(
        f"coalesce({label_expr}, string(id)) AS label"
    )
    clicks_df = create_df(spark, "url STRING, client_ip STRING", [])
    estimates = {
        row.item: row.estimated_rows
        for row in sketches.find_heavy_hitters(events_df, clicks_df).collect()
    }
    assert estimates == pytest.approx({"spread": 1200, "bunched": 1297}, abs=600)


def test_markov_credit_is_null_for_tiers_without_wins(spark):
    schema = "lot_id INT, user_id INT, ts TIMESTAMP, amount INT, source STRING, winning_sign STRING"
    outcomes_df = create_df(
        spark,
        schema,
        [(1, 1, time_at(0), 1, "won", "not_win"), (2, 1, None, 1, None, "win")],
    )
    tiers_df = create_df(
        spark, "lot_id INT, price_tier STRING", [(1, "Low"), (2, "High")]
    )
    expected = [
        ("Low", "won", 0.0, 0.0, None, None),
        ("High", "uncertain", 1.0, 0.0, 1.0, 1.0),
    ]
    assert_same_rows(
        markov.compute_markov_attribution(outcomes_df, tiers_df, PILOT), expected
    )


@pytest.mark.parametrize(
    ("size", "has_partner", "opening_price"),
    [
        pytest.param(60, "id % 3 = 0", "id + 1", id="partner follows the category"),
        pytest.param(60, "id % 2 = 0", "70", id="one opening price"),
        pytest.param(
            60, "id % 2 = 0", "30 + id % 2", id="opening price follows the partner"
        ),
        pytest.param(5, "id < 1", "id + 1", id="too few lots"),
    ],
)
def test_price_effect_is_null_when_not_identifiable(
    spark, size, has_partner, opening_price
):
    uplift_df = spark.range(size).selectExpr(
        "id AS lot_id",
        "'2025-03' AS month",
        "100 + id * id AS hammer_price",
        f"int({has_partner}) AS has_partner",
        f"{opening_price} AS opening_price",
    )
    lots_df = spark.range(size).selectExpr("id AS lot_id", "id % 3 AS ledger_category")
    assert_same_rows(
        inference.estimate_partner_price_effect(uplift_df, lots_df, PILOT).drop("term"),
        [(None, None, size)] * 2,
    )


def test_bid_source_model_does_not_leak_test_labels(tables):
    def predict_probabilities(transform):
        events_df = tables.study.sources["event_log"]
        events_df = transform(events_df.where("category = 'bid'")).unionByName(
            events_df.where("category <> 'bid'")
        )
        return fit_bid_source(
            transform(tables.study.matched_bids), events_df, PILOT
        ).predictions.drop("source", "split")

    is_test = F.col("ts") >= start_of_day(training.get_test_start_date(PILOT))
    relabelled = F.when(is_test, "other").otherwise(F.col("source"))
    baseline_df = predict_probabilities(lambda df: df)
    assert_same_rows(
        predict_probabilities(lambda df: df.withColumn("source", relabelled)),
        baseline_df,
    )


def test_hammer_price_model_does_not_leak_test_prices(tables):
    lots_df = tables.study.lots
    listings_df = tables.study.listings
    inflated_df = lots_df.withColumn(
        "hammer_price", F.expr("hammer_price * IF(month >= '2025-10', 7, 1)")
    )
    baseline_df, perturbed_df = (
        fit_hammer_price(df, listings_df, PILOT).predictions.drop("hammer_price")
        for df in (lots_df, inflated_df)
    )
    assert_same_rows(baseline_df, perturbed_df)


def test_bootstrap_share_interval_stays_within_bounds_for_small_groups(spark):
    schema = "lot_id INT, price_tier STRING, hammer_price INT, is_partner_win INT, month STRING"
    lots = [
        (1, "Low", 10, 1, "2025-03"),
        (2, "High", 90, 0, "2025-03"),
        (3, "Mid", 0, 1, "2025-03"),
    ]
    intervals_df = inference.bootstrap_partner_share(
        create_df(spark, schema, [*lots, (4, "Mid", 5, 1, "2025-06")]), PILOT
    )
    expected = [
        ("Low", 1, 1.0, 1.0, 1.0),
        ("High", 1, 0.0, 0.0, 0.0),
        ("Total", 2, 0.1, 0.0, 1.0),
    ]
    assert_same_rows(intervals_df, expected)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables({}, tmp_path_factory.mktemp("empty"))
