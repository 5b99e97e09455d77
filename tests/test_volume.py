"""Test the pipeline's shuffle and write volume when its tables are too large to broadcast."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidtrail import PILOT, Study
from bidtrail.definitions import get_job_sql
from bidtrail.incremental.jobs import attribution_restatement
from bidtrail.models import linkage
from bidtrail.operators import extract, matching, outcomes
from bidtrail.operators.ranges import find_hot_keys, left_join_by_range
from bidtrail.sources.schemas import SCHEMAS
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import time_at, make_bid_event, create_df
from tests.measuring import rows_read, count_shuffled_rows
from tests.tangled_tables import write_tables

LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


@pytest.fixture
def shuffles_per_row(spark, refreshed, sample, configure):
    """Store a step from its saved inputs, check its range partitioning, and return shuffled rows per output row."""

    def measure(step, *inputs):
        study = Study(spark, sample)
        vars(study).update({name: getattr(refreshed(sample), name) for name in inputs})
        configure(
            {
                **LOW_BROADCAST_THRESHOLD,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        shuffled_rows = count_shuffled_rows(spark, lambda: study.store(step))
        stored_df = getattr(study, step.attrname)
        file_ranges = sorted(
            stored_df.groupBy(F.input_file_name())
            .agg(F.min("lot_id"), F.max("lot_id"))
            .collect()
        )
        assert len(file_ranges) == 8 and all(
            prev[2] <= curr[1] for prev, curr in pairwise(file_ranges)
        )
        return shuffled_rows / stored_df.count()

    return measure


def test_range_partitioned_join_matches_plain_join_and_spreads_hot_keys(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id % 100 END AS key", "id"
    )
    lookup_df = create_df(
        spark,
        "key BIGINT, name STRING",
        [(50, "hot"), (7, "a"), (7, "b"), (200, "unused"), (None, "none")],
    )
    joined_df = left_join_by_range(
        skewed_df,
        lookup_df,
        ["key"],
        find_hot_keys(skewed_df, ["key"]),
        keep_unused=True,
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df.dropna(), "key", "full"))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 700
    )


def test_bids_are_joined_to_lots_and_clustered_in_one_shuffle(shuffles_per_row):
    assert shuffles_per_row(Study.lot_bids, "lots", "clean_bids") < 2


def test_restatement_reads_ledger_once(spark, tangled, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    with rows_read(spark) as counts:
        attribution_restatement(spark, tangled)
    ledger_rows_read = sum(
        count
        for location, count in counts.items()
        if "entered_bids.parquet" in location
    )
    assert (
        ledger_rows_read == pq.read_metadata(f"{tangled}/entered_bids.parquet").num_rows
    )


def test_bids_are_attributed_and_clustered_in_one_shuffle_plus_aggregation(
    shuffles_per_row,
):
    assert shuffles_per_row(Study.attributed_bids, "filled_bids") < 3


def test_matching_is_unchanged_when_candidate_limit_is_exceeded(
    spark, refreshed, tangled, monkeypatch
):
    study = Study(spark, tangled, refreshed(tangled).warehouse.root)
    monkeypatch.setattr(matching, "CANDIDATES_PER_ROW", 1)
    assert_matches_sql(study.matched_bids, get_job_sql("match_bids"), tangled)


def test_matching_keeps_bids_sorted_by_lot(refreshed, tangled, configure):
    study = refreshed(tangled)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lot_ids = (
        matching.match_bids(study.lot_bids, study.ledger_bids, PILOT)
        .toArrow()["lot_id"]
        .to_pylist()
    )
    assert lot_ids == sorted(lot_ids)


def test_extracted_bids_are_clustered_by_lot(spark):
    events = create_df(
        spark,
        SCHEMAS["event_log"],
        [make_bid_event(1 + n % 3, n, n) for n in range(3_000)],
    )
    lot_ids = (
        extract.extract_tracked_bids(events, PILOT).toArrow()["lot_id"].to_pylist()
    )
    assert sum(prev != curr for prev, curr in pairwise(lot_ids)) < 3 * max(
        spark.sparkContext.defaultParallelism, 2
    )


def test_clean_bids_are_joined_to_listings_and_clustered_in_one_shuffle_after_deduplication(
    shuffles_per_row,
):
    assert shuffles_per_row(Study.clean_bids, "tracked_bids", "listings", "houses") < 3


def test_flag_winners_shuffles_only_lot_aggregates_and_ambiguous_bids(
    spark, refreshed, sample, configure
):
    bids = refreshed(sample).attributed_bids
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    flagged_df = outcomes.flag_winners(bids)
    assert count_shuffled_rows(spark, flagged_df.toArrow) < flagged_df.count() / 2


def test_linkage_does_not_shuffle_candidate_pairs_in_bid_burst(
    spark, tmp_path, configure, monkeypatch
):
    # 400 bids with the same amount within 100 seconds are all match candidates for each other. One has no lot ID.
    tables = {
        "event_log": [
            make_bid_event(None if n == 7 else n, 500, n / 4, session_id=n % 50)
            for n in range(1, 401)
        ],
        "entered_bids": [
            (n, n % 50, n, 500, time_at(n / 4), "web") for n in range(1, 401)
        ],
        "auctions": [(1, time_at(0), time_at(600))],
        "inventory": [(n, 1, None, None) for n in range(1, 401)],
    }
    study = Study(spark, write_tables(tables, tmp_path))
    fits = []
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert study.matched_bids.count() == 399
    assert (
        count_shuffled_rows(
            spark, lambda: fits.append(linkage.fit_bid_linkage(study, 120))
        )
        < 50 * 400
    )

    monkeypatch.setattr(linkage, "USERS_PER_SEARCH", 0)
    default_model, join_model = (
        fit.model.stages[-1] for fit in (*fits, linkage.fit_bid_linkage(study, 120))
    )
    assert list(join_model.coefficients) == pytest.approx(
        list(default_model.coefficients)
    )


def test_outcomes_are_cleaned_and_clustered_in_one_shuffle(shuffles_per_row):
    assert shuffles_per_row(Study.outcomes, "attributed_bids") < 2
