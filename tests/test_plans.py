"""Check the physical plan properties that the jobs need to scale on a large cluster."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidtrail import PILOT, Study
from bidtrail.operators import (
    attribution,
    extract,
    matching,
    outcomes,
    prepare,
    tiers,
    uplift,
)
from bidtrail.plans import jobs
from bidtrail.plans.study import Step
from bidtrail.sources.scratch import materialize
from tests.measuring import rows_read

STEPS = [name for name, member in vars(Study).items() if isinstance(member, Step)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    study = Study(spark, sample)
    (scan,) = re.findall(
        r"PushedFilters: .*",
        get_executed_plan(
            extract.extract_placed_bids(study.sources["event_log"], PILOT)
        ),
    )
    for predicate in (
        "EqualTo(program_id,7001)",
        "EqualTo(action,placed)",
        "GreaterThanOrEqual(ts,",
        "LessThan(ts,",
    ):
        assert predicate in scan
    assert "loaded_at" not in scan
    assert "url" not in get_executed_plan(study.registrations)
    assert (
        get_executed_plan(study.listing_extracts).count("EqualTo(house_id,7001)") == 2
    )


@pytest.mark.parametrize("name", STEPS)
def test_step_avoids_python_udfs_nested_loop_joins_and_single_partition(
    refreshed, sample, name
):
    plan = get_executed_plan(getattr(Study, name).derive(refreshed(sample)))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("job", "passes"),
    [("extract_tracked_bids", 1), ("clean_bids", 1), ("full_refresh", 2)],
)
def test_event_log_is_read_once_per_extract(spark, tangled, configure, job, passes):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    with rows_read(spark) as counts:
        getattr(jobs, job)(spark, tangled)
    event_rows_read = sum(
        count for location, count in counts.items() if "event_log.parquet" in location
    )
    assert (
        event_rows_read
        == passes * pq.read_metadata(f"{tangled}/event_log.parquet").num_rows
    )


@pytest.mark.parametrize(
    "step", [Study.attributed_bids, Study.outcomes], ids=lambda step: step.attrname
)
def test_step_scans_materialized_input_at_most_four_times(refreshed, sample, step):
    assert get_executed_plan(step.derive(refreshed(sample))).count("FileScan") <= 4


def test_clustered_table_files_overlap_only_at_lot_id_boundaries(
    spark, refreshed, sample, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stored_df = Study(spark, sample).store(
        Study.outcomes, refreshed(sample).outcomes.repartition(5)
    )
    file_ranges = sorted(
        stored_df.groupBy(F.input_file_name())
        .agg(F.min("lot_id"), F.max("lot_id"))
        .collect()
    )
    assert len(file_ranges) == 8 and all(
        prev[2] <= curr[1] for prev, curr in pairwise(file_ranges)
    )


def with_hot_key(df, **hot_values):
    """Replicate each row 20 times and assign about a third of the copies to one hot key."""
    replicated_df = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20)))
    ).repartition(16)
    skewed_columns = {
        name: F.when(F.expr("copy % 3 = 1"), value).otherwise(F.col(name))
        for name, value in hot_values.items()
    }
    return materialize(replicated_df.withColumns(skewed_columns).drop("copy"), "skewed")


SKEWED_JOINS = {
    "label": lambda s: extract.backfill_lot_ids(
        with_hot_key(s.tracked_bids, lot_id=None, label="hot")
    ),
    "lot of bids": lambda s: prepare.attach_bids(
        s.lots, with_hot_key(s.clean_bids, lot_id=1)
    ),
    "ledger amount": lambda s: matching.match_bids(
        s.lot_bids, with_hot_key(s.ledger_bids, lot_id=1, amount=1), PILOT
    ),
    "user": lambda s: attribution.fill_missing_sources(
        with_hot_key(s.filled_bids, user_id=1, source=None), s.user_sources
    ),
    "journey": lambda s: attribution.attribute_bids(
        with_hot_key(s.filled_bids, lot_id=1, user_id=1), s.user_sources, PILOT
    ),
    "lot of winners": lambda s: outcomes.resolve_outcomes(
        with_hot_key(s.attributed_bids, lot_id=1, hammer_price=0)
    ),
    "lot of tiers": lambda s: tiers.tiered_bids(
        with_hot_key(s.attributed_bids, lot_id=1), s.tiers
    ),
    "lot of uplift": lambda s: uplift.price_uplift(
        with_hot_key(s.outcomes, lot_id=1), s.tiers, PILOT
    ),
}


@pytest.mark.parametrize("key", SKEWED_JOINS)
def test_aqe_splits_skewed_join_without_force_optimize(
    refreshed, sample, configure, key
):
    study = refreshed(sample)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    result_df = SKEWED_JOINS[key](study)
    result_df.toArrow()
    assert "skew=true" in get_executed_plan(result_df)


def test_deduplication_drops_duplicates_before_shuffle(refreshed, sample):
    plan = get_executed_plan(Study.clean_bids.derive(refreshed(sample)))
    assert re.search(
        r"Exchange hashpartitioning\(lot_id.*\n.*WindowGroupLimit.*Partial", plan
    )
