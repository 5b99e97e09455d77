"""Test source mixing against an iterative reference implementation, and the statistics of fractional sampling."""

from collections import Counter
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from bidtrail.llm import jobs
from bidtrail.llm.mixing import MixConfig, mix, plan_mix, word_count
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, read_supplied_rows, table

DOC_SIZES_SCHEMA = "doc_id long, source string, n long"


def redistribute_capped_targets(sizes, weights, share=1.0):
    """Cap the targets and redistribute the excess by weight, repeating until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weights[source]
            for source in sizes.keys() - capped.keys()
            if weights.get(source)
        }
        remaining = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 3.0 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not over_cap:
            return dict.fromkeys(sizes, 0.0) | capped | targets
        capped |= over_cap


def assign_cyclic_weights(sources):
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )


SOURCE_SIZES = {
    "": 900,
    "B": 5000,
    "a": 40,
    "b": 0,
    "c": 330,
    "\uffff": 7000,
    "😀": 1200,
    None: 2500,
}


@pytest.mark.parametrize(
    ("weights", "share"),
    [
        ((5, 2, 1), 1.0),
        ((5, 2, 1), 9.0),
        ({"a": 0.7, None: 0.2, "B": 0.1, "absent": 5}, 0.5),
    ],
)
def test_targets_match_iterative_redistribution(spark, configure, weights, share):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = table(
        spark,
        DOC_SIZES_SCHEMA,
        [(doc_id, *item) for doc_id, item in enumerate(SOURCE_SIZES.items())],
        "target rate weight",
    )
    expected = redistribute_capped_targets(
        SOURCE_SIZES,
        weights if isinstance(weights, dict) else assign_cyclic_weights(SOURCE_SIZES),
        share,
    )
    assert_same_rows(
        plan_mix(docs, MixConfig(weights, share), F.col("n")).select(
            "source", "target"
        ),
        expected.items(),
    )


def test_mix_follows_sampling_rates_and_is_deterministic(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'small', 'large') AS source"
    )
    config = MixConfig({"small": 3, "large": 1})
    copies = Counter(mix(docs, config, F.lit(1)).collect())
    for source, allowed, target in (("small", {2, 3}, 22_500), ("large", {1}, 7_500)):
        counts = [n for row, n in copies.items() if row.source == source]
        assert set(counts) == allowed and sum(counts) == pytest.approx(target, abs=250)
    assert Counter(mix(docs.repartition(5), config, F.lit(1)).collect()) == copies


def test_resamples_only_sources_outside_tolerance(spark):
    source_expr = "IF(id < 600, nullif(string(id % 12), '0'), 'large') AS source"
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", source_expr, "1 + pmod(hash(id), 400) AS n"
    )
    sizes = dict(docs.groupBy("source").sum("n").collect())
    config = MixConfig(sizes, share=1.4)
    single_attempt, with_retries = (
        dict(
            plan_mix(docs, variant, F.col("n"))
            .groupBy("source")
            .agg(F.expr("sum(size * copies / target)"))
            .collect()
        )
        for variant in (replace(config, attempts=1), config)
    )
    within_tolerance = {
        source: ratio
        for source, ratio in single_attempt.items()
        if abs(ratio - 1) <= config.tolerance
    }
    assert "large" in within_tolerance and len(within_tolerance) < len(sizes)
    assert {
        source: with_retries[source] for source in within_tolerance
    } == pytest.approx(within_tolerance)
    assert with_retries == pytest.approx(dict.fromkeys(sizes, 1), abs=config.tolerance)


def test_unreachable_target_uses_closest_sample(spark):
    docs = table(
        spark, DOC_SIZES_SCHEMA, [(1, "a", 100), (2, "a", 10)], "ticket attempt misses"
    )
    mix_plan = plan_mix(docs, MixConfig([1], share=0.4), F.col("n"))
    assert_same_rows(mix_plan.select("doc_id", "copies"), [(1, 0), (2, 1)])


def test_edge_case_rows_get_word_counts_and_pass_through_unchanged(spark):
    rows = [
        (None if doc_id % 3 == 0 else doc_id, text, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = table(
        spark,
        f"{TEXTS_SCHEMA}, source string",
        rows,
        "size copies _plan _copy _key _lookup__key",
    )
    sizes = docs.select("text", word_count("text"))
    assert_same_rows(
        sizes, [(text, len((text or "").encode().split())) for _, text, _ in rows]
    )
    mixed = mix(docs, MixConfig([1]), word_count("text"))
    assert mixed.columns == docs.columns
    assert_same_rows(mixed, docs)


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix(table(spark, DOC_SIZES_SCHEMA, []), MixConfig([1]), F.col("n")).collect()
        == []
    )


@pytest.mark.parametrize("weights", [[], {}, [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)


@pytest.mark.parametrize("options", [{"attempts": 0}, {"tolerance": -0.1}])
def test_rejects_invalid_attempts_or_tolerance(options):
    with pytest.raises(ValueError):
        MixConfig([1], **options)


def test_job_meets_targets_without_python_udfs(spark, sample):
    sizes = Counter()
    for doc in read_supplied_rows(sample, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = redistribute_capped_targets(sizes, assign_cyclic_weights(sizes))
    result = jobs.source_mix(spark, sample)
    for row in (rows := result.collect()):
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )
    sampled_sizes = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in sizes
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
