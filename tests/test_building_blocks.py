"""Test the skew-safe operators against pure Python reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bidtrail.operators.graph import connected_components, find_nearest_seeds
from bidtrail.operators.keyed import first_per_key, lookup_join
from bidtrail.operators.percentiles import summarise_with_percentiles
from bidtrail.operators.running import add_running_aggregates
from tests.comparison import assert_same_rows
from tests.frames import create_df


def test_first_per_key_keeps_null_keys_and_sorts_nulls_first(spark):
    df = create_df(
        spark, "key INT, value INT", [(1, 2), (1, None), (None, 5), (None, 4)]
    )
    assert_same_rows(first_per_key(df, ["key"], ["value"]), [(1, None), (None, 4)])


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = create_df(spark, "key INT", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df(spark, "key INT, name STRING", [(1, "one"), (None, "none")])
    non_null_key_rows = [(1, "one"), (1, "one"), (2, None)]
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [*non_null_key_rows, (None, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], nulls_match=True),
        [*non_null_key_rows, (None, "none")],
    )
    assert_same_rows(lookup_join(df, lookup_df, ["key"], "left_anti"), [(2,), (None,)])


def test_running_aggregates_carry_across_range_partitions_of_hot_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    rng = random.Random(1)
    keys = [rng.choice([7, 7, rng.randrange(20)]) for _ in range(600)]
    rows = [
        (key, position, rng.choice([None, rng.randrange(-99, 99)]))
        for position, key in enumerate(keys)
    ]
    prior_values, expected = defaultdict(list), []
    for key, position, value in rows:
        expected.append(
            (
                key,
                position,
                value,
                max(prior_values[key], default=None),
                sum(prior_values[key]),
            )
        )
        prior_values[key] += [] if value is None else [value]
    rng.shuffle(rows)
    df = create_df(spark, "key INT, turn INT, value INT", rows)
    value = F.col("value")
    assert_same_rows(
        add_running_aggregates(
            df, ["key"], ["turn"], greatest={"top": value}, sums={"sum": value}
        ),
        expected,
    )


def test_percentiles_are_exact_across_bigint_range(spark):
    rng = random.Random(2)
    groups = {
        "dense": [10**9 + rng.randrange(500) for _ in range(1000)],
        "wide": [
            rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(64)) for _ in range(500)
        ]
        + [-(2**63)],
        "edge": [2**63 - 1, 2**63 - 2, 2**63 - 3, 0, None],
        "empty": [None, None],
        None: list(range(1, 21)),
    }
    percentiles = (0, 35, 50, 95, 100)
    expected = []
    for key, values in groups.items():
        sorted_values = sorted(value for value in values if value is not None) or [None]
        expected.append(
            (
                key,
                len(values),
                *(
                    sorted_values[max(0, (p * len(sorted_values) + 99) // 100 - 1)]
                    for p in percentiles
                ),
            )
        )
    df = create_df(
        spark,
        "key STRING, value BIGINT",
        [(key, v) for key, values in groups.items() for v in values],
    )
    percentile_columns = {f"p{percentile}": percentile for percentile in percentiles}
    assert_same_rows(
        summarise_with_percentiles(
            df, ["key"], "value", percentile_columns, {"rows": F.count("*")}
        ),
        expected,
    )


def make_shuffled_chain(length):
    members = random.Random(3).sample(range(length), length)
    return {
        (member, hub)
        for position, member in enumerate(members)
        for hub in (position, position + 1)
    }


def make_sparse_graph_with_hot_hub():
    rng = random.Random(4)
    return {(rng.randrange(200), rng.randrange(200)) for _ in range(230)} | {
        (member, -1) for member in range(150, 260)
    }


def compute_distances(links, start):
    distances, frontier = {start: 0}, {start}
    while frontier:
        hubs = {hub for member, hub in links if member in frontier}
        frontier = {member for member, hub in links if hub in hubs} - distances.keys()
        distances.update(dict.fromkeys(frontier, max(distances.values()) + 1))
    return distances


@pytest.mark.parametrize(
    "links",
    [make_shuffled_chain(150), make_sparse_graph_with_hot_hub(), {(1, 1)}, set()],
)
def test_connected_components_match_breadth_first_search(spark, links):
    expected = [
        (member, min(compute_distances(links, member)))
        for member in {member for member, _ in links}
    ]
    assert_same_rows(
        connected_components(create_df(spark, "member INT, hub INT", list(links))),
        expected,
    )


@pytest.mark.parametrize(
    "links", [make_shuffled_chain(16), make_sparse_graph_with_hot_hub(), {(1, 1)}]
)
def test_nearest_seeds_match_breadth_first_search(spark, links):
    members = {member for member, _ in links}
    seeds = {member for member in members if member % 9 == 0}
    expected = []
    for member in members:
        reachable = [
            (hops, seed)
            for seed, hops in compute_distances(links, member).items()
            if seed in seeds
        ]
        expected += [(member, *reversed(min(reachable)))] if reachable else []
    actual = find_nearest_seeds(
        create_df(spark, "member INT, hub INT", list(links)),
        create_df(spark, "member INT", [(seed,) for seed in seeds]),
    )
    assert_same_rows(actual, expected)
