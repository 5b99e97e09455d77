"""Graph algorithms using iterative joins. Each iteration is written to shared storage to truncate lineage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import lookup_join, union_by_name
from bidtrail.sources.files import Folder
from bidtrail.sources.scratch import ScratchSpace, materialize, new_scratch_path

# Most searches finish in fewer hops. For longer ones, it is worth pruning components unreachable from any seed.
_HOPS_BEFORE_PRUNING = 6


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``member`` with its ``component``: the minimum member reachable through shared hubs.

    ``links`` has the columns ``member`` and ``hub``. A hub's members are connected to its minimum member rather
    than pairwise, so the edge count never exceeds the link count. Edges are then contracted by alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which
    halve long paths in each iteration.
    """
    min_members = links.groupBy("hub").agg(F.min("member").alias("low"))
    edges = (
        lookup_join(links, min_members, ["hub"], "inner")
        .filter("member > low")
        .selectExpr("member AS high", "low")
    )
    scratch = ScratchSpace()
    edges = scratch.materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)), "edges")
        scratch.free(keep=1)
    roots = edges.selectExpr("high AS member", "low")
    members = links.select("member").distinct()
    return members.join(roots, "member", "left").selectExpr(
        "member", "coalesce(low, member) AS component"
    )


def find_nearest_seeds(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find the nearest ``seed`` and its distance in ``hops`` for each ``member`` reachable from ``seeds``.

    Members that share a hub are one hop apart. Ties are broken by the lowest seed. ``seeds`` must have a single
    ``member`` column with no duplicates. This multi-source breadth-first search runs one iteration per hop, with
    no depth limit. Each iteration writes the links of newly visited and unvisited members; the next reads only those.
    """
    spark = links.sparkSession
    scratch_path = new_scratch_path(spark, "hops")
    state = lookup_join(links, seeds.selectExpr("member", "member AS seed"), ["member"])
    schema = state.schema
    for hops in count():
        state.withColumn("reached", F.expr("int(seed IS NOT NULL)")).write.parquet(
            f"{scratch_path}/hops={hops}", partitionBy="reached"
        )
        partition_dirs = Folder(spark, scratch_path).names(f"hops={hops}")
        if len(partition_dirs) < 2:
            break
        unvisited, frontier = (
            spark.read.schema(schema).parquet(f"{scratch_path}/hops={hops}/{name}")
            for name in partition_dirs
        )
        unvisited = unvisited.drop("seed")
        if hops == _HOPS_BEFORE_PRUNING:
            unvisited = materialize(
                _filter_reachable_links(unvisited, frontier.drop("seed")),
                "reachable-links",
            )
        hub_seeds = frontier.groupBy("hub").agg(F.min("seed").alias("seed"))
        newly_visited = (
            lookup_join(unvisited, hub_seeds, ["hub"], "inner")
            .groupBy("member")
            .agg(F.min("seed").alias("seed"))
        )
        state = lookup_join(unvisited, newly_visited, ["member"])
    all_iterations = spark.read.schema(
        f"{schema.toDDL()}, hops INT, reached INT"
    ).parquet(scratch_path)
    visited_non_seeds = (
        all_iterations.filter("hops > 0 AND reached = 1")
        .select("member", "seed", "hops")
        .distinct()
    )
    return union_by_name(
        seeds.selectExpr("member", "member AS seed", "0 AS hops"), visited_non_seeds
    )


def _filter_reachable_links(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the ``links`` whose connected component includes a link in ``frontier``."""
    components = connected_components(links.unionByName(frontier))
    reachable = (
        components.join(frontier.select("member").distinct(), "member")
        .select("component")
        .distinct()
    )
    return lookup_join(
        links,
        lookup_join(components, reachable, ["component"], "left_semi").select("member"),
        ["member"],
        "left_semi",
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a lower one."""
    parents = _find_parents(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, parents, ["low"]).selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    return (
        lookup_join(edges, _find_parents(edges), ["high"], "inner")
        .selectExpr("explode(array(high, low)) AS high", "parent AS low")
        .filter("high <> low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
