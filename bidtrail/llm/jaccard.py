"""N-gram Jaccard self-join: generate candidates with MinHash LSH, then verify them against the full n-gram sets.

Document pairs are never materialized as rows, because a group of n duplicates has O(n^2) pairs:

1. Identical texts are collapsed into one *node* with a copy count.
2. Nodes are assigned to *buckets*, one per band hash. A node's *home* is the lowest node id in its buckets, so
   similar nodes usually fall into the same home group. Nodes close to their group's pivot belong to one cluster.
3. Each home group is split into *blocks* of bounded size. Two blocks that share a bucket form a *tile*, as does a
   block with itself. A node's set is sent to each tile where it has a candidate pair: usually one, not one per band.
4. Every remaining pair belongs to exactly one tile. A tile verifies its pairs and returns one row per node, with its
   link count and the lowest reachable node. Connected components then merges the results across tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.llm.arrays import from_list_array
from bidtrail.llm.batches import map_texts, sanitize_utf8
from bidtrail.llm.minhash import SimilarityConfig, intersection_sizes
from bidtrail.operators.graph import connected_components
from bidtrail.operators.keyed import first_per_key, lookup_join, union_by_name
from bidtrail.sources.scratch import ScratchSpace, materialize

DEFAULT_SIMILARITY = SimilarityConfig()

_ROW_KEY = ["id", "fingerprint"]
# Each row key takes 24 bytes. Broadcast up to this many so that filtering does not shuffle the document text.
_MAX_BROADCAST_IDENTITIES = 1_000_000
_BLOCK_NGRAMS = 1 << 20
# Nodes sampled per home group for its consensus pivot. A poor pivot adds comparisons but never loses a link.
_CONSENSUS_SAMPLE_SIZE = 7


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``key``, ``class_id`` and ``n_links`` for every row of ``docs``.

    ``n_links`` counts the other rows with similar text, including identical texts and duplicate rows. A cluster is a
    connected component of these links, and ``class_id`` is its lowest key; null only if no member has a key. A text
    that is null or has no words has no links and forms a singleton cluster.

    In a loosely similar group, counting links compares every pair of distinct texts that share a band. That work is
    spread over tiles of about twice ``block_size`` texts. ``drop_near_duplicates`` needs no counts and prunes more.
    """
    rows = _fingerprint_docs(docs, key, text)
    assignments = _assign_clusters(rows, similarity, block_size, count_links=True)
    class_id = F.coalesce("keeper.id", "id").alias("class_id")
    return assignments.select(
        F.col("id").alias(key), class_id, F.zeroifnull("n_links").alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_size: int = 256,
) -> DataFrame:
    """Return the row with the lowest key (nulls last), unchanged, from each ``cluster_near_duplicates`` cluster.

    Ties are broken by a hash of the text, then by the remaining columns.
    """
    rows = _fingerprint_docs(docs, key, text)
    assignments = _assign_clusters(
        rows, similarity, block_size, count_links=False
    ).filter("keeper IS NOT NULL")
    is_representative = F.expr(
        "id <=> keeper.id AND fingerprint = keeper.fingerprint"
    ).alias("is_keeper")
    duplicate_keys = materialize(
        assignments.groupBy(*_ROW_KEY, is_representative)
        .count()
        .filter("NOT is_keeper OR count > 1"),
        "surplus",
    )
    deduplicated = _filter_by_row_keys(rows, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("is_keeper")
    if not tied_keys.isEmpty():
        tied_rows = _filter_by_row_keys(rows, tied_keys, "left_semi")
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, _ROW_KEY, [F.col("row").cast("string")])
        )
    return deduplicated.select("row.*")


def _fingerprint_docs(docs: DataFrame, key: str, text: str) -> DataFrame:
    fingerprint = F.unhex(F.left(F.sha2(sanitize_utf8(text), 256), F.lit(32)))
    return docs.select(F.col(key), fingerprint, F.col(text), F.struct("*")).toDF(
        *_ROW_KEY, "text", "row"
    )


def _filter_by_row_keys(
    rows: DataFrame, materialized_keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``rows`` with ``materialized_keys``, broadcasting a small key set and shuffling otherwise."""
    row_keys = materialized_keys.select(*_ROW_KEY)
    if row_keys.count() <= _MAX_BROADCAST_IDENTITIES:
        row_keys = F.broadcast(row_keys)
    return lookup_join(rows, row_keys, _ROW_KEY, how, nulls_match=True)


def _assign_clusters(
    rows: DataFrame, similarity: SimilarityConfig, block_size: int, *, count_links: bool
) -> DataFrame:
    """Return each row's key, cluster representative (``keeper``) and ``n_links``; the last two are null for singletons."""
    buckets = map_texts(
        rows.sparkSession, "text", similarity.band_hashes, "array<long>"
    )
    sketches = materialize(rows.select(*_ROW_KEY, buckets.alias("buckets")), "sketches")
    nodes = (
        sketches.filter("size(buckets) > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        # Node ids only need to be unique. Materializing them below keeps them stable.
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(nodes, "nodes")
    with ScratchSpace() as scratch:
        candidates = scratch.materialize(
            _find_candidates(nodes, rows, similarity), "candidates"
        )
        links = _verify_candidates(
            candidates, similarity.threshold, block_size, count_links
        )

    components = connected_components(
        links.selectExpr("node AS member", "lowest AS hub")
    )
    linked_nodes = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = linked_nodes.join(
        components.withColumnRenamed("member", "node"), "node"
    )
    clustered_nodes = (
        nodes.drop("buckets")
        .join(linked_nodes, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
    )
    clustered_nodes = materialize(
        clustered_nodes.withColumn("component", F.coalesce("component", "node")),
        "grouped",
    )
    representative = F.min(F.struct(F.col("id").isNull().alias("has_no_id"), *_ROW_KEY))
    clusters = lookup_join(
        clustered_nodes,
        clustered_nodes.groupBy("component").agg(representative.alias("keeper")),
        ["component"],
    )
    clusters = clusters.selectExpr(
        "fingerprint", "keeper", "copies - 1 + zeroifnull(links) AS n_links"
    )
    return lookup_join(sketches.drop("buckets"), clusters, ["fingerprint"])


def _find_candidates(
    nodes: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that share a bucket with another node, with their ``home``, shared ``buckets`` and ``ngrams``."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("lowest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    candidates = (
        lookup_join(node_buckets, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(F.min("lowest").alias("home"), F.collect_set("bucket").alias("buckets"))
    )
    candidates = materialize(candidates.join(nodes.drop("buckets"), "node"), "meeting")
    texts = (
        _filter_by_row_keys(rows.drop("row"), candidates, "left_semi")
        .drop("id")
        .dropDuplicates(["fingerprint"])
    )
    ngrams = map_texts(rows.sparkSession, "text", similarity.ngram_sets, "array<long>")
    return candidates.join(texts, "fingerprint").select(
        "node", "copies", "home", "buckets", ngrams.alias("ngrams")
    )


def _verify_candidates(
    candidates: DataFrame, threshold: float, block_size: int, count_links: bool
) -> DataFrame:
    """Return rows with a linked ``node``, the ``lowest`` node it is known to reach, and a partial ``links`` count.

    Each node is first compared with its home group's pivot set. Nodes close to the pivot are marked ``is_settled`` and
    need no comparison with each other, so a large group of close duplicates takes linear work. When counting links,
    the pivot is the group's consensus and nodes must be within half the allowed distance: by the triangle inequality,
    all such nodes are linked. For clustering alone, a link to the node nearest the consensus is sufficient.
    """
    pivots = _build_consensus_pivots(candidates)
    pivot_threshold = (1 + threshold) / 2
    if not count_links:
        pivots = _select_nearest_pivots(candidates, pivots)
        pivot_threshold = threshold
    summary_cols = {
        "is_settled": _jaccard_similarity("ngrams", "pivot") >= pivot_threshold,
        "n_ngrams": F.size("ngrams"),
    }
    node_summary = lookup_join(candidates, pivots, ["home"], "inner").withColumns(
        summary_cols
    )
    node_summary = materialize(node_summary.drop("ngrams", "pivot"), "settled")
    settled_nodes = node_summary.filter("is_settled")
    group_totals = settled_nodes.groupBy("home").agg(
        F.min("node").alias("lowest"), F.sum("copies").alias("total")
    )
    implied_links = lookup_join(
        settled_nodes, group_totals, ["home"], "inner"
    ).selectExpr("node", "lowest", "total - copies AS links")

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    tile_rows = candidates.join(_partner_blocks(node_summary, block_size), "node")
    tile_rows = tile_rows.select(
        "node",
        "copies",
        "buckets",
        "ngrams",
        "block",
        F.explode("partners").alias("partner"),
    )
    tiles = tile_rows.withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )
    verified_links = tiles.groupBy("first", "second").applyInArrow(
        verify, "node long, lowest long, links long"
    )
    return materialize(
        union_by_name(verified_links, implied_links.filter("links > 0")), "links"
    )


def _build_consensus_pivots(candidates: DataFrame) -> DataFrame:
    """Build a ``pivot`` per ``home`` from the n-grams in most of its sampled nodes, filtering out individual edits."""
    position = F.row_number().over(Window.partitionBy("home").orderBy("node"))
    sample = candidates.select("home", "ngrams", position.alias("position")).filter(
        F.col("position") <= _CONSENSUS_SAMPLE_SIZE
    )
    sorted_ngrams = F.sort_array(F.flatten(F.collect_list("ngrams"))).alias("votes")
    # In the sorted array, a majority n-gram forms a run longer than half the sample size.
    majority_ngrams = F.expr(
        "array_distinct(filter(votes, (vote, i) -> vote = get(votes, i + int(n_voters DIV 2))))"
    )
    return (
        sample.groupBy("home")
        .agg(sorted_ngrams, F.count("*").alias("n_voters"))
        .select("home", majority_ngrams.alias("pivot"))
    )


def _select_nearest_pivots(candidates: DataFrame, pivots: DataFrame) -> DataFrame:
    """Replace the ``pivot`` of each ``home`` with the n-gram set of the group's most similar node."""
    nearest_ngrams = F.max_by("ngrams", F.struct("similarity", "node")).alias("pivot")
    scored_nodes = lookup_join(candidates, pivots, ["home"], "inner").withColumn(
        "similarity", _jaccard_similarity("ngrams", "pivot")
    )
    return scored_nodes.groupBy("home").agg(nearest_ngrams)


def _partner_blocks(outline: DataFrame, block_size: int) -> DataFrame:
    """Return each ``node`` that needs verification, its ``block``, and the blocks to compare it with (``partners``).

    Within a bucket, partners are computed once for each home group's settled nodes and once for all unsettled nodes.
    A settled group therefore scans its own blocks once per bucket rather than once per node.
    """
    group_keys = ["home", "is_settled"]
    block_fraction = F.greatest(
        F.col("n_ngrams") / _BLOCK_NGRAMS, F.lit(1 / block_size)
    )
    block_counts = outline.groupBy(*group_keys).agg(
        F.ceil(F.sum(block_fraction)).alias("n_blocks")
    )
    block = F.xxhash64(*group_keys, F.pmod(F.xxhash64("node"), "n_blocks")).alias(
        "block"
    )
    settled_at = F.when(F.col("is_settled"), F.col("home")).alias("settled_at")
    node_blocks = materialize(
        lookup_join(outline, block_counts, group_keys, "inner").select(
            "node", "buckets", block, settled_at
        ),
        "blocks",
    )

    join_keys = ["bucket", "settled_at"]
    node_buckets = node_blocks.select(
        "node", "block", "settled_at", F.explode("buckets").alias("bucket")
    )
    bucket_blocks = node_buckets.groupBy("bucket").agg(
        F.collect_set(F.struct("block", "settled_at")).alias("present")
    )
    blocks_to_compare = F.expr(
        "filter(present, other -> (other.settled_at = settled_at) IS NOT TRUE).block"
    )
    bucket_groups = bucket_blocks.withColumn(
        "settled_at", F.explode(F.array_distinct("present.settled_at"))
    )
    return (
        lookup_join(
            node_buckets,
            bucket_groups.select(*join_keys, blocks_to_compare.alias("undecided")),
            join_keys,
            "inner",
            nulls_match=True,
        )
        .groupBy("node", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("undecided"))).alias("partners"))
        .filter("size(partners) > 0")
    )


def _jaccard_similarity(left_col: str, right_col: str) -> Column:
    n_common = F.size(F.array_intersect(left_col, right_col))
    return n_common / (F.size(left_col) + F.size(right_col) - n_common)


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, blocks, partners = (
        tile[name].to_numpy() for name in ("node", "block", "partner")
    )
    ngrams, offsets = from_list_array(tile["ngrams"])
    n_common = intersection_sizes(ngrams, offsets)
    set_sizes = np.diff(offsets)
    adjacency = (
        (partners[:, None] == blocks)
        & (nodes[:, None] != nodes)
        & (intersection_sizes(*from_list_array(tile["buckets"])) > 0)
        & (n_common / (set_sizes[:, None] + set_sizes - n_common) >= threshold)
    )
    labels = nodes
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = new_labels
    n_links = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes[n_links > 0],
            "lowest": labels[n_links > 0],
            "links": n_links[n_links > 0],
        }
    )
