"""Exact top-k inner product search using the No Random Access (NRA) algorithm over sorted lists.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001. Queries and candidates are both
partitioned into blocks, and each (query block, candidate block) pair is searched independently, so neither side is
broadcast or has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.llm.arrays import from_list_array
from bidtrail.llm.batches import prepare_workers

# Candidates per segment (one set of sorted lists), and queries per batch when computing score bounds.
_SEGMENT_ROWS, _QUERIES_AT_ONCE = 4096, 128
# Fractions of the lists after which bounds are recomputed. Sparse vectors terminate early, dense ones late.
_SCAN_DEPTHS = (1 / 8, 3 / 4, 15 / 16, 63 / 64, 1)
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: str, scale: int) -> Column:
    """Compute floor(scale * x) per component; null if the vector is null or has a null or non-finite component."""
    doubles = F.col(vector).cast("array<double>")
    # Spark orders NaN above infinity.
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    query_block: int = 16_384,
    candidate_block: int = 65_536,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``key`` and ``score``.

    Both inputs need an integer ``key`` and an integer array ``vector``. The score is the exact inner product, clamped
    to the range of a long; ties go to the smaller key. Shorter vectors are zero-padded.

    Rows with a null key, vector or component are dropped, and candidates with the query's own key are excluded.
    Queries are deduplicated by key, keeping the minimum vector; duplicate candidates are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    prepare_workers(spark)
    n_candidates = candidates.count()
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_candidates // _SEGMENT_ROWS
    )
    n_candidate_blocks = max(
        math.ceil(n_candidates / candidate_block), target_parallelism, 1
    )
    n_query_blocks = max(math.ceil(queries.count() / query_block), 1)

    query_df = (
        _filter_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = _replicate_across_blocks(
        query_df, F.xxhash64("id"), n_query_blocks, n_candidate_blocks
    )
    # Salting with the input partition ID spreads identical rows and, unlike a random salt, is stable across retries.
    block_hash = F.xxhash64("id", "vector", F.spark_partition_id())
    candidate_df = _replicate_across_blocks(
        _filter_valid_vectors(candidates, key, vector),
        block_hash,
        n_candidate_blocks,
        n_query_blocks,
    )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(query_rows, candidate_rows, k)

    block_top_k_df = (
        query_df.groupBy("own_block", "other_block")
        .cogroup(candidate_df.groupBy("other_block", "own_block"))
        .applyInArrow(search_block_pair, "query_id long, id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = block_top_k_df.select("query_id", rank.alias("rank"), "id", "score")
    return ranked_df.filter(F.col("rank") <= k).withColumnRenamed("id", key)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return vectors_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_across_blocks(
    df: DataFrame, block_hash: Column, n_own_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash-partition rows into blocks, then replicate each row for every block on the other side of the cogroup."""
    blocked_df = df.withColumn(
        "own_block", F.pmod(block_hash, F.lit(n_own_blocks)).cast("int")
    )
    return blocked_df.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    components: np.ndarray


def _search_block(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    """Search the candidates one segment at a time, using the running top-k scores to prune later segments."""
    query_ids = query_rows["id"].to_numpy()
    # One column per match: query index, candidate ID and score.
    top_matches = np.empty((3, 0), np.int64)
    if len(query_rows) and len(candidate_rows):
        width, dtype = _infer_width_and_dtype(query_rows, candidate_rows)
        queries = _to_vectors(query_rows, width, dtype)
        top_scores = np.full(
            (len(query_rows), min(k, len(candidate_rows))), -np.inf, dtype
        )
        for start in range(0, len(candidate_rows), _SEGMENT_ROWS):
            segment = _to_vectors(
                candidate_rows.slice(start, _SEGMENT_ROWS), width, dtype
            )
            top_matches = np.hstack(
                [top_matches, *_search_segment(queries, segment, top_scores)]
            )
            top_matches = top_matches[
                :, np.lexsort((top_matches[1], ~top_matches[2], top_matches[0]))
            ]
            ranks = np.arange(top_matches.shape[1]) - np.searchsorted(
                top_matches[0], top_matches[0]
            )
            top_matches = top_matches[:, ranks < k]
            top_scores[top_matches[0], ranks[ranks < k]] = top_matches[2].astype(dtype)
    return pa.table(
        {
            "query_id": query_ids[top_matches[0]],
            "id": top_matches[1],
            "score": top_matches[2],
        }
    )


def _search_segment(
    queries: _Vectors, segment: _Vectors, top_scores: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the matches in ``segment`` that could enter each query's top k, given its current ``top_scores``."""
    k = top_scores.shape[1]
    weights = np.maximum(np.hstack([queries.components, -queries.components]), 0)
    is_active = np.ones(len(queries.ids), bool)
    for component_lower, component_upper, is_exhausted in _iter_component_bounds(
        segment.components
    ):
        active_indices = np.flatnonzero(is_active)
        for batch in np.array_split(
            active_indices, math.ceil(len(active_indices) / _QUERIES_AT_ONCE)
        ):
            lower = weights[batch] @ component_lower
            upper = weights[batch] @ component_upper
            is_self_match = queries.ids[batch, None] == segment.ids
            lower[is_self_match] = -np.inf
            threshold = np.partition(np.hstack([top_scores[batch], lower]), -k, axis=1)[
                :, -k, None
            ]
            may_qualify = (upper >= threshold) & ~is_self_match
            # Stop a query early once no candidate outside its top k can reach the k-th largest lower bound.
            is_done = is_exhausted | (
                np.count_nonzero(may_qualify, axis=1)
                + (top_scores[batch] >= threshold).sum(axis=1)
                <= k
            )
            is_active[batch[is_done]] = False

            rows, columns = np.divmod(
                np.flatnonzero(may_qualify & is_done[:, None]), len(segment.ids)
            )
            scores = lower[rows, columns]
            is_inexact = scores != upper[rows, columns]
            scores[is_inexact] = (
                queries.components[batch[rows[is_inexact]]]
                * segment.components[columns[is_inexact]]
            ).sum(axis=1)
            yield np.stack(
                [
                    batch[rows],
                    segment.ids[columns],
                    np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
                ]
            )
        if not is_active.any():
            return


def _iter_component_bounds(
    components: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Scan the sorted lists, yielding (lower bounds, upper bounds, is_exhausted) at each scan depth.

    Each dimension has two descending lists: the components, for queries that are positive in that dimension, and
    their negations. An unread entry is bounded by its list's minimum and the last value read.
    """
    ascending = np.argsort(components.T, axis=1)
    sorted_indices = np.vstack([ascending[:, ::-1], ascending])
    values = np.take_along_axis(
        np.vstack([components.T, -components.T]), sorted_indices, axis=1
    )
    lower = np.repeat(values[:, -1:], len(components), axis=1)
    is_read = np.zeros(values.shape, bool)
    start = 0
    for stop in sorted(
        {math.ceil(fraction * len(components)) for fraction in _SCAN_DEPTHS}
    ):
        np.put_along_axis(
            lower, sorted_indices[:, start:stop], values[:, start:stop], axis=1
        )
        np.put_along_axis(is_read, sorted_indices[:, start:stop], True, axis=1)
        yield lower, np.where(is_read, lower, values[:, stop - 1 : stop]), stop == len(
            components
        )
        start = stop


def _infer_width_and_dtype(*tables: pa.Table) -> tuple[int, type]:
    """Return the maximum vector length and the fastest dtype that represents every score bound exactly."""
    width, max_product = 1, 1
    for table in tables:
        values, offsets = from_list_array(table["vector"])
        width = max(width, int(np.diff(offsets).max()))
        max_product *= max(int(values.max(initial=1)), -int(values.min(initial=0)))
    return width, (
        np.float32
        if width * max_product < 1 << 24
        else np.float64 if width * max_product < 1 << 53 else object
    )


def _to_vectors(table: pa.Table, width: int, dtype: type) -> _Vectors:
    values, offsets = from_list_array(table["vector"])
    components = np.zeros((len(table), width), np.int64)
    components[np.arange(width) < np.diff(offsets)[:, None]] = values
    return _Vectors(table["id"].to_numpy(), components.astype(dtype))
