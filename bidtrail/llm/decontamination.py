"""Detect documents that overlap with a benchmark, to keep evaluation data out of the training set."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.arrays import (
    SPACE,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    normalize_words,
    to_list_array,
    build_word_byte_table,
)
from bidtrail.llm.batches import map_texts, sanitize_utf8
from bidtrail.llm.columns import (
    make_unique_column_name,
    expand_struct,
    with_lookup_struct,
)
from bidtrail.llm.wu_manber import WuManber
from bidtrail.operators.keyed import union_by_name
from bidtrail.operators.running import add_running_aggregates
from bidtrail.sources.scratch import materialize

_WORD_BYTE_TABLE = build_word_byte_table(string.ascii_lowercase + string.digits)
# The shortest pattern caps the Wu-Manber shift, so n-grams below these byte lengths are searched separately.
_LENGTH_CLASSES = (8, 24)
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to every document.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Documents are searched for
    every n-gram of ``window`` words in a benchmark item; a shorter item is matched in full. ``hit_words`` holds the
    zero-based positions of the document's words covered by any match. ``item_ids`` holds the distinct ids of the
    matching items as sorted strings; items without an id are represented by a single null, listed first.

    A null or empty text has no words, so such a document is clean and such an item matches nothing. Duplicate
    documents each get a result; duplicate items count once.

    The benchmark is indexed and broadcast in shards of at most ``shard_bytes`` plus one item, and the documents
    are not shuffled. A larger benchmark takes one pass over the documents per shard and gives the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col(item_key).cast("string").alias("item_id"),
        sanitize_utf8(item_text).alias("text"),
    )
    first_shard, *remaining_shards = _split_into_shards(items, shard_bytes)
    docs_with_hits = expand_struct(docs, _search_shard(docs, text, first_shard, window))
    if remaining_shards:
        docs_with_hits = _with_shard_hits(
            docs_with_hits, docs, text, remaining_shards, window
        )
    deduplicated_cols = {
        name: F.sort_array(F.array_distinct(name)) for name in ("hit_words", "item_ids")
    }
    return docs_with_hits.withColumns(
        {**deduplicated_cols, "contaminated": F.size("hit_words") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options: int | str
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged. ``options`` are passed to ``find_contamination``."""
    wrapped_docs = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        find_contamination(wrapped_docs, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


class _NgramIndex:
    """A search index over the word n-grams of a benchmark shard."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        content, space_positions, word_offsets = _tokenize(
            items["text"].combine_chunks().cast(pa.string())
        )
        n_words = np.diff(word_offsets) - 1
        n_ngrams = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
        ngram_to_item = offsets_to_row_indices(counts_to_offsets(n_ngrams)).astype(
            np.int32
        )
        widths = np.minimum(n_words, window).astype(np.int32)
        first_words = concat_ranges(word_offsets[:-1], n_ngrams)
        # Patterns include the surrounding spaces so that they only match whole words.
        starts = space_positions[first_words].astype(np.int32)
        lengths = (
            space_positions[first_words + widths[ngram_to_item]] + 1 - starts
        ).astype(np.int32)
        length_classes = np.digitize(lengths, _LENGTH_CLASSES)
        is_first = _mark_first_occurrences(
            content, starts, lengths, counts_to_offsets(n_ngrams)
        )
        class_masks = [
            is_first & (length_classes == length_class)
            for length_class in np.unique(length_classes)
        ]
        self._widths = widths
        self._searches = [
            (WuManber(content, starts[mask], lengths[mask]), ngram_to_item[mask])
            for mask in class_masks
        ]

    def hits(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the word count, matched word positions and matching item ids for each text."""
        content, space_positions, word_offsets = _tokenize(texts)
        n_items = max(len(self._item_ids), 1)
        is_hit = np.zeros(len(space_positions), bool)
        text_item_keys = np.empty(0, np.int64)
        for matcher, ngram_to_item in self._searches:
            for positions, patterns in matcher.search(content):
                first_words = np.searchsorted(space_positions, positions)
                item_indices = ngram_to_item[patterns]
                is_hit[concat_ranges(first_words, self._widths[item_indices])] = True
                text_item_keys = np.union1d(
                    text_item_keys,
                    (np.searchsorted(word_offsets, first_words, "right") - 1) * n_items
                    + item_indices,
                )

        hit_words = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_words, word_offsets)
        relative_positions = (
            hit_words - word_offsets[offsets_to_row_indices(hit_offsets)]
        ).astype(np.int32)
        item_offsets = np.searchsorted(
            text_item_keys, np.arange(len(texts) + 1) * n_items
        )
        item_ids = to_list_array(
            self._item_ids.take(text_item_keys % n_items), item_offsets
        )
        columns = [
            np.diff(word_offsets) - 1,
            to_list_array(relative_positions, hit_offsets),
            item_ids,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _tokenize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes, the space positions, and the index of each text's leading space among them."""
    content, offsets = normalize_words(texts, _WORD_BYTE_TABLE)
    space_positions = np.flatnonzero(content == SPACE)
    return content, space_positions, np.searchsorted(space_positions, offsets)


def _mark_first_occurrences(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Mark the first occurrence of each n-gram within an item, to avoid redundant comparisons for repetitive items."""
    content_bytes = content.tobytes()
    is_first = np.zeros(len(starts), bool)
    for item_start, item_end in pairwise(offsets.tolist()):
        seen: dict[bytes, int] = {}
        for ngram_idx, start, length in zip(
            count(item_start),
            starts[item_start:item_end].tolist(),
            lengths[item_start:item_end].tolist(),
        ):
            seen.setdefault(content_bytes[start : start + length], ngram_idx)
        is_first[list(seen.values())] = True
    return is_first


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id")) + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    items_with_offsets = materialize(
        add_running_aggregates(
            items, [], ["item_id", "text"], sums={"before": item_bytes}
        ),
        "items",
    )
    return [
        items_with_offsets.filter(
            F.col("before").between(start, start + shard_bytes - 1)
        ).drop("before")
        for start in range(0, total_bytes, shard_bytes)
    ]


def _search_shard(docs: DataFrame, text: str, shard: DataFrame, window: int) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _NgramIndex(shard.toArrow(), window)
    )
    return map_texts(
        docs.sparkSession,
        text,
        lambda texts: broadcast_index.value.hits(texts),
        _HITS_SCHEMA,
    )


def _with_shard_hits(
    docs_with_hits: DataFrame,
    docs: DataFrame,
    text: str,
    shards: Sequence[DataFrame],
    window: int,
) -> DataFrame:
    """Search the shards sequentially, keep only texts with a match, and merge their hits into ``docs_with_hits``."""
    digest = F.unhex(F.sha2(sanitize_utf8(text), 256))
    shard_hits = []
    for shard in shards:
        nonempty_hits = F.filter(
            F.array(_search_shard(docs, text, shard, window)),
            lambda hits: F.size(hits["hit_words"]) > 0,
        )
        shard_hits.append(
            materialize(
                docs.select(digest.alias("digest"), F.inline(nonempty_hits)).distinct(),
                "hits",
            )
        )
    array_cols = ("hit_words", "item_ids")
    merged_hits = (
        union_by_name(*shard_hits)
        .groupBy("digest")
        .agg(*[F.flatten(F.collect_list(name)).alias(name) for name in array_cols])
    )
    lookup_col = make_unique_column_name(docs_with_hits, "hits")
    combined_cols = {
        name: F.concat(name, F.coalesce(F.col(lookup_col)[name], F.array()))
        for name in array_cols
    }
    return (
        with_lookup_struct(docs_with_hits, lookup_col, digest, merged_hits, "digest")
        .withColumns(combined_cols)
        .drop(lookup_col)
    )
