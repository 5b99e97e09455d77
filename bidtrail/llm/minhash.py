"""Word n-gram sets, MinHash LSH band hashes and pairwise intersection sizes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from bidtrail.llm.arrays import (
    HASH_MULTIPLIER,
    iter_bounded_slices,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
    to_list_array,
)

_MAX_CELLS_PER_BATCH = 1 << 21
# Approximate per-pair speedup of matrix multiplication over direct counting.
_MATMUL_SPEEDUP = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection with MinHash LSH.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``ngram`` words has one n-gram,
    and a text without words has none. N-grams are identified by 64-bit hashes.

    Attributes:
        ngram: Words per n-gram.
        threshold: Minimum Jaccard similarity between the n-gram sets of two near-duplicates.
        recall: Minimum probability that a pair exactly at the threshold shares a band. The probability rises
            steeply above the threshold.
        max_hashes: Maximum number of MinHash values per text. More allow longer bands and fewer false positives.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def __post_init__(self) -> None:
        if self.ngram < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "ngram must be at least 1, threshold in (0, 1] and recall in (0, 1)"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) with the most rows per band that meets the recall target within ``max_hashes``.

        The target is met when ``1 - (1 - threshold**rows)**bands >= recall``.
        """
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            if 1 - (1 - match_prob) ** (self.max_hashes // rows) >= self.recall:
                return (
                    1
                    if match_prob == 1
                    else math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def band_hashes(self, texts: pa.StringArray) -> pa.ListArray:
        """Return one hash per band of each text's MinHash signature, or an empty list for a text without words."""
        bands, rows = self.banding()
        ngrams, offsets = self._ngrams(texts)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        high_bits = (ngrams >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(high_bits)
        signatures = np.empty((bands * rows, len(starts)), np.uint32)
        for seed, values in enumerate(signatures):
            # Multiplying by an odd number permutes the 32-bit values.
            np.multiply(
                high_bits, np.uint32(xxh32_intdigest(b"", seed) | 1), out=permuted
            )
            np.minimum.reduceat(permuted, starts, out=values)
        hashes = _mix_hash(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
        for values in signatures.reshape(rows, bands, len(starts)):
            hashes = _mix_hash(hashes ^ values)
        return to_list_array(
            hashes.T.ravel().view(np.int64), counts_to_offsets(has_words * bands)
        )

    def ngram_sets(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the distinct n-gram hashes of each text."""
        ngrams, offsets = self._ngrams(texts)
        for text_ngrams in np.split(ngrams, offsets[1:-1]):
            text_ngrams.sort()
        is_first = ngrams != np.roll(ngrams, 1)
        is_first[offsets[offsets < len(ngrams)]] = True
        return to_list_array(
            ngrams[is_first].view(np.int64), counts_to_offsets(is_first)[offsets]
        )

    def _ngrams(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(pc.utf8_lower(texts))
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.indices.to_numpy()]
        # Pad short texts with a sentinel hash so that they produce one n-gram.
        n_words = np.diff(offsets)
        n_padding = np.where(n_words > 0, np.maximum(self.ngram - n_words, 0), 0)
        hashes = np.pad(
            np.insert(hashes, np.repeat(offsets[1:], n_padding), 0), (0, self.ngram)
        )
        rolling_hashes = np.zeros(len(hashes) - self.ngram, np.uint64)
        for position in range(self.ngram):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += hashes[position : position + len(rolling_hashes)]
        counts = np.maximum(n_words + n_padding - self.ngram + 1, 0)
        return rolling_hashes[
            concat_ranges(counts_to_offsets(n_words + n_padding)[:-1], counts)
        ], counts_to_offsets(counts)


def intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of the given sets. The diagonal is undefined.

    Values that occur in many sets, as in a cluster of near-duplicates, are counted by multiplying binary incidence
    matrices. Rare values are counted by enumerating the pairs of sets that contain them.
    """
    n_sets = len(offsets) - 1
    order = np.argsort(values)
    values = values[order]
    set_ids = offsets_to_row_indices(offsets)[order]
    boundaries = np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [True]])
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    is_common = counts**2 * _MATMUL_SPEEDUP > n_sets**2
    common = np.flatnonzero((counts > 1) & is_common)
    rare = np.flatnonzero((counts > 1) & ~is_common)

    sizes = np.zeros((n_sets, n_sets), np.int64)
    batch_size = max(_MAX_CELLS_PER_BATCH // n_sets, 1)
    for batch in (
        common[start : start + batch_size]
        for start in range(0, len(common), batch_size)
    ):
        incidence = np.zeros((len(batch), n_sets), np.float32)
        incidence[
            np.repeat(np.arange(len(batch)), counts[batch]),
            set_ids[concat_ranges(starts[batch], counts[batch])],
        ] = 1
        sizes += (incidence.T @ incidence).astype(np.int64)
    for batch in (
        rare[chunk]
        for chunk in iter_bounded_slices(counts[rare] ** 2, _MAX_CELLS_PER_BATCH)
    ):
        pair_counts = np.repeat(counts[batch], counts[batch])
        left = np.repeat(
            set_ids[concat_ranges(starts[batch], counts[batch])], pair_counts
        )
        right = set_ids[
            concat_ranges(np.repeat(starts[batch], counts[batch]), pair_counts)
        ]
        sizes += np.bincount(left * n_sets + right, minlength=n_sets**2).reshape(
            n_sets, n_sets
        )
    return sizes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) * HASH_MULTIPLIER
