"""Multi-pattern byte string search (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from bidtrail.llm.arrays import (
    HASH_MULTIPLIER,
    iter_bounded_slices,
    concat_ranges,
    sliding_integers,
)

# The text is split into lanes with one cursor each, so one vectorized operation advances thousands of cursors.
_LANE_BYTES = 256
_MAX_COMPARISONS_PER_BATCH = 1 << 20


class WuManber:
    """Matcher for the patterns ``content[start : start + length]``. Requires at least one pattern, none empty.

    A window no longer than the shortest pattern slides over the text. Its suffix block indexes the shift table,
    which gives how far it can advance without missing a match. When the shift is zero, the suffix hash selects a
    bucket of patterns, the prefix hash filters it, and the remaining candidates are verified against the text.
    """

    def __init__(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._content = content
        self._starts = starts
        self._lengths = lengths
        self._frame = min(int(lengths.min()), 128)
        self._block = min(8, self._frame // 2 + 1)
        self._last_block = self._frame - self._block
        self._bits = int(
            np.clip(
                (16 * min(len(content), len(starts) * self._frame)).bit_length(), 16, 26
            )
        )

        words = sliding_integers(content, 8)
        self._shifts = np.full(1 << self._bits, self._last_block + 1, np.uint8)
        # Later blocks have smaller shifts and overwrite earlier ones, so each entry keeps its minimum shift.
        for offset in range(self._last_block + 1):
            self._shifts[self._hash(words[starts + offset])] = self._last_block - offset
        keys = self._bucket_keys(words, starts)
        self._patterns = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._patterns]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, in batches of (positions, pattern IDs)."""
        words = sliding_integers(text, 8)
        positions = self._stops(words)
        keys = self._bucket_keys(words, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in iter_bounded_slices(bucket_sizes, _MAX_COMPARISONS_PER_BATCH):
            pattern_ids = self._patterns[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            yield from self._confirm(
                text, np.repeat(positions[batch], bucket_sizes[batch]), pattern_ids
            )

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return candidate match positions: the start offsets of windows whose shift is 0."""
        end = len(words) - self._frame + 1
        cursors = np.arange(0, end, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(words[cursors + self._last_block])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _confirm(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        in_bounds = positions + self._lengths[pattern_ids] <= len(text)
        positions = positions[in_bounds]
        pattern_ids = pattern_ids[in_bounds]
        for batch in iter_bounded_slices(
            self._lengths[pattern_ids], _MAX_COMPARISONS_PER_BATCH
        ):
            batch_positions = positions[batch]
            batch_ids = pattern_ids[batch]
            lengths = self._lengths[batch_ids]
            bytes_equal = (
                text[concat_ranges(batch_positions, lengths)]
                == self._content[concat_ranges(self._starts[batch_ids], lengths)]
            )
            is_match = np.logical_and.reduceat(
                bytes_equal, np.cumsum(lengths) - lengths
            )
            yield batch_positions[is_match], batch_ids[is_match]

    def _hash(self, words: np.ndarray) -> np.ndarray:
        """Hash the leading block of each 8-byte word to a shift table index."""
        block = words & np.uint64((1 << 8 * self._block) - 1)
        return ((block * HASH_MULTIPLIER) >> np.uint64(64 - self._bits)).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        return (
            self._hash(words[window_starts + self._last_block]) << self._bits
        ) | self._hash(words[window_starts])
