"""Ragged array utilities. Values are stored in one flat array, where row i spans ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes the input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def iter_bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``weights``. Each sums to at most ``max_weight`` or has a single element."""
    offsets = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array. The array must not contain nulls."""
    return pc.list_flatten(list_array).to_numpy(), counts_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def get_string_buffers(
    strings: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array. It must not contain nulls."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the little-endian integer of ``width`` bytes starting at each byte offset, zero-padding the end."""
    return np.ndarray(len(data), f"<u{width}", np.pad(data, (0, width)), strides=1)


def split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        words = words.filter(~is_empty)
        offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
    return words.dictionary_encode(), offsets


def build_word_byte_table(word_chars: str) -> bytes:
    """Build a byte translation table for ``normalize_words``.

    ASCII bytes are lowercased, then mapped to a space unless they are in ``word_chars``. Non-ASCII bytes are kept.
    """
    lowercase_bytes = bytes(range(256)).lower()
    return bytes(
        byte if byte > 127 or chr(byte) in word_chars else SPACE
        for byte in lowercase_bytes
    )


def normalize_words(
    texts: pa.StringArray, table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Translate texts with ``table`` and return bytes and offsets, with one space before, between and after words.

    A text with no words becomes a single space. Two consecutive spaces therefore mark a boundary between texts.
    """
    data, offsets = get_string_buffers(pc.binary_join_element_wise(" ", texts, " ", ""))
    translated = np.frombuffer(data.tobytes().translate(table), np.uint8)
    is_space = translated == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return translated[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
