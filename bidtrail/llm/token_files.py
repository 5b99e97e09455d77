"""Read and write token ids as flat binary files that a training loop can memory-map.

A folder of token files has the following layout, with all values little-endian::

    part-00000.bin    concatenated token ids of the part's documents: uint16, or uint32 for a larger vocabulary
    part-00000.idx    uint64: each document's start offset in the .bin file, in tokens, then the final end offset
    part-00000.keys   int64: document keys; the first ``n_keyless`` are placeholders for null
    manifest/         Parquet, written last: one row per part, with ``base``, the token count of all earlier parts

Concatenated in order, the parts form a single stream of all documents sorted by ascending key.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidtrail.llm import storage
from bidtrail.llm.arrays import (
    iter_bounded_slices,
    get_string_buffers,
    split_words,
    to_list_array,
)
from bidtrail.llm.batches import map_batches, sanitize_utf8, iter_text_slices
from bidtrail.operators.running import add_running_aggregates
from bidtrail.sources.files import Folder
from bidtrail.sources.scratch import materialize

_MANIFEST_SCHEMA = (
    "part long, id_bytes long, n_documents long, n_keyless long, n_tokens long"
)
_CHUNK_BYTES = 4 << 20
_REMEMBERED_BYTES = 16 << 20
_ENCODED_BYTES_AT_ONCE = 2 << 10
_DOCUMENTS_AT_ONCE = 1 << 16
_TOKENS_AT_ONCE = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the files to a new ``folder``, and return the manifest.

    Documents are sorted by their integer ``key``, nulls first, with ties broken by a hash of the text. Duplicate rows
    are preserved. A null or empty text produces only ``end_id``.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. Its contents are broadcast, so executors need no copy.
        by_word: Encode each distinct word once and reuse its ids, which is several times faster. Only valid for
            tokenizers that split on whitespace and discard it; raises ``ValueError`` if a probe shows otherwise.
    """
    spark = docs.sparkSession
    with storage.open_random_access(tokenizer_path) as file:
        definition = file.read().decode()
    _get_cached_encoder(definition, end_id, by_word)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    folder = Folder(spark, folder).uri
    storage.create_output_folder(folder)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = _get_cached_encoder(broadcast_definition.value, end_id, by_word)
            yield _write_part(
                chain([first_batch], batches),
                encoder,
                folder,
                TaskContext.get().partitionId(),
            )

    sort_keys = ["key", F.xxhash64("text")]
    rows = docs.select(
        F.col(key).cast("long").alias("key"), sanitize_utf8(text).alias("text")
    )
    # Salt with the input partition id to split up identical rows. Unlike a random salt, it is stable across retries.
    ordered = rows.repartitionByRange(
        *sort_keys, F.spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    parts = materialize(map_batches(ordered, write_part, _MANIFEST_SCHEMA), "parts")
    add_running_aggregates(
        parts, [], ["part"], sums={"base": F.col("n_tokens")}
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed folder of token files, with one row per part."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the document's global token offset. The checksum is computed over the ids as little-endian 32-bit
    integers, regardless of their stored width.
    """
    folder = Folder(spark, folder).uri

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(folder, part, with_ids)

    # Each manifest row is tiny but represents a whole file, so parallelism must not be based on the manifest's bytes.
    parts = read_manifest(spark, folder)
    parts = parts.repartition(
        max(spark.sparkContext.defaultParallelism, parts.count() // 4), "part"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    return map_batches(parts, read_parts, schema)


class _Encoder:
    """Tokenizes texts and serializes the token ids to bytes."""

    def __init__(self, definition: str, end_id: int, by_word: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = pa.array([np.array([end_id], self.dtype).tobytes()])
        self._by_word = by_word
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        probe = " It's  a\ttest ,\r\n\n12 of\x0bthem.\x0c "
        encoded_text, *encoded_words = self._encode(
            pa.array([probe, *probe.split()])
        ).to_pylist()
        if by_word and encoded_text != b"".join(encoded_words):
            raise ValueError(
                "this tokenizer keeps white space, so its texts cannot be encoded word by word"
            )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the serialized token ids, with the end id appended to each text, and the texts' token offsets."""
        if self._by_word:
            words, offsets = split_words(texts)
            encoded, word_indices = self._recall(words.dictionary)
            indices = word_indices[words.indices.to_numpy()]
        else:
            encoded = self._encode(texts)
            indices = np.arange(len(texts))
            offsets = np.arange(len(texts) + 1)
        stream = pa.concat_arrays([encoded, self._end]).take(
            np.insert(indices, offsets[1:], len(encoded))
        )
        token_bytes, byte_offsets = get_string_buffers(stream)
        return (
            token_bytes,
            byte_offsets[offsets + np.arange(len(offsets))] // self.dtype.itemsize,
        )

    def _recall(self, words: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Encode uncached ``words``. Return the cached and new encodings, and each word's index into them."""
        indices = (
            pc.index_in(words, self._known_words)
            .fill_null(-1)
            .to_numpy(writable=True, zero_copy_only=False)
        )
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode(new_words)])
        # Frequent words appear early, so a full cache needs no eviction.
        if (
            self._known_words.nbytes + new_words.nbytes + ids.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids, indices

    def _encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        # An encoding takes far more memory than its text, so encode in small batches.
        chunks = iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _ENCODED_BYTES_AT_ONCE
        )
        batches = (
            self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            for chunk in chunks
        )
        typecode = self.dtype.char
        return pa.array(
            [
                array(typecode, encoding.ids).tobytes()
                for batch in batches
                for encoding in batch
            ],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, end_id: int, by_word: bool) -> _Encoder:
    """Return an encoder cached per Python worker, so its tokenizer and word cache are reused across tasks."""
    return _Encoder(definition, end_id, by_word)


def _write_part(
    batches: Iterator[pa.RecordBatch], encoder: _Encoder, folder: str, part_id: int
) -> pa.RecordBatch:
    n_documents = n_null_keys = n_tokens = 0
    prefix = _part_path_prefix(folder, part_id)
    with (
        storage.create(f"{prefix}.bin") as token_file,
        storage.create(f"{prefix}.idx") as index_file,
        storage.create(f"{prefix}.keys") as key_file,
    ):
        index_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _CHUNK_BYTES):
                token_bytes, offsets = encoder.encode(
                    batch["text"][chunk].cast(pa.string())
                )
                token_file.write(token_bytes)
                index_file.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += int(offsets[-1])
            key_file.write(batch["key"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_null_keys += batch["key"].null_count
    counts = {
        "n_documents": [n_documents],
        "n_keyless": [n_null_keys],
        "n_tokens": [n_tokens],
    }
    return pa.record_batch(
        {"part": [part_id], "id_bytes": [encoder.dtype.itemsize], **counts}
    )


def _read_part(
    folder: str, part: dict[str, int], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    prefix = _part_path_prefix(folder, part["part"])
    with storage.open_random_access(f"{prefix}.bin") as token_file:
        for keys, offsets in _iter_document_batches(
            prefix, part["n_documents"], part["n_keyless"]
        ):
            ids = _read_array_slice(
                token_file, f"<u{part['id_bytes']}", offsets[0], offsets[-1]
            ).astype("<u4")
            batch_offsets = offsets - offsets[0]
            columns = {
                "doc_id": keys,
                "start": part["base"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, batch_offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                {**columns, "ids": to_list_array(ids.astype(np.int64), batch_offsets)}
                if with_ids
                else columns
            )


def _iter_document_batches(
    prefix: str, n_documents: int, n_null_keys: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the keys and offsets of a part's documents in batches bounded by token count."""
    with (
        storage.open_random_access(f"{prefix}.idx") as index_file,
        storage.open_random_access(f"{prefix}.keys") as key_file,
    ):
        for start in range(0, n_documents, _DOCUMENTS_AT_ONCE):
            stop = min(start + _DOCUMENTS_AT_ONCE, n_documents)
            keys = pa.array(
                _read_array_slice(key_file, "<i8", start, stop).copy(),
                mask=np.arange(start, stop) < n_null_keys,
            )
            offsets = _read_array_slice(index_file, "<u8", start, stop + 1).astype(
                np.int64
            )
            for chunk in iter_bounded_slices(np.diff(offsets), _TOKENS_AT_ONCE):
                yield keys[chunk], offsets[chunk.start : chunk.stop + 1]


def _read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, stop: int
) -> np.ndarray:
    """Read elements ``start:stop`` of a flat binary file. The read is zero-copy if the file is memory-mapped."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(
        file.read_buffer((stop - start) * itemsize), dtype, stop - start
    )


def _part_path_prefix(folder: str, part_id: int) -> str:
    return f"{folder}/part-{part_id:05d}"
