"""Allow or block URLs using arbitrarily large rule lists, stored as sorted arrays of 64-bit digests.

The index is a folder of Arrow files, each sorted by the xxHash64 of its rules. Tasks memory-map them, so all workers
on a node share one copy in the page cache, and the URLs are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm import storage
from bidtrail.llm.batches import prepare_workers, sanitize_utf8
from bidtrail.llm.columns import expand_struct
from bidtrail.sources.files import Folder
from bidtrail.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_SHARD_SCHEMA = pa.schema(
    {"digest": pa.int64(), "rule": pa.large_string(), "blocks": pa.bool_()}
)


@dataclass(frozen=True)
class RuleIndex:
    """Metadata for a persisted, sharded index of URL rules.

    Attributes:
        folder: URI of the index folder.
        shards: File names indexed by digest modulo the shard count, with None for empty shards.
        shapes: Distinct (host label count, path length) pairs across the rules. Only these parts of a URL can match.
    """

    folder: str
    shards: Sequence[str | None]
    shapes: Sequence[Sequence[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RuleIndex:
        """Load the index that ``build_rule_index`` wrote to ``folder``."""
        index_dir = Folder(spark, folder)
        return cls(index_dir.uri, **json.loads(index_dir.read_text("index.json")))


def build_rule_index(
    rules: DataFrame, folder: str, *, shard_rules: int = 2_000_000
) -> RuleIndex:
    """Write an index of ``rules`` to a new ``folder``, with about ``shard_rules`` rules per task and shard file.

    ``rules`` has a ``host``, a ``path`` that starts with a slash, and a ``verdict`` (allow or block). A null or empty
    path matches every path. Rows with a missing host or an invalid path or verdict are dropped. Rules are
    deduplicated, with block taking precedence over allow.
    """
    spark = rules.sparkSession
    index_dir = Folder(spark, folder)
    folder, index_id = index_dir.uri, uuid4().hex
    storage.create_output_folder(folder)
    prepare_workers(spark)
    valid_df = rules.select(
        _lower_case(sanitize_utf8("host")), sanitize_utf8("path"), "verdict"
    ).toDF("host", "path", "verdict")
    valid_df = valid_df.filter("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
    valid_df = valid_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    deduped_df = valid_df.groupBy("host", "path").agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )
    deduped_df = materialize(deduped_df, "rules")
    shape = F.array(F.size(F.split("host", r"\.")), F.length("path"))
    n_rules, shapes = deduped_df.agg(F.count("*"), F.collect_set(shape)).first()
    shards: list[str | None] = [None] * max(math.ceil(n_rules / shard_rules), 1)

    def write_shard(entries: pa.Table) -> pa.Table:
        shard_id = entries["shard"][0].as_py()
        name = f"rules-{index_id}-{shard_id:05d}.arrow"
        with storage.create(f"{folder}/{name}") as stream, pa.ipc.new_file(
            stream, _SHARD_SCHEMA
        ) as writer:
            writer.write_table(
                entries.select(_SHARD_SCHEMA.names)
                .cast(_SHARD_SCHEMA)
                .sort_by("digest")
                .combine_chunks()
            )
        return pa.table({"shard": [shard_id], "name": [name]})

    rule = F.concat("host", "path")
    entries_df = deduped_df.select(
        _digest(rule).alias("digest"), rule.alias("rule"), "blocks"
    )
    entries_df = entries_df.withColumn("shard", F.pmod("digest", F.lit(len(shards))))
    for shard_id, name in (
        entries_df.groupBy("shard")
        .applyInArrow(write_shard, "shard long, name string")
        .collect()
    ):
        shards[shard_id] = name
    index_dir.create_text(
        "index.json",
        json.dumps({"shards": shards, "shapes": sorted(shapes, reverse=True)}),
    )
    return RuleIndex.load(spark, folder)


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, *, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (host and path concatenated) and its ``verdict`` to every row.

    The host runs from the first ``://`` to a slash, ``?`` or ``#``, is ASCII-lowercased, and includes any port or
    user info. The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, with
    ties going to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    spark = pages.sparkSession
    prepare_workers(spark)
    if not storage.is_local_path(index.folder):
        for name in filter(None, index.shards):
            spark.sparkContext.addFile(f"{index.folder}/{name}")

    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = [
            _open_shard(index.folder, name) if name else None for name in index.shards
        ]
        for lookup_keys in batches:
            yield _decide(lookup_keys, shards, default)

    host, path = (
        F.regexp_extract(sanitize_utf8(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = expand_struct(
        pages, F.struct(_lower_case(host).alias("host"), path.alias("path"))
    )
    return expand_struct(
        parsed_df,
        F.arrow_udf(match_rules, "rule string, verdict string")(
            _build_lookup_keys(index.shapes)
        ),
    )


def _lower_case(host: Column) -> Column:
    return F.translate(host, _UPPER, _LOWER)


def _digest(rule: Column) -> Column:
    return F.xxhash64(rule)


def _build_lookup_keys(shapes: Sequence[Sequence[int]]) -> Column:
    """Build the candidate (rule, digest) lookup keys for a row's ``host`` and ``path``, longest host first."""
    all_shapes = F.from_json(F.lit(json.dumps(shapes)), "array<array<int>>")
    candidate_shapes = F.filter(all_shapes, lambda shape: shape[1] <= F.length("path"))

    def build_candidate_rule(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(domain, F.left("path", shape[1]))

    rules = F.transform(candidate_shapes, build_candidate_rule)
    return F.transform(
        rules, lambda rule: F.struct(rule.alias("rule"), _digest(rule).alias("digest"))
    )


def _open_shard(folder: str, name: str) -> pa.RecordBatch:
    path = f"{folder}/{name}" if storage.is_local_path(folder) else SparkFiles.get(name)
    return pa.ipc.open_file(storage.open_random_access(path)).get_batch(0)


def _decide(
    lookup_keys: pa.ListArray, shards: Sequence[pa.RecordBatch | None], default: str
) -> pa.StructArray:
    rules = lookup_keys.flatten().field("rule")
    digests = lookup_keys.flatten().field("digest").to_numpy()
    is_match = np.zeros(len(rules), bool)
    is_block_rule = np.zeros(len(rules), bool)
    shard_ids = digests % len(shards)
    for shard_id, shard in enumerate(shards):
        if shard is not None:
            for key_indices, positions in _probe_shard(
                shard, np.flatnonzero(shard_ids == shard_id), rules, digests
            ):
                is_match[key_indices] = True
                is_block_rule[key_indices] = (
                    shard["blocks"].take(positions).to_numpy(zero_copy_only=False)
                )

    matches = np.flatnonzero(is_match)
    longest_first = matches[
        np.argsort(-pc.utf8_length(rules.take(matches)).to_numpy(), kind="stable")
    ]
    matched_rows, first_indices = np.unique(
        pc.list_parent_indices(lookup_keys).to_numpy()[longest_first], return_index=True
    )
    best_matches = np.full(len(lookup_keys), -1)
    is_blocked = np.full(len(lookup_keys), default == BLOCK)
    best_matches[matched_rows], is_blocked[matched_rows] = (
        longest_first[first_indices],
        is_block_rule[longest_first[first_indices]],
    )
    columns = [
        rules.take(pa.array(best_matches, mask=best_matches < 0)),
        pc.if_else(is_blocked, BLOCK, ALLOW),
    ]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


def _probe_shard(
    shard: pa.RecordBatch, key_indices: np.ndarray, rules: pa.Array, digests: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``key_indices`` found in the shard and their positions, probing linearly past hash collisions."""
    shard_digests = shard["digest"].to_numpy()
    positions = np.searchsorted(shard_digests, digests[key_indices])
    while len(key_indices):
        has_digest = (positions < len(shard_digests)) & (
            shard_digests.take(positions, mode="clip") == digests[key_indices]
        )
        key_indices = key_indices[has_digest]
        positions = positions[has_digest]
        is_match = pc.equal(
            shard["rule"].take(positions), rules.take(key_indices)
        ).to_numpy(zero_copy_only=False)
        yield key_indices[is_match], positions[is_match]
        key_indices = key_indices[~is_match]
        positions = positions[~is_match] + 1
