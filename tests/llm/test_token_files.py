"""Test token files against direct tokenizer output, reading them back through Spark and as memory maps."""

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidtrail.llm import jobs, storage
from bidtrail.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, read_supplied_rows, table

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def encode_expected_tokens(name, docs, end_id):
    """Return the expected token file rows. The documents must already be sorted."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in docs
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), offset, ids in zip(docs, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"), [(BY_WORD, 1, "<u2"), (BY_BYTE, 70_000, "<u4")]
)
def test_files_contain_token_ids_in_key_order(
    spark, tmp_path, configure, name, end_id, dtype
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    rng = random.Random(1)
    parts = [*" \n\x0b\x1c\x85\xa0\u2003\u0301'.,7eΣ😀", "'s", "The", "<|endoftext|>"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=25)) for _ in range(300))]
    docs = [(None, "no key"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    corpus = table(spark, TEXTS_SCHEMA, rng.sample(docs, len(docs)), "key start ids")
    manifest = write_token_files(
        corpus,
        str(tmp_path),
        get_tokenizer_path(name),
        end_id=end_id,
        by_word=name == BY_WORD,
    )

    expected = encode_expected_tokens(name, docs, end_id)
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    shards = [np.memmap(path, dtype, "r") for path in sorted(tmp_path.glob("*.bin"))]
    assert len(shards) == 3 and np.concatenate(shards).tolist() == [
        token_id for *_, ids in expected for token_id in ids
    ]
    assert sorted(row.base for row in manifest.collect()) == list(
        accumulate(map(len, shards[:-1]), initial=0)
    )
    assert [
        np.memmap(path, "<u8", "r")[-1] for path in sorted(tmp_path.glob("*.idx"))
    ] == list(map(len, shards))


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            table(spark, TEXTS_SCHEMA, []),
            str(tmp_path),
            get_tokenizer_path(BY_BYTE),
            end_id=1,
            by_word=True,
        )


def test_empty_input_produces_no_shards(spark):
    assert jobs.store_tokens(table(spark, TEXTS_SCHEMA, [])).collect() == []


def test_writes_are_atomic_and_retries_overwrite(tmp_path):
    file = tmp_path / "part.bin"
    with pytest.raises(OSError, match="lost"), storage.create(str(file)) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not file.exists()
    for _ in range(2):
        with storage.create(file.as_uri()) as stream:
            stream.write(b"whole")
    assert file.read_bytes() == b"whole"


def test_job_matches_tokenizer_output(spark, sample):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_supplied_rows(sample, "documents")
    )
    assert_same_rows(
        jobs.token_offsets(spark, sample),
        [row[:4] for row in encode_expected_tokens(BY_WORD, docs, 1)],
    )
