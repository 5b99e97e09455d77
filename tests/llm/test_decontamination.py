"""Test benchmark decontamination against a brute-force search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtrail.llm import definitions, jobs
from bidtrail.llm.decontamination import drop_contaminated, find_contamination
from bidtrail.llm.wu_manber import WuManber
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_matches_sql,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids", "contaminated"]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=6),
    st.integers(0, 999),
)
def test_matcher_finds_all_occurrences_without_false_positives(patterns, seed):
    rng = random.Random(seed)
    text = "".join(
        rng.choice([*patterns, "a", "b", "c" * 90])[: rng.randrange(99)]
        for _ in range(seed % 50)
    ).encode()
    lengths = np.array([len(pattern) for pattern in patterns])
    matcher = WuManber(
        np.frombuffer("".join(patterns).encode(), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
    )
    actual = [
        pair
        for batch in matcher.search(np.frombuffer(text, np.uint8))
        for pair in zip(*batch)
    ]
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, p in enumerate(patterns)
        if text.startswith(p.encode(), pos)
    ]
    assert sorted(actual) == expected


def brute_force_contamination(docs, items):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            ngram_index.setdefault(item_words[start : start + 10], set()).add(
                str(item_id)
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        spans = [
            range(pos, pos + n)
            for n in set(map(len, ngram_index))
            for pos in range(len(words) - n + 1)
        ]
        hits = [span for span in spans if words[span.start : span.stop] in ngram_index]
        item_ids = {
            item_id
            for span in hits
            for item_id in ngram_index[words[span.start : span.stop]]
        }
        yield doc_id, len(words), sorted(
            {pos for span in hits for pos in span}
        ), sorted(item_ids), bool(hits)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force(spark, shard_bytes):
    long_item = generate_text(1, 40).split()
    items = [
        (9, " ".join(long_item)),
        (10, " ".join(long_item[5:20])),
        (3, "Short, ITEM!"),
        (4, "Ünï"),
        (5, "a " * 12),
    ]
    items += [(6, None), (7, "..."), items[2]]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 500)} {', '.join(long_item[3:18]).upper()}\n{generate_text(3, 50)}",
        " ".join(long_item[:9]),
        " ".join(long_item[9:18]),
        " ".join(long_item[:10]) + "x",
        " ".join(long_item[:10] + ["gap"] + long_item[-10:]),
        "a short item, shortitem, ünï and a short\nitem",
    ]
    docs = [*enumerate(texts), (8, texts[8]), (None, "short item")]
    docs_df = table(spark, TEXTS_SCHEMA, docs, "n_words _fields _hits _key digest")
    result_df = find_contamination(
        docs_df, table(spark, ITEMS_SCHEMA, items, "before"), shard_bytes=shard_bytes
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), brute_force_contamination(docs, items)
    )
    assert result_df.filter(
        "_fields = 'extra' AND _hits = _key AND digest = `a.b`"
    ).count() == len(docs)


def test_matches_items_with_null_ids_and_counts_invalid_utf8_as_words(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'6F6E6520FF' AS STRING) AS text")
    result = find_contamination(
        docs_df, table(spark, ITEMS_SCHEMA, [(None, "one"), (None, "One"), (2, "one")])
    ).first()
    assert (result.n_words, result.hit_words, result.item_ids) == (2, [0], [None, "2"])


def test_handles_long_repetitive_item_and_document(spark):
    docs_df = table(spark, TEXTS_SCHEMA, [(1, "ha " * 100_000)])
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "ha " * 100_000)])
    assert find_contamination(docs_df, benchmark_df).first().hit_words == list(
        range(100_000)
    )


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs_df = table(
        spark,
        TEXTS_SCHEMA,
        [(1, "quoted"), (2, "clean"), (3, None)],
        "contaminated row",
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "quoted")])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id > 1")
    )
    assert_same_rows(
        drop_contaminated(docs_df, table(spark, ITEMS_SCHEMA, [])), docs_df
    )
    assert (
        drop_contaminated(table(spark, TEXTS_SCHEMA, []), benchmark_df).collect() == []
    )


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        jobs.benchmark_overlap(spark, sample), definitions.BENCHMARK_OVERLAP, sample
    )
