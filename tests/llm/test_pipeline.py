"""Test the corpus pipeline on synthetic documents, of which each stage should remove a known subset."""

from collections import Counter

import pytest

import corpus_pipeline
from bidtrail.sources.scratch import materialize
from tests.llm.corpus import generate_text, table, write_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "th er on an re he in ed", "es": "ción os as ra do que ci mi"}
QUESTION = generate_text(999, 30, SYLLABLES["en"])


@pytest.fixture
def source(spark, tmp_path):
    write_table(
        tmp_path / "benchmark.parquet",
        "item_id long, text string",
        [(1, QUESTION), (2, None)],
    )
    return tmp_path


def test_each_stage_removes_only_expected_documents(spark, source):
    clean = [
        (
            doc_id,
            generate_text(doc_id, 120, SYLLABLES[lang]),
            lang,
            ["a", "b", None][doc_id % 3],
            None,
        )
        for doc_id, lang in enumerate(["en", "es"] * 45)
    ]
    clean.append((90, generate_text(90, 5000, SYLLABLES["es"]), None, None, None))
    unknown_language = [
        (100, None, "en", "a", None),
        (101, "", None, "a", 0),
        (102, "1234 !!!", "es", "b", 8),
    ]
    duplicates = [
        clean[0],
        (None, *clean[1][1:]),
        (110, f"{clean[2][1]} thend", "en", "b", None),
    ]
    contaminated = [
        (120, f"{generate_text(120, 100, SYLLABLES['en'])} {QUESTION}", "en", "a", None)
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        clean + unknown_language + duplicates + contaminated,
        "score row size copies contaminated",
    )

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(source)), name)
        outputs[name] = Counter(row[:5] for row in docs.collect())
    assert outputs["language_id"] == Counter(clean + duplicates + contaminated)
    assert outputs["near_duplicates"] == Counter(clean + contaminated)
    assert outputs["decontamination"] == Counter(clean)
    assert outputs["source_mix"].keys() < set(clean)
    assert all(outputs["source_mix"][doc] in (2, 3) for doc in clean if doc[3] == "a")

    token_index = sorted(outputs["token_files"].elements(), key=lambda row: row[1])
    assert [row[0] for row in token_index] == sorted(
        doc[0] for doc in outputs["source_mix"].elements()
    )
    assert [row[1] for row in token_index] == [
        0,
        *(start + n_tokens for _, start, n_tokens, _ in token_index[:-1]),
    ]


def test_empty_corpus_passes_through_all_stages(spark, source):
    write_table(source / "documents.parquet", DOCUMENTS_SCHEMA, [])
    result = corpus_pipeline.run(spark, str(source))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
