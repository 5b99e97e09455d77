"""Test language identification on held-out texts, using synthetic languages labelled with real language codes."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from bidtrail.llm import jobs
from bidtrail.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    read_supplied_rows,
    table,
)

LABELLED_SCHEMA = f"{TEXTS_SCHEMA}, lang string"
NORTHERN = "en det sk og for lig st ne"
SOUTHERN = "la de que co mo ra ta es"
# Languages in the same family differ in only one of their nine syllables.
SYLLABLES = {
    "da": f"{NORTHERN} æg",
    "no": f"{NORTHERN} kje",
    "sv": f"{NORTHERN} äck",
    "es": f"{SOUTHERN} ción",
    "pt-BR": f"{SOUTHERN} ção",
    "unlisted": "日 本 語 の 文",
}


def make_labelled_docs(first_id, docs_per_language):
    labels = enumerate(list(SYLLABLES) * docs_per_language, first_id)
    return [
        (doc_id, generate_text(doc_id, 40, SYLLABLES[lang]), lang)
        for doc_id, lang in labels
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, generate_text(0, 40, SYLLABLES["da"]), "da"),
        (1, "no label", None),
        (2, None, "xx"),
        (3, "1234", "xx"),
    ]
    return train_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            make_labelled_docs(0, 60) + edge_cases * 2,
            "language position count",
        )
    )


def test_trains_pairwise_classifiers_only_within_language_families(model):
    assert list(model.languages) == sorted(SYLLABLES)
    language_pairs = {(model.languages[a], model.languages[b]) for a, b in model.pairs}
    assert language_pairs == {("da", "no"), ("da", "sv"), ("no", "sv"), ("es", "pt-BR")}


def test_distinguishes_similar_languages_on_held_out_texts(spark, model):
    predictions = identify_languages(
        table(spark, LABELLED_SCHEMA, make_labelled_docs(1000, 50), "score _fields"),
        model,
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.98
    assert all(0 < row.score <= 1 for row in predictions)


def test_batch_predictions_match_individual_predictions(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        text for _, text, _ in make_labelled_docs(2000, 2)
    ]
    assert model.predict(pa.array(texts)).to_pylist() == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]


def test_prediction_uses_full_text_not_just_prefix(model):
    text = f"{generate_text(1, 3000, SYLLABLES['es'])} {generate_text(2, 30_000, SYLLABLES['sv'])}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "sv"


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    texts = [None, "", "12 + 3 😀", *[generate_text(7, 40, SYLLABLES["da"])] * 2]
    docs_df = table(
        spark,
        TEXTS_SCHEMA,
        [(min(i, 3), text) for i, text in enumerate(texts)],
        "score lang_pred row",
    )
    predictions_df = identify_languages(docs_df, model).filter("doc_id < 3")
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)] * 3)
    assert_same_rows(drop_unidentified(docs_df, model), docs_df.filter("doc_id = 3"))


def test_training_sample_is_independent_of_partitioning(spark):
    docs_df = table(spark, LABELLED_SCHEMA, make_labelled_docs(0, 40))
    original_model, repartitioned_model = (
        train_language_model(df, sample_size=10)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(original_model.weights, repartitioned_model.weights)


def test_training_handles_single_language_and_empty_input(spark):
    docs_df = table(spark, LABELLED_SCHEMA, [(1, "word", "en"), (2, "?", "en")])
    monolingual_model = train_language_model(docs_df)
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert_same_rows(
        identify_languages(docs_df, monolingual_model).select("lang_pred", "score"),
        [("en", 1.0), ("und", 0.0)],
    )
    assert_same_rows(
        identify_languages(docs_df, empty_model).select("lang_pred"), [("und",)] * 2
    )
    assert_same_rows(drop_unidentified(docs_df, empty_model), [(1, "word", "en")])
    assert (
        identify_languages(table(spark, TEXTS_SCHEMA, []), monolingual_model).collect()
        == []
    )


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 5"):
        train_language_model(
            table(spark, LABELLED_SCHEMA, make_labelled_docs(0, 1)), max_machines=5
        )


def test_job_is_accurate_on_held_out_split(spark, sample):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_supplied_rows(sample, "documents")
    }
    predictions = jobs.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
