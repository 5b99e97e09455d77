"""Two-stage language identification: predict the family, then use one-vs-one voting within it.

Every classifier is a linear support vector machine (SVM) over hashed byte n-grams. Training on just two related
languages focuses the weights on the features that distinguish them rather than the ones they share.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.llm.arrays import sliding_integers, normalize_words, build_word_byte_table
from bidtrail.llm.batches import (
    map_texts,
    prepare_workers,
    sanitize_utf8,
    iter_text_slices,
)
from bidtrail.llm.columns import create_literal_df, expand_struct
from bidtrail.operators.keyed import lookup_join
from bidtrail.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted labels are grouped into one additional family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

_PREDICTION_SCHEMA = "lang_pred string, score double"
_LETTER_PATTERN = r"\p{L}"
_WORD_BYTE_TABLE = build_word_byte_table(string.ascii_lowercase)
_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
# Maps each byte n-gram length to the odd multiplier used to hash it.
_NGRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}
_CHUNK_BYTES = 1 << 16
# Augment each full training text with excerpts of these lengths to simulate short documents.
_EXCERPT_CHARACTERS = (12, 60)
_COST, _EPOCHS = 4.0, 12
# Slope of the sigmoid that maps margins to confidences: a margin of 1 gives 0.98.
_SIGMOID_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model fitted by ``train_language_model``.

    Attributes:
        languages: The sorted language labels.
        family_of: The family index of each language.
        pairs: The indices of every pair of languages in the same family.
        weights: One column per one-vs-rest family classifier, then one per pair. The last row is the bias.
    """

    languages: Sequence[str]
    family_of: np.ndarray
    pairs: Sequence[tuple[int, int]]
    weights: np.ndarray

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        letter_mask = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and letter_mask.any():
            margins = (
                _extract_features(texts.filter(letter_mask)) @ self.weights[:-1]
                + self.weights[-1]
            )
            label_indices[letter_mask], scores[letter_mask] = self._decide(margins)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, scores.round(6)], ["lang_pred", "score"]
        )

    def _decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_indices = np.arange(len(margins))
        family_scores, pair_scores = np.hsplit(
            _margins_to_confidence(margins), [self.family_of.max() + 1]
        )
        best_family = family_scores.argmax(axis=1)
        family_confidence = (
            family_scores[row_indices, best_family]
            if family_scores.shape[1] > 1
            else 1.0
        )

        votes = np.zeros((len(row_indices), len(self.languages)))
        min_confidence = np.ones((len(row_indices), len(self.languages)))
        for (positive, negative), positive_score in zip(self.pairs, pair_scores.T):
            for language_idx, confidence in (
                (positive, positive_score),
                (negative, 1 - positive_score),
            ):
                votes[:, language_idx] += confidence > 0.5
                min_confidence[:, language_idx] = np.minimum(
                    min_confidence[:, language_idx], confidence
                )
        best_language = np.where(
            self.family_of == best_family[:, None], votes + min_confidence / 2, -1
        ).argmax(axis=1)
        return (
            best_language,
            family_confidence * min_confidence[row_indices, best_language],
        )


def has_letter(text: str) -> Column:
    """Return whether the named column contains a letter in any script."""
    return sanitize_utf8(text).rlike(_LETTER_PATTERN)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, using the full text as the only input.

    The prediction is the language with the most one-vs-one votes in the most likely family. Ties are broken by the
    highest minimum pairwise confidence, then by label order. The score, from 0 to 1, is the family confidence times
    that minimum confidence. It ranks predictions but is not a calibrated probability. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = map_texts(
        spark,
        text,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )
    return expand_struct(docs, prediction)


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language is identified with a score of at least ``min_score``.

    A tie between two languages scores 0.5. A model with no languages cannot make predictions, so in that case only
    texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(has_letter(text))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def train_language_model(
    labelled: DataFrame,
    *,
    sample_size: int = 1000,
    max_machines: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
) -> LanguageModel:
    """Fit each binary classifier in its own task, ignoring rows that have no label or no letters.

    Args:
        labelled: Training texts with their language labels.
        sample_size: The maximum number of training rows per language and per class of a binary classifier. Rows are
            sampled by a hash of ``key`` and text, so training is reproducible.
        max_machines: The maximum number of classifiers; label sets that need more are rejected. This bounds the size
            of the model, which is broadcast and takes 64 KB per classifier.
        families: The languages in each family. A label such as ``pt-BR`` falls back to the family of ``pt``.
    """
    training_rows = labelled.select(
        F.col(label).cast("string").alias("language"),
        sanitize_utf8(text).alias("text"),
        F.col(key),
    )
    sample = materialize(
        _sample_per_language(
            training_rows.toDF("language", "text", "key"), sample_size
        ),
        "language-sample",
    )
    languages = sorted(
        row.language
        for row in sample.filter("position = 1")
        .select("language")
        .take(max_machines + 1)
    )

    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    family_names = [
        family_by_code.get(
            language, family_by_code.get(re.split("[-_]", language.lower())[0], "")
        )
        for language in languages
    ]
    family_of = np.unique(family_names, return_inverse=True)[1]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(languages)), 2)
        if family_of[a] == family_of[b]
    ]
    binary_problems = [
        (
            np.flatnonzero(family_of == family_idx),
            np.flatnonzero(family_of != family_idx),
        )
        for family_idx in np.unique(family_of)
    ]
    binary_problems += [([a], [b]) for a, b in pairs]
    if len(binary_problems) > max_machines:
        raise ValueError(
            f"the values of {label} need more than {max_machines} machines; divide them into families"
        )
    assignments = [
        (
            classifier_idx,
            languages[language_idx],
            sign,
            max(1, sample_size // len(class_languages)),
        )
        for classifier_idx, classes in enumerate(binary_problems)
        for sign, class_languages in zip((1, -1), classes)
        for language_idx in class_languages
    ]
    return LanguageModel(
        languages, family_of, pairs, _fit_binary_classifiers(sample, assignments)
    )


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per language, numbered by ``position``, downsampling before the shuffle."""
    language_counts = materialize(
        df.filter("language IS NOT NULL").groupBy("language").count(), "language-counts"
    )
    hashed_rows = lookup_join(df, language_counts, ["language"], "inner").withColumn(
        "draw", F.xxhash64("key", "text")
    )
    is_sampled = F.pmod("draw", "count") < 1.25 * sample_size
    position = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    sampled_rows = hashed_rows.filter(F.when(is_sampled, has_letter("text")))
    return sampled_rows.select("language", "text", position.alias("position")).filter(
        F.col("position") <= sample_size
    )


def _fit_binary_classifiers(
    sample: DataFrame, assignments: list[tuple[int, str, int, int]]
) -> np.ndarray:
    spark = sample.sparkSession
    prepare_workers(spark)
    assignments_df = create_literal_df(
        spark, assignments, "contest int, language string, sign int, quota int"
    )
    examples = sample.join(F.broadcast(assignments_df), "language").filter(
        "position <= quota"
    )
    # Hash partitioning would put several classifiers in one task and leave other tasks empty.
    examples = examples.repartitionById(
        len({assignment[0] for assignment in assignments}) or 1, "contest"
    )
    classifiers = (
        examples.groupBy("contest")
        .applyInArrow(_fit_binary_classifier, "contest int, weights array<double>")
        .toArrow()
    )
    return (
        pc.list_flatten(classifiers.sort_by("contest")["weights"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES + 1)
        .T.copy()
    )


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("language", "ascending"), ("position", "ascending")])
    rng = np.random.default_rng(0)
    texts = examples["text"].to_pylist()
    for length in _EXCERPT_CHARACTERS:
        starts = [
            rng.integers(max(len(text) - length, 0) + 1)
            for text in texts[: len(examples)]
        ]
        texts += [text[start : start + length] for text, start in zip(texts, starts)]
    text_array = pa.array(texts, pa.string())
    sparse_vectors = []
    for text_slice in iter_text_slices(text_array, _CHUNK_BYTES):
        # Append a constant feature for the bias term.
        for row in np.pad(
            _extract_features(text_array[text_slice]),
            ((0, 0), (0, 1)),
            constant_values=1,
        ):
            nonzero_indices = np.flatnonzero(row > 0)
            sparse_vectors.append(
                (
                    nonzero_indices.astype(np.int16),
                    row[nonzero_indices].astype(np.float32),
                )
            )
    labels = np.tile(examples["sign"].to_numpy(), 1 + len(_EXCERPT_CHARACTERS))
    return pa.table(
        {
            "contest": examples["contest"][:1],
            "weights": [_fit_svm(sparse_vectors, labels, rng)],
        }
    )


def _fit_svm(
    sparse_vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008), with balanced class weights."""
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    damping = class_sizes / (_COST * len(labels))
    weights = np.zeros(_NUM_FEATURES + 1)
    duals = np.zeros(len(labels))
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)):
            indices, values = sparse_vectors[i]
            gradient = (
                labels[i] * (weights.take(indices) @ values) - 1 + damping[i] * duals[i]
            )
            step = max(-gradient / (values @ values + damping[i]), -duals[i])
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
    return weights


def _extract_features(texts: pa.StringArray) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of its hashed n-grams."""
    content, offsets = normalize_words(pc.utf8_lower(texts), _WORD_BYTE_TABLE)
    four_grams = sliding_integers(content, 4).copy()
    bin_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    discard_bin = len(texts) * _NUM_FEATURES
    bins = np.empty((len(_NGRAM_MULTIPLIERS), len(content)), np.uint32)
    for ngram_bins, (length, multiplier) in zip(bins, _NGRAM_MULTIPLIERS.items()):
        hashes = (four_grams & np.uint32((1 << 8 * length) - 1)) * np.uint32(multiplier)
        np.add(hashes >> (32 - _FEATURE_BITS), bin_offsets, out=ngram_bins)
        # Discard n-grams that cross the boundary into the next text.
        ngram_bins[np.maximum(offsets[1:, None] - np.arange(1, length), 0)] = (
            discard_bin
        )
    counts = np.bincount(bins.ravel(), minlength=discard_bin + 1)[:discard_bin].reshape(
        len(texts), _NUM_FEATURES
    )
    frequencies = counts * (1 / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.sqrt(frequencies, out=frequencies)


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_SIGMOID_SLOPE * margins / 2)) / 2
