"""Detect the license of each file in a source tree from its text, falling back to the nearest ancestor license file."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.batches import map_texts
from bidtrail.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from bidtrail.operators.keyed import first_per_key, lookup_join
from bidtrail.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

# Matches LICENSE, COPYING.LESSER, LICENCE-MIT.txt, MIT-LICENSE, etc., but not source files such as license.py.
_LICENSE_FILE_PATTERN = r"(?i)^(\w+-)?((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lib|lesser))?$"
# The first line of a license notice contains one of these keywords.
_LICENSE_KEYWORD_PATTERN = "(?i)licen[cs]|rights reserved|permission|redistribut|public domain|creative commons|terms of|d under"
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_MAX_HEADER_WORDS = 200
_MATCH_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
    key: str = "doc_id",
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Detect the license of each file.

    Returns ``key``, ``repository``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path`` per row.

    A header is a span of lines or sentences, anywhere in the text, whose first contains a license keyword. Each header
    and the full text are compared with ``templates``, (license, text) pairs, by TF-IDF cosine similarity. Among the
    matches that reach ``min_similarity``, the one covering the most template text is selected, and any license takes
    precedence over the "All rights reserved" that often precedes it. Ties go to the earlier header and template.
    A license with no template that closely resembles another, such as an older version, is reported as that license.

    ``license_path`` is the file in which the license was found, and ``origin`` is one of:

    * header: the license was found in the file itself.
    * license_file: the file is a license file. If it matches no template, its license is ``NOASSERTION``.
    * inherited: from the nearest license file in the file's directory or an ancestor, within the same repository.
      Multiple license files in a directory are ranked by highest similarity, then by path. ``NOASSERTION`` is also
      inherited, so that an unknown license is not mistaken for that of a parent directory.
    * null: no license was found; ``license``, ``similarity`` and ``license_path`` are also null.

    Null text is treated as empty. Rows with a null repository or path neither inherit a license nor pass one on.
    Duplicate rows are preserved. Texts are read once and never shuffled; the path joins process each directory once.
    """
    hashable_templates = tuple(map(tuple, templates))

    def detect_licenses(texts: pa.StringArray) -> pa.Array:
        matches = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _LICENSE_KEYWORD_PATTERN)
        ).to_pylist():
            matches[row] = _get_template_index(hashable_templates).recognise(
                texts[row].as_py(), min_similarity
            )
        return pa.array(
            [match[:2] if match else (None, None) for match in matches], _MATCH_TYPE
        )

    detected = map_texts(
        files.sparkSession,
        text,
        detect_licenses,
        "license string, similarity double",
        8 << 20,
    )
    segments = F.filter(
        F.split(F.col(path), "/"), lambda segment: ~segment.isin("", ".")
    )
    scanned = files.select(key, repository, path, detected, segments).toDF(
        "id", "repository", "path", "own", "steps"
    )
    is_license_file = F.coalesce(
        F.try_element_at("steps", F.lit(-1)).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    scanned = scanned.select(
        "id",
        "repository",
        "path",
        F.expr(
            "array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/') AS directory"
        ),
        is_license_file.alias("is_license_file"),
        F.coalesce("own.license", F.when(is_license_file, UNRECOGNISED)).alias(
            "license"
        ),
        "own.similarity",
    )
    scanned = materialize(scanned, "licenses").withColumn(
        "own", F.struct("license", "similarity", "path")
    )

    has_own_license = F.col("license").isNotNull()
    effective_license = F.when(has_own_license, F.col("own")).otherwise(
        F.col("inherited")
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    return lookup_join(
        scanned, _resolve_inherited_licenses(scanned), ["repository", "directory"]
    ).select(
        F.col("id").alias(key),
        "repository",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_license["path"].alias("license_path"),
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Return the ``inherited`` license for each ``repository`` and ``directory`` that inherits one."""
    dir_keys = ["repository", "directory"]
    dir_licenses = first_per_key(
        scanned.filter("is_license_file"),
        dir_keys,
        [F.desc("similarity"), "path", "license"],
    )
    dir_licenses = dir_licenses.selectExpr(
        "repository", "directory AS ancestor", "own AS inherited"
    )
    ancestors = (
        scanned.filter("license IS NULL")
        .select(*dir_keys)
        .dropna()
        .distinct()
        .withColumn("steps", F.array_remove(F.split("directory", "/"), ""))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("steps"))))
        .select(
            *dir_keys,
            "depth",
            F.array_join(F.slice("steps", 1, "depth"), "/").alias("ancestor"),
        )
    )
    candidates = lookup_join(
        ancestors, dir_licenses, ["repository", "ancestor"], "inner"
    )
    return candidates.groupBy(*dir_keys).agg(
        F.max_by("inherited", "depth").alias("inherited")
    )


class _Match(NamedTuple):
    license: str
    similarity: float
    evidence: float


class _TemplateIndex:
    """Inverted index of the templates' sparse TF-IDF vectors, over word unigrams and bigrams."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        self._licenses = [name for name, _ in templates]
        counts = [Counter(_extract_terms(_tokenize(text))) for _, text in templates]
        ids_by_term: dict[str, list[int]] = {}
        for template_id, term_counts in enumerate(counts):
            for term in term_counts:
                ids_by_term.setdefault(term, []).append(template_id)
        self._idf = {
            term: math.log((1 + len(counts)) / len(ids))
            for term, ids in ids_by_term.items()
        }
        # Out-of-vocabulary terms, such as project names, are weak evidence against a match: weight them as common ones.
        self._foreign_idf = math.log(1 + len(counts)) / 2
        self._norms = [
            math.hypot(*(n * self._idf[term] for term, n in term_counts.items()))
            for term_counts in counts
        ]
        self._postings = {
            term: (
                np.array(ids),
                np.array(
                    [counts[i][term] * self._idf[term] / self._norms[i] for i in ids]
                ),
            )
            for term, ids in ids_by_term.items()
        }

    def recognise(self, text: str, min_similarity: float) -> _Match | None:
        """Return the full-text or header match that covers the most template text, or None if nothing matches."""
        sentences = _SENTENCE_END.split(text)
        words = [_tokenize(sentence) for sentence in sentences]
        spans = [[[word for sentence_words in words for word in sentence_words]]]
        spans += (
            _iter_header_sentences(words, start)
            for start, sentence in enumerate(sentences)
            if re.search(_LICENSE_KEYWORD_PATTERN, sentence)
        )
        matches = (
            match
            for span in spans
            for match in self._growing_matches(span)
            if match.similarity >= min_similarity
        )
        return max(
            matches,
            key=lambda match: (match.license != RIGHTS_RESERVED, match.evidence),
            default=None,
        )

    def _growing_matches(self, sentences: Iterable[list[str]]) -> Iterator[_Match]:
        """Yield the best template match for each prefix of ``sentences``."""
        counts = Counter()
        dot_products = np.zeros(len(self._licenses))
        squared_norm = 0.0
        previous_words = []
        for words in sentences:
            for term, increment in Counter(
                _extract_terms(words, previous_words)
            ).items():
                idf = self._idf.get(term, self._foreign_idf)
                squared_norm += idf**2 * increment * (2 * counts[term] + increment)
                counts[term] += increment
                if term in self._postings:
                    template_ids, weights = self._postings[term]
                    dot_products[template_ids] += increment * idf * weights
            previous_words = words[-1:]
            if dot_products.any():
                best_id = dot_products.argmax()
                similarity = round(dot_products[best_id] / math.sqrt(squared_norm), 6)
                # Squaring the similarity ranks a close match above a weaker match to a slightly longer template.
                yield _Match(
                    self._licenses[best_id],
                    similarity,
                    similarity**2 * self._norms[best_id],
                )


@lru_cache(maxsize=1)
def _get_template_index(templates: tuple[tuple[str, str], ...]) -> _TemplateIndex:
    return _TemplateIndex(templates)


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower().replace("licence", "license"))


def _extract_terms(words: list[str], previous_words: Sequence[str] = ()) -> list[str]:
    return [*words, *map(" ".join, pairwise([*previous_words, *words]))]


def _iter_header_sentences(
    sentences: Sequence[list[str]], start: int
) -> Iterator[list[str]]:
    """Yield non-empty sentences from ``start`` until their total word count reaches ``_MAX_HEADER_WORDS``."""
    n_words = 0
    for index in range(start, len(sentences)):
        if n_words >= _MAX_HEADER_WORDS:
            return
        if sentences[index]:
            n_words += len(sentences[index])
            yield sentences[index]
