"""Test secret scanning. All credentials here are synthetic and come from a seeded random generator."""

import hashlib
import random
import re
import string

from bidtrail.llm import jobs
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    read_supplied_rows,
    table,
    write_table,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def make_random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def compute_expected_findings(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_fixed_patterns_match_python_regex_reference(spark, sample, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "ApiKey",
        "PASSWD",
        "ſecret",
        "to\u212aen",
        "=",
        " : ",
        "'",
        '"',
        "😀",
        "\n",
        "AKIA",
        "ABC1234",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts + ["=", "0f" * 4] * 3, k=40)) for _ in range(400)),
    ]
    docs = [
        *enumerate(
            texts + [doc["text"] for doc in read_supplied_rows(sample, "documents")]
        ),
        (None, "ab" * 50_000),
    ] * 2
    write_table(tmp_path / "documents.parquet", TEXTS_SCHEMA, docs)
    findings = jobs.secret_spans(spark, str(tmp_path))
    assert_same_rows(
        findings.drop("spans"), [compute_expected_findings(*doc) for doc in docs]
    )
    for row in findings.collect():
        fixed_pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("novel")
        )
        assert (
            hashlib.sha256(fixed_pattern_spans.encode()).hexdigest() == row.base_sha256
        )
