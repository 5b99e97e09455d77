"""Test URL filtering against a brute-force reference that evaluates every rule on every URL."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bidtrail.llm import definitions, jobs, url_filter
from bidtrail.llm.url_filter import RuleIndex, build_rule_index, apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_matches_sql, table

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://a",
    "HTTP://B.A?/x",
    "x://É.a/é#/y",
    "//a/?to=http://b.a/x/",
    "h://a:80/",
]


def brute_force_verdict(url, rules):
    authority, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
        0
    ].partition("/")
    host = authority.encode().lower().decode()
    path = slash + rest
    matching_rules = [
        (h, p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        url,
        host,
        path,
        best_match and best_match[0] + best_match[1],
        best_match[2] if best_match else "allow",
    )


@pytest.mark.parametrize("digests_collide", [False, True])
def test_verdicts_match_brute_force(spark, tmp_path, monkeypatch, digests_collide):
    if digests_collide:
        monkeypatch.setattr(url_filter, "_digest", lambda rule: F.xxhash64(rule) % 3)
    rng = random.Random(1)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("x/é", k=4)))[: rng.randrange(6)]

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "b", "block"),
        ("a", "/", None),
        ("a/x", "", "block"),
    ]
    build_rule_index(
        table(spark, RULES_SCHEMA, rules * 2 + invalid_rules, "blocks rule"),
        str(tmp_path),
        shard_rules=20,
    )
    urls = [
        *EDGE_CASE_URLS * 2,
        f"h://{'a.' * 9999}a/{'x' * 99_999}",
        *("https://" + "".join(make_host_and_path()) for _ in range(500)),
    ]
    pages = table(spark, "url string", [(url,) for url in urls], "host verdict _fields")
    verdicts = apply_url_rules(pages, RuleIndex.load(spark, str(tmp_path)))
    assert_same_rows(
        verdicts.select("url", "host", "path", "rule", "verdict"),
        [brute_force_verdict(url, rules) for url in urls],
    )


def test_empty_rule_set_uses_default_verdict(spark, tmp_path):
    index = build_rule_index(table(spark, RULES_SCHEMA, []), str(tmp_path))
    verdicts = apply_url_rules(
        table(spark, "url string", [("http://a/b",)]), index, default="block"
    )
    assert_same_rows(verdicts, [("http://a/b", "a", "/b", None, "block")])
    assert apply_url_rules(table(spark, "url string", []), index).collect() == []


def test_job_matches_sql_definition(spark, sample):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample), definitions.URL_VERDICTS, sample
    )
