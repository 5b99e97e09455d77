"""Test license detection and inheritance. All projects and copyright holders are fictional."""

import posixpath
import random
import textwrap

import pytest

from bidtrail.llm import licenses
from bidtrail.llm.license_templates import TEMPLATES
from bidtrail.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def detect_license_id(text):
    match = licenses._get_template_index(TEMPLATES).recognise(text, 0.75)
    return match and match.license


def test_detects_every_template_in_wrapped_comment_below_copyright_line():
    for license_id, template in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(" ".join(template.split()), 70), " * ")
        source_code = f"/*\n * Copyright 2025 Example Works. All rights reserved.\n *\n{comment}\n */\nint x;"
        assert detect_license_id(source_code) == license_id


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("Frobnicator is distributed under the MIT licence.", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0\nimport os", "GPL-2.0"),
        ("This text is licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        (f"{generate_text(1, 20_000)}. {APACHE} {generate_text(2, 300)}", "Apache-2.0"),
        ("You need a license to drive, and permission to park under the bridge.", None),
        ("She studied at MIT and holds a pilot's license.", None),
        ("Licensed under the Frobnicator Community License.", None),
    ],
    ids=lambda value: str(value)[-30:],
)
def test_detects_reworded_notices_and_ignores_unrelated_mentions(text, name):
    assert detect_license_id(text) == name


def test_resolves_licenses_in_example_directory_tree(spark):
    files = [
        (1, "r", "LICENSE.md", MIT),
        (2, "r", "src/deep/a.py", None),
        (3, "r", "src/b.py", APACHE),
        (4, "r", "vendor/COPYING", "Ask us first."),
        (5, "r", "/vendor/./x//c.py", ""),
        (6, "r", "vendor2/license.py", "pass"),
        (7, "other", "a.py", ""),
        (8, None, "LICENSE", APACHE),
        (9, None, "a.py", ""),
        (None, "r", None, ""),
    ]
    expected = [
        (1, "MIT", 1.0, "license_file", "LICENSE.md"),
        (2, "MIT", 1.0, "inherited", "LICENSE.md"),
        (3, "Apache-2.0", 1.0, "header", "src/b.py"),
        (4, "NOASSERTION", None, "license_file", "vendor/COPYING"),
        (5, "NOASSERTION", None, "inherited", "vendor/COPYING"),
        (6, "MIT", 1.0, "inherited", "LICENSE.md"),
        (7, None, None, None, None),
        (8, "Apache-2.0", 1.0, "license_file", "LICENSE"),
        (9, None, None, None, None),
        (None, None, None, None, None),
    ]
    result_df = scan_licenses(
        table(spark, FILES_SCHEMA, files * 2, "license directory own id")
    )
    assert_same_rows(result_df.drop("repository", "path"), expected * 2)


def test_inheritance_matches_parent_directory_traversal(spark):
    rng = random.Random(1)

    def make_random_location(filename):
        return rng.choice("rrs"), "/".join(
            [*rng.choices("ab", k=rng.randrange(6)), filename]
        )

    license_files = {
        make_random_location(f"LICENSE-{i}"): rng.choice([MIT, APACHE])
        for i in range(16)
    }
    source_files = {
        make_random_location(f"{i}.c"): rng.choice(EDGE_CASE_TEXTS[:-1])
        for i in range(200)
    }

    def find_nearest_license(repository, path):
        while path:
            path = posixpath.dirname(path)
            if candidates := [
                p
                for r, p in license_files
                if r == repository and posixpath.dirname(p) == path
            ]:
                return min(candidates)
        return None

    result_df = scan_licenses(
        table(
            spark,
            FILES_SCHEMA,
            [
                (0, *location, text)
                for location, text in (license_files | source_files).items()
            ],
        )
    )
    expected = [
        *((*location, location[1]) for location in license_files),
        *((*location, find_nearest_license(*location)) for location in source_files),
    ]
    assert_same_rows(result_df.select("repository", "path", "license_path"), expected)


def test_empty_table_has_no_licenses(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).collect() == []
