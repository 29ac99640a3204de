"""Test license notice detection and license inheritance in a synthetic directory tree."""

import random
import textwrap

import pytest

from kithnet.llm.license_templates import NO_RIGHTS_GRANTED, TEMPLATES
from kithnet.llm.licenses import TemplateMatcher, scan_licenses
from tests.llm import texts
from tests.support import assert_same_rows, make_dataframe

pytestmark = pytest.mark.concurrent

FILES_SCHEMA = "doc_id long, path string, text string"
MATCHER = TemplateMatcher()


def as_comment(notice: str) -> str:
    paragraphs = (
        textwrap.fill(" ".join(paragraph.split()), 58)
        for paragraph in notice.split("\n\n")
    )
    return textwrap.indent(
        "\n\n".join(["Copyright 2020 A. Nonymous. All rights reserved.", *paragraphs]),
        " * ",
        bool,
    )


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_every_template_in_rewrapped_comment(name):
    for notice in [*TEMPLATES[name], f"SPDX-License-Identifier: {name}"]:
        assert (
            MATCHER.match(
                f"/*\n{as_comment(notice)}\n */\nint main() {{ return 0; }}\n"
            )[0]
            == name
        )


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        (
            "This work is licenced under the GNU General Public Licence, version 2.",
            "GPL-2.0",
        ),
        ("This project is distributed under the MIT license.", "MIT"),
        ("All rights reserved.", NO_RIGHTS_GRANTED),
        ("She lost her driving license under the bridge.", None),
        ("Licensed under the Moonbeam Fair Play Terms.", None),
    ],
)
def test_detects_notice_embedded_in_long_text(notice, name):
    match = MATCHER.match(
        f"{texts.generate_prose(5_000, 1)} {notice} {texts.generate_prose(5_000, 2)}"
    )
    assert (match and match[0]) == name


def test_sparse_cosine_similarity_matches_brute_force():
    passage = "Redistribution is permitted under the Apache License, or any later version of the GNU License."
    query_vector = MATCHER.vector(passage)
    template_vectors = (
        (name, MATCHER.vector(text))
        for name, templates in TEMPLATES.items()
        for text in templates
    )
    similarities = (
        (
            sum(weight * vector.get(term, 0) for term, weight in query_vector.items()),
            name,
        )
        for name, vector in template_vectors
    )
    similarity, name = max(similarities)
    assert MATCHER.nearest(passage) == (name, pytest.approx(similarity))


def test_files_inherit_license_from_nearest_ancestor(session):
    rng = random.Random(3)
    directories = sorted(
        {"/".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(80)}
    )
    license_by_dir = {
        directory: rng.choice(["MIT", "ISC", "MPL-2.0"])
        for directory in rng.sample(directories, 9)
    }
    files = [
        (None, f"{directory}/LICENSE.md", TEMPLATES[name][-1])
        for directory, name in license_by_dir.items()
    ]
    expected = [
        (None, path, license_by_dir[path.removesuffix("/LICENSE.md")], "own", path)
        for _, path, _ in files
    ]
    for doc_id, directory in enumerate(directories + directories[5:6] * 60):
        files.append((doc_id, f"{directory}/{doc_id}.py", "print()"))
        while directory and directory not in license_by_dir:
            directory = directory.rpartition("/")[0]
        expected_license = (
            (license_by_dir[directory], "inherited", f"{directory}/LICENSE.md")
            if directory
            else (None, "none", None)
        )
        expected.append((*files[-1][:2], *expected_license))
    assert_same_rows(
        scan_licenses(make_dataframe(session, FILES_SCHEMA, files)).drop("similarity"),
        expected,
    )


def test_handles_inline_notices_unknown_licenses_ties_and_edge_case_paths(spark):
    mit = TEMPLATES["MIT"][0]
    isc = TEMPLATES["ISC"][0]
    cases = [
        ("COPYING", mit, "MIT", "COPYING"),
        ("LICENSE", isc, "ISC", "LICENSE"),
        ("main.c", None, "MIT", "COPYING"),
        ("/lib//license.py", "", "MIT", "COPYING"),
        ("lib/own.c", f"// {isc}", "ISC", "lib/own.c"),
        ("vendor/LICENSE", "Ask us first.", "NOASSERTION", "vendor/LICENSE"),
        ("vendor/deep/x.c", "x", "NOASSERTION", "vendor/LICENSE"),
        ("vendors/x.c", "x", "MIT", "COPYING"),
        (None, "x", None, None),
        (None, isc, "ISC", None),
    ]
    actual_df = scan_licenses(
        make_dataframe(
            spark, FILES_SCHEMA, [(n, *case[:2]) for n, case in enumerate(cases)] * 2
        )
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases)] * 2
    assert_same_rows(actual_df.select("doc_id", "license", "declared_in"), expected)
