"""Tests for license scanning. All notices and copyright holders are synthetic."""

import random
from collections import Counter

import pytest

from gridmargin.llm import queries
from gridmargin.llm.license_templates import LicenseTemplate, default_templates
from gridmargin.llm.licenses import TemplateIndex, scan_licenses
from tests.comparison import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    read_texts,
)


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(default_templates(), 0.8)


def get_license_text(identifier: str) -> str:
    return max(
        (
            template.text
            for template in default_templates()
            if template.license == identifier
        ),
        key=len,
    )


def dice(left: str, right: str) -> float:
    bigrams = [Counter(brute_force.windows(text.split(), 2)) for text in (left, right)]
    return (
        2
        * (bigrams[0] & bigrams[1]).total()
        / (bigrams[0].total() + bigrams[1].total())
    )


def test_detects_every_template_embedded_in_text(index):
    texts = [
        f"{generate_prose(1, 40)} {template.text.upper()} {generate_prose(2, 40)}"
        for template in default_templates()
    ]
    for template, [match] in zip(default_templates(), index.matches(texts)):
        assert (match.license, match.dice) == (template.license, 1.0)


@pytest.mark.parametrize("identifier", ["MIT", "BSD-2-Clause", "BSD-3-Clause"])
def test_detects_customized_license_in_comment_header(index, identifier):
    header = get_license_text(identifier).replace(
        "COPYRIGHT HOLDERS", "EXAMPLE WIDGET WORKS"
    )
    text = (
        "# Copyright 2025 Example\n# "
        + header.replace("\n", "\n# ")
        + f"\n\n{generate_prose(1, 900)}"
    )
    [[match]] = index.matches([text])
    assert match.license == identifier and 0.9 < match.dice < 1


@pytest.mark.parametrize(
    "text",
    [
        "This work is licensed under the Example License.",
        "She studied at MIT and has a license to fly.",
        "This work is licensed under the GNU General Public License, version 9.",
        get_license_text("MIT")[:400],
    ],
)
def test_ignores_text_that_only_resembles_a_license(index, text):
    assert index.matches([text]) == [[]]


def test_size_bounds_cause_no_false_negatives():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(2, 25))) for _ in range(200)]
    n_matches = 0
    for template in texts[:15]:
        index = TemplateIndex([LicenseTemplate("Example", "permissive", template)], 0.7)
        for text, matches in zip(texts, index.matches(texts)):
            assert matches or dice(text, template) < 0.7
            assert all(
                m.dice == dice(text[m.start : m.end], template) >= 0.7 for m in matches
            )
            n_matches += len(matches)
    assert n_matches > 100


def test_multiple_licenses_are_ordered_by_position(spark):
    text = "Über 😀\nAll rights reserved.\nLicensed under the Apache License,\nVersion 2.0."
    [row] = collect_dicts(scan_licenses(create_docs_df(spark, [text])))
    assert (row["license"], row["terms"], row["dice"]) == (
        "Apache-2.0",
        "permissive",
        1.0,
    )
    assert [text[match["start"] : match["end"]] for match in row["matches"]] == [
        "All rights reserved",
        "Licensed under the Apache License,\nVersion 2.0",
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, index):
    actual = collect_tuples(scan_licenses(odd_docs))
    assert actual == [
        (doc_id, None, None, None, [])
        for (doc_id,) in collect_tuples(odd_docs, "doc_id")
    ]
    assert scan_licenses(no_docs).isEmpty()
    assert index.matches(["All rights", "reserved", ""]) == [[], [], []]
    assert index.matches([""]) == TemplateIndex([], 0.8).matches(["Any text"]) == [[]]


def test_query_detects_exactly_the_expected_licenses(spark, medium_data):
    markers = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
    }
    markers |= {
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights": "LicenseRef-All-Rights-Reserved",
    }
    actual = collect_by_doc_id(queries.license_scan(spark, medium_data), "matches")
    for doc_id, text in read_texts(medium_data).items():
        expected = {
            identifier for marker, identifier in markers.items() if marker in text
        }
        assert {match["license"] for match in actual[doc_id]} == expected
