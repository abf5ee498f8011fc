"""Tests for substring deduplication against a brute-force count of sliding windows."""

import random

import pytest

from gridmargin.llm import queries
from gridmargin.llm.statements import REMOVE_REPEATED_PASSAGES_SQL
from gridmargin.llm.substrings import difference_cover, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    run_sql,
)

RESULT_COLUMNS = ("n_words", "n_removed", "text")


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 31, 32, 50, 101])
def test_difference_cover_is_complete_and_sparse(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


def test_finds_minimum_length_match_at_every_alignment(spark):
    texts = []
    for left in range(21):
        for right in range(21):
            passage = generate_prose(len(texts), 35)
            texts += [
                f"{generate_prose(-len(texts) - 10**6 * n, n)} {passage}"
                for n in (left, right + 21)
            ]
    short_passage = generate_prose(10**9, 34)
    texts += [f"one {short_passage} two", f"three {short_passage} four"]
    removed_counts = collect_by_doc_id(
        remove_repeated_passages(create_docs_df(spark, texts)), "n_removed"
    )
    assert [removed_counts[doc_id] for doc_id in range(len(texts))] == [35] * 882 + [
        0,
        0,
    ]


@pytest.mark.parametrize(("min_words", "period"), [(9, 7), (10, 10), (8, 1)])
def test_dense_and_overlapping_repeats(spark, min_words, period):
    rng = random.Random(period)
    texts = {n: " ".join(rng.choices("ab", k=rng.randrange(40))) for n in range(30)}
    actual_df = remove_repeated_passages(
        create_docs_df(spark, texts), min_words, period
    )
    assert collect_by_doc_id(
        actual_df, *RESULT_COLUMNS
    ) == brute_force.without_repeated_passages(texts, min_words)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_by_doc_id(
        remove_repeated_passages(odd_docs), *RESULT_COLUMNS, "spans"
    )
    expected = brute_force.without_repeated_passages(EDGE_CASE_TEXTS, 35)
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == expected
    assert actual[7][3] == [{"start": 0, "end": 50}, {"start": 59, "end": 109}]
    assert remove_repeated_passages(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, REMOVE_REPEATED_PASSAGES_SQL)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, small_data), expected)
