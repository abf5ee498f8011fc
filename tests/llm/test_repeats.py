"""Tests for suffix-array deduplication and the maximal-repeat scan against brute-force references."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmargin.llm import queries, repeats, suffix_array
from gridmargin.llm.repeats import remove_later_repeats, find_repeat_groups
from tests.comparison import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PASSAGE,
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    read_texts,
    add_typo,
)


def collect_dedup_results(docs_df, min_bytes=100) -> dict:
    results = collect_by_doc_id(
        remove_later_repeats(docs_df, min_bytes),
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )
    return {doc_id: (*row[:2], len(row[2]), row[3]) for doc_id, row in results.items()}


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=3, max_size=14).map(str.encode), min_size=1, max_size=5
    )
)
def test_scan_yields_exactly_the_maximal_repeats_with_all_occurrences(segments):
    suffixes = suffix_array.drop_uniform_trees(suffix_array.sort_suffixes(segments, 3))
    positions = list(zip(suffixes.segment.tolist(), suffixes.offset.tolist()))
    sort_keys = suffixes.segment * 100 + suffixes.offset
    actual = {}
    for length, first, last, count, earliest in suffix_array.maximal_intervals(
        suffixes, np.ones(len(positions), int), sort_keys
    ):
        occurrences = positions[first : last + 1]
        assert (count, divmod(earliest, 100)) == (len(occurrences), min(occurrences))
        actual[segments[occurrences[0][0]][occurrences[0][1] :][:length]] = set(
            occurrences
        )
    assert actual == brute_force.find_maximal_repeats(segments, 3)


def test_dense_and_overlapping_repeats(spark):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("aé", k=rng.randrange(60))) for doc_id in range(40)
    }
    assert collect_dedup_results(
        create_docs_df(spark, texts), 14
    ) == brute_force.without_later_repeats(texts, 14)


def test_splitting_oversized_blocks_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BLOCK_SEGMENTS", 4)
    embedded = [
        f"{generate_prose(n, 20)} {PASSAGE} {generate_prose(-n - 99, 20)}"
        for n in range(1, 30)
    ]
    texts = dict(enumerate(embedded + [add_typo(PASSAGE, seed) for seed in range(30)]))
    assert collect_dedup_results(
        create_docs_df(spark, texts)
    ) == brute_force.without_later_repeats(texts, 100)


def test_repeat_group_covers_full_repeat_and_all_occurrences(spark):
    n_bytes = len(PASSAGE.encode())
    texts = [f"1{PASSAGE}2", f"34{PASSAGE}5{PASSAGE}", generate_prose(1, 80), PASSAGE]
    assert collect_tuples(find_repeat_groups(create_docs_df(spark, texts))) == [
        (0, 1, n_bytes, 4, *position)
        for position in [(0, 1), (1, 2), (1, n_bytes + 3), (3, 0)]
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_dedup_results(odd_docs) == brute_force.without_later_repeats(
        EDGE_CASE_TEXTS, 100
    )
    assert collect_dedup_results(no_docs) == {}


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force.without_later_repeats(read_texts(small_data), 100)
    actual_df = queries.suffix_array_dedup(spark, small_data)
    assert collect_by_doc_id(
        actual_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (*row[:3], brute_force.sha256(row[3]))
        for doc_id, row in expected.items()
    }
