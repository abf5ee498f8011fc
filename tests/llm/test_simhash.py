"""Tests for SimHash fingerprints and both linking strategies against brute-force references."""

import random

import pytest

from gridmargin.llm import pigeonhole, queries, simhash
from gridmargin.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.builders import create_df
from tests.comparison import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    read_texts,
    add_typo,
)


def compute_expected_groups(texts) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.find_components(
        list(texts),
        lambda a, b: brute_force.hamming_distance(fingerprints[a], fingerprints[b])
        <= 3,
    )
    return {doc_id: (fingerprints[doc_id], component_ids[doc_id]) for doc_id in texts}


def generate_fingerprints() -> list[int]:
    """Return signed fingerprints: pairs at Hamming distances 1-6 and a dense cluster around zero."""
    rng = random.Random(0)

    def flip_random_bits(center: int, n_bits: int) -> int:
        return center ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centers = [rng.getrandbits(64) for _ in range(120)]
    neighbors = [
        flip_random_bits(center, 1 + i % 6) for i, center in enumerate(centers)
    ]
    cluster = [flip_random_bits(0, rng.randrange(5)) for _ in range(100)]
    return sorted(
        {value - (value >> 63 << 64) for value in [*centers, *neighbors, *cluster]}
    )


@pytest.mark.parametrize("find_links", [simhash.ball_links, pigeonhole.block_links])
@pytest.mark.parametrize(
    ("max_distance", "is_crowded"), [(1, False), (3, True), (4, False)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, find_links, max_distance, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(simhash, "MAX_STEM_VARIANTS", 20_000)
        monkeypatch.setattr(pigeonhole, "MAX_BUCKET_FINGERPRINTS", 30)
    fingerprints = generate_fingerprints()
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    links = {
        frozenset(link)
        for link in collect_tuples(find_links(fingerprints_df, max_distance))
    }
    assert all(brute_force.hamming_distance(*link) <= max_distance for link in links)
    actual = brute_force.find_components(
        fingerprints, lambda *pair: frozenset(pair) in links
    )
    assert actual == brute_force.find_components(
        fingerprints, lambda *pair: brute_force.hamming_distance(*pair) <= max_distance
    )


@pytest.mark.usefixtures("size_limits")
def test_groups_near_duplicates_transitively(spark):
    texts = {99: generate_prose(1, 2_000), 100: generate_prose(2, 2_000)}
    for doc_id in range(98, 85, -1):
        texts[doc_id] = add_typo(texts[doc_id + 1], doc_id)
    expected = compute_expected_groups(texts)
    assert (
        len(
            {
                fingerprint
                for fingerprint, component_id in expected.values()
                if component_id == 86
            }
        )
        > 3
    )
    actual = collect_by_doc_id(
        find_near_duplicate_groups(create_docs_df(spark, texts)), "component_id"
    )
    assert actual == {
        doc_id: component_id for doc_id, (_, component_id) in expected.items()
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    component_ids = {
        component_id
        for _, component_id in compute_expected_groups(EDGE_CASE_TEXTS).values()
    }
    assert {-1, 4} <= component_ids and not {0, 1, 5, 6} & component_ids
    assert collect_by_doc_id(deduped_df, "text") == {
        doc_id: EDGE_CASE_TEXTS[doc_id] for doc_id in component_ids
    }
    assert deduped_df.dtypes == odd_docs.dtypes
    assert find_near_duplicate_groups(no_docs).isEmpty()


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_query_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = collect_by_doc_id(
        queries.simhash_near_dedup(spark, data_dir), "fingerprint", "component_id"
    )
    expected = compute_expected_groups(read_texts(data_dir))
    assert actual == {
        doc_id: (f"{bits:016x}", component_id)
        for doc_id, (bits, component_id) in expected.items()
    }
