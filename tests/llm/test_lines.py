"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmargin.llm import lines, piece_index, queries
from gridmargin.llm.edit_distance import (
    TextPairs,
    are_similar,
    edit_distance,
    edit_distances,
)
from gridmargin.llm.lines import drop_repeated_lines, remove_repeated_lines
from gridmargin.llm.piece_index import PieceIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    read_texts,
    replace_words,
    add_typo,
)

short_texts = st.text("abé😀", max_size=90)


@given(short_texts, short_texts, st.sampled_from([0.5, 0.75, 1.0]))
def test_edit_distance(left, right, min_similarity):
    distance = brute_force.edit_distance(left, right)
    assert edit_distance(left, right) == distance
    max_edits = (1 - min_similarity) * max(len(left), len(right))
    assert are_similar(left, right, min_similarity) == (distance <= max_edits)
    assert brute_force.is_within_edit_distance(left, right, int(max_edits)) == (
        distance <= max_edits
    )


@given(short_texts, st.lists(short_texts, min_size=1, max_size=5))
def test_batch_edit_distances(text, candidates):
    expected = [brute_force.edit_distance(text, candidate) for candidate in candidates]
    assert edit_distances(text, candidates).tolist() == expected


def test_similarity_fast_paths_match_edit_distance():
    for seed in range(60):
        words = generate_prose(seed, 80).split()
        edited = [
            word[1:] if pos % 60 < seed else word for pos, word in enumerate(words)
        ]
        left = " ".join(words)
        right = " ".join(edited[: 70 + seed % 11] + ["x"] * (seed % 7))
        assert are_similar(left, right, 0.875) == (
            edit_distance(left, right) <= len(left) / 8
        )


def test_very_long_lines_are_compared_in_full():
    line = generate_prose(1, 30_000)
    assert are_similar(line, f"x{add_typo(line, 1)}y", 0.9)
    assert not are_similar(line, line[::-1], 0.9)


@pytest.mark.parametrize("n_words", [4, 12, 30, 60])
def test_index_links_lines_that_differ_by_a_typo(n_words):
    originals = sorted((generate_prose(seed, n_words) for seed in range(400)), key=len)
    # Add a synthetic typo to each line.
    variants = [add_typo(line, seed) for seed, line in enumerate(originals)]
    for line, variant in zip(originals, variants):
        assert list(PieceIndex([line], 0.9).links_from([variant])) == [(0, 0)]


@pytest.mark.parametrize("n_words", [3, 40, 20_000])
def test_unrelated_lines_with_shared_vocabulary_are_not_compared(monkeypatch, n_words):
    monkeypatch.setattr(piece_index, "are_similar", lambda *_: pytest.fail("compared"))
    vocabulary = generate_prose(1, 300).split()
    rng = random.Random(0)
    texts = [" ".join(rng.choices(vocabulary, k=n_words)) for _ in range(12)]
    assert not list(PieceIndex(sorted(texts, key=len), 0.9).inner_links())


@settings(deadline=None, max_examples=300)
@given(
    st.integers(),
    st.sampled_from(["ab", "abé😀 ", "abcdefghijklmnop"]),
    st.integers(3, 10),
)
def test_index_components_match_brute_force(seed, alphabet, similarity_tenths):
    rng = random.Random(seed)
    min_similarity = similarity_tenths / 10
    # Synthetic strings, each roughly the maximum allowed edit distance from an earlier one.
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 150)))]
    for _ in range(8):
        text = rng.choice(texts)
        for _ in range(len(text) * (10 - similarity_tenths) // 10 + rng.randint(0, 2)):
            pos, (n_deleted, n_inserted) = rng.randint(0, len(text)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            text = (
                text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
            )
        texts.append(text)
    texts = sorted(sorted(set(texts) - {""}), key=len)
    with patch.object(piece_index, "_QUICK_CHECK_CHARS", rng.choice([0, 10**6])):
        links = {
            (texts[a], texts[b])
            for a, b in PieceIndex(texts, min_similarity).inner_links()
        }
    expected = brute_force.find_components(
        texts, lambda a, b: are_similar(a, b, min_similarity)
    )
    assert brute_force.find_components(texts, lambda *pair: pair in links) == expected


def test_deduplicates_lines_at_similarity_threshold(spark):
    # Synthetic edits: replace words, replace every tenth character, or delete every tenth character.
    edits = [
        lambda line, seed: replace_words(line, seed, 1 + len(line) // 100),
        lambda line, _: "".join(
            "x" if pos % 10 == 9 else char for pos, char in enumerate(line)
        ),
        lambda line, _: "".join(char for pos, char in enumerate(line) if pos % 10 != 9),
    ]
    originals = [generate_prose(seed, 3 + seed % 50) for seed in range(150)]
    variants = [edits[seed % 3](line, seed) for seed, line in enumerate(originals)]
    texts = dict(enumerate(originals + variants))
    expected = brute_force.deduplicate_lines(texts, 0.9)
    assert 120 < sum(not text for text in expected.values()) < 150
    assert (
        collect_by_doc_id(remove_repeated_lines(create_docs_df(spark, texts)), "text")
        == expected
    )


@pytest.mark.parametrize("max_cell_chars", [lines.MAX_CELL_CHARS, 1_000])
def test_keeps_one_line_per_connected_component(spark, monkeypatch, max_cell_chars):
    monkeypatch.setattr(lines, "MAX_CELL_CHARS", max_cell_chars)
    first = generate_prose(1, 20)
    second = generate_prose(2, 20)
    # Reordered lines with the same n-grams look like duplicates until the edit distance check.
    reordered = [f"the {first} the {second} the", f"the {second} the {first} the"]
    assert len({frozenset(brute_force.windows(line, 4)) for line in reordered}) == 1
    variants = [add_typo(reordered[seed % 2], seed) for seed in range(30)] + reordered
    texts = {
        n: f"{generate_prose(10 + n, 5)}\n{variant}"
        for n, variant in enumerate(variants)
    }

    expected = brute_force.deduplicate_lines(texts, 0.9)
    assert 2 <= sum("\n" in text for text in expected.values()) < 25
    assert (
        collect_by_doc_id(remove_repeated_lines(create_docs_df(spark, texts)), "text")
        == expected
    )


def test_links_similar_lines_that_do_not_match_group_representative(spark, monkeypatch):
    monkeypatch.setattr(lines, "MAX_CELL_CHARS", 100)
    # All lines have the same n-grams, but only those close in length are similar.
    texts = dict(enumerate("ab" * n for n in (10, 40, 80, 43, 47, 11, 86, 25)))
    actual = collect_by_doc_id(
        drop_repeated_lines(create_docs_df(spark, texts)), "text"
    )
    assert actual == {doc_id: texts[doc_id] for doc_id in (0, 1, 2, 7)}


def test_deduplicates_very_long_lines(spark):
    line = generate_prose(13, 3_000)
    # Replace words to create a synthetic near-duplicate.
    docs_df = create_docs_df(spark, [line, replace_words(line, 13, 40)])
    assert collect_by_doc_id(drop_repeated_lines(docs_df), "text") == {0: line}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduped_df = drop_repeated_lines(odd_docs)
    expected = brute_force.deduplicate_lines(EDGE_CASE_TEXTS, 0.9)
    assert expected.pop(5) == expected.pop(2**62) == ""
    assert expected[12] == "\n\n---\nSame line.\n"
    assert collect_by_doc_id(deduped_df, "text") == expected
    assert deduped_df.dtypes == odd_docs.dtypes
    assert remove_repeated_lines(no_docs).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    texts = read_texts(small_data)
    expected = brute_force.deduplicate_lines(texts, 0.9)
    actual = collect_by_doc_id(
        queries.line_dedup(spark, small_data), "n_lines", "n_removed", "kept_sha256"
    )
    for doc_id, deduped_text in expected.items():
        n_lines = texts[doc_id].count("\n") + 1
        n_kept = len(deduped_text.splitlines())
        assert actual[doc_id] == (
            n_lines,
            n_lines - n_kept,
            brute_force.sha256(deduped_text),
        )


@pytest.fixture
def matched_pieces(monkeypatch) -> list[int]:
    original_matches, counts = PieceIndex._matches, []

    def spy_matches(*args):
        for batch in original_matches(*args):
            counts.append(len(batch[-1]))
            yield batch

    monkeypatch.setattr(PieceIndex, "_matches", spy_matches)
    return counts


def test_match_count_scales_linearly_with_cluster_size(matched_pieces):
    totals = []
    for size in (200, 800):
        # Build a cluster of synthetic near-duplicates.
        cluster = sorted(
            {replace_words(generate_prose(1, 60), seed, 1) for seed in range(size)},
            key=len,
        )
        probe_texts = cluster[: size // 2]
        index = PieceIndex(cluster[size // 2 :], 0.9)
        assert (
            len([*index.inner_links(), *index.links_from(probe_texts)])
            == len(cluster) - 1
        )
        totals.append(sum(matched_pieces) - sum(totals))
    assert totals[1] < 6 * totals[0]


@pytest.mark.parametrize("seed", range(25))
def test_oversized_slots_preserve_components(monkeypatch, seed):
    monkeypatch.setattr(piece_index, "_CROWDED_SLOT", 1 + seed % 3)
    rng = random.Random(seed)
    texts = [generate_prose(seed, 20)]
    # Synthetic chains of near-duplicates, with some lines too different to match any other.
    for edit_seed in range(40):
        texts.append(replace_words(rng.choice(texts), edit_seed, rng.randint(1, 3)))
    texts = sorted(sorted(set(texts)), key=len)
    probe_texts = texts[:15]
    indexed_texts = texts[15:]
    index = PieceIndex(indexed_texts, 0.9)
    links = {
        (probe_texts[a], probe_texts[b])
        for a, b in PieceIndex(probe_texts, 0.9).inner_links()
    }
    links |= {(indexed_texts[a], indexed_texts[b]) for a, b in index.inner_links()}
    links |= {
        (probe_texts[a], indexed_texts[b]) for a, b in index.links_from(probe_texts)
    }
    expected = brute_force.find_components(texts, lambda a, b: are_similar(a, b, 0.9))
    assert brute_force.find_components(texts, lambda *pair: pair in links) == expected


@pytest.mark.parametrize("alphabet", ["ab", "aš😀\0", "abcdefghijklmnop"])
def test_batch_comparison_is_exact_at_distance_threshold(alphabet):
    rng = random.Random(0)
    # Synthetic strings with shared prefixes, middle segments and suffixes.
    parts = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 1, 3, 20, 47, 48, 100, 300)
    ]
    texts = sorted(("".join(rng.choices(parts, k=3)) for _ in range(25)), key=len)
    shorter, longer = np.triu_indices(len(texts), 1)
    distances = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(shorter, longer)]
    )
    for max_edits in (
        distances,
        (distances - 1).clip(min=0),
        np.full_like(distances, 30),
    ):
        actual = TextPairs(texts, shorter, longer, max_edits).close_among(
            np.arange(len(max_edits))
        )
        assert sorted(actual) == np.flatnonzero(distances <= max_edits).tolist()


def test_lines_with_shared_passage_are_not_compared_individually(monkeypatch):
    original_similar_among = PieceIndex._similar_among
    checked = []

    def spy_similar_among(index, text, candidates):
        checked.extend(candidates)
        return original_similar_among(index, text, candidates)

    monkeypatch.setattr(PieceIndex, "_similar_among", spy_similar_among)
    # Synthetic lines with a common suffix; only those with short prefixes are similar.
    texts = sorted(
        (
            f"{generate_prose(n + 1, 3 + n % 20)} {generate_prose(0, 60)}"
            for n in range(80)
        ),
        key=len,
    )
    links = {(texts[a], texts[b]) for a, b in PieceIndex(texts, 0.9).inner_links()}
    expected = brute_force.find_components(texts, lambda a, b: are_similar(a, b, 0.9))
    assert brute_force.find_components(texts, lambda *pair: pair in links) == expected
    assert 5 < len(links) < 60 and len(checked) < len(texts)


def test_match_count_scales_sublinearly_with_repetitive_line_length(matched_pieces):
    totals = []
    for n_repeats in (300, 1_200):
        # Synthetic lines that repeat a single word many times.
        texts = sorted(
            (generate_prose(seed, 3) + " again" * n_repeats for seed in range(40)),
            key=len,
        )
        assert len(list(PieceIndex(texts, 0.9).inner_links())) == len(texts) - 1
        totals.append(sum(matched_pieces) - sum(totals))
    assert totals[1] < 2 * totals[0]


@pytest.mark.parametrize("n_words", [5, 30, 200])
def test_index_matches_pieces_at_maximum_shift(n_words):
    line = generate_prose(1, n_words)
    max_edits = len(line) // 10
    for step in (1, 8, 9, 10):
        for start in (
            0,
            (len(line) - step * max_edits) // 2,
            len(line) - step * max_edits,
        ):
            # A synthetic variant with the maximum allowed number of deletions.
            deleted_positions = range(start, start + step * max_edits, step)
            variant = "".join(
                char for pos, char in enumerate(line) if pos not in deleted_positions
            )
            assert list(PieceIndex([line], 0.9).links_from([variant])) == [(0, 0)]


def test_piece_selection_avoids_frequent_substrings(matched_pieces):
    rng = random.Random(0)
    # Synthetic lines in which every other eight-character block is the same word.
    texts = [
        "".join(
            "chapters" + "".join(rng.choices("abcdefghijklmnop", k=8))
            for _ in range(20)
        )
        for _ in range(400)
    ]
    assert not list(PieceIndex(texts, 0.9).inner_links())
    assert sum(matched_pieces) < sum(map(len, texts))


@pytest.mark.parametrize("stride", [1, 7, 512])
@settings(deadline=None)
@given(short_texts, short_texts, short_texts)
def test_bounded_edit_distance_is_exact_within_bound(stride, prefix, shared, suffix):
    left, right = prefix + shared, shared + suffix
    distance = brute_force.edit_distance(left, right)
    with patch("gridmargin.llm.edit_distance._LONG_STRIDE", stride):
        for max_edits in {
            0,
            distance // 2,
            max(0, distance - 1),
            distance,
            distance + 1,
        }:
            assert edit_distance(left, right, max_edits) == min(distance, max_edits + 1)


@pytest.mark.parametrize("sweep_chars", [1, 3_000])
def test_components_are_unaffected_by_batch_size_and_key_collisions(
    monkeypatch, sweep_chars
):
    monkeypatch.setattr(piece_index, "_SWEEP_CHARS", sweep_chars)
    monkeypatch.setattr(piece_index, "_MAX_KEY_BITS", 6)
    originals = [generate_prose(seed, 2 + seed) for seed in range(60)]
    # Replace words to create synthetic variants.
    variants = [
        replace_words(line, seed, 1 + seed // 12) for seed, line in enumerate(originals)
    ]
    texts = sorted(sorted({*originals, *variants}), key=len)
    links = {(texts[a], texts[b]) for a, b in PieceIndex(texts, 0.9).inner_links()}
    expected = brute_force.find_components(texts, lambda a, b: are_similar(a, b, 0.9))
    assert brute_force.find_components(texts, lambda *pair: pair in links) == expected
    assert 10 < len(links) < 60
