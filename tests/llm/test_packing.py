"""Tests for best-two-fit packing, using hand-computed examples and an exact round trip."""

import math
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gridmargin.llm import packing, queries
from gridmargin.llm.packing import assemble_sequences, best_two_fit, pack_documents
from tests.brute_force import group_rows
from tests.comparison import assert_same_rows, collect_dicts
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, read_texts


def assert_valid_packing(pieces: list[dict], texts, capacity: int) -> None:
    """Assert that every piece appears exactly once and sequences are contiguous and within capacity."""
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(tuple(piece[name] for name in columns) for piece in pieces) == [
        (doc_id, piece_index, start, len(piece_tokens), brute_force.crc32(piece_tokens))
        for doc_id, ids in brute_force.tokenize_texts(
            texts, "word_bpe_49k.json", 0
        ).items()
        for piece_index, start in enumerate(range(0, len(ids), capacity))
        for piece_tokens in [ids[start : start + capacity]]
    ]
    for sequence_pieces in group_rows(
        sorted(pieces, key=lambda row: row["offset"]), "sequence_id"
    ).values():
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert offsets == [piece["offset"] for piece in sequence_pieces]
        assert total <= capacity


def test_replaces_smallest_piece_with_better_fitting_pair():
    # Greedy packing alone gives [4, 4], [3, 3, 3] and [3].
    assert best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10) == [[4, 3, 3], [4, 3, 3]]
    assert best_two_fit(np.array([5, 4, 2, 2]), 10) == [[5, 4], [2, 2]]
    assert best_two_fit(np.array([4, 4, 3]), 10) == [[4, 4], [3]]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_packs_each_item_once_and_leaves_no_mergeable_bins(lengths):
    bins = best_two_fit(np.array(lengths), 20)
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    totals = sorted(map(sum, bins))
    assert totals[-1] <= 20
    assert len(bins) == 1 or totals[0] + totals[1] > 20


def test_handles_edge_cases_across_multiple_pools(
    spark, odd_docs, no_docs, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 50)
    encoder = queries.create_packing_encoder(spark)
    packed_df = pack_documents(odd_docs, encoder, capacity=512)
    pieces = collect_dicts(packed_df)
    assert_valid_packing(pieces, EDGE_CASE_TEXTS, 512)
    assert_same_rows(
        pack_documents(odd_docs.repartition(5), encoder, capacity=512), pieces
    )

    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        ids = sequence["ids"][piece["offset"] :][: piece["length"]]
        assert brute_force.crc32(ids) == piece["ids_crc32"]
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
    assert pack_documents(no_docs, encoder).isEmpty()


def test_query_sequence_count_is_near_optimal(spark, medium_data):
    pieces = collect_dicts(queries.best_fit_packing(spark, medium_data))
    assert_valid_packing(pieces, read_texts(medium_data), 2048)
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 2048)
    assert len({piece["sequence_id"] for piece in pieces}) <= 1.005 * min_sequences
