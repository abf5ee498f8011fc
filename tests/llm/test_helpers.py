"""Tests for the array kernels and partitioning helpers shared by the operators."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmargin.llm import arrays
from gridmargin.llm.corpus import select_texts_unique_by_id, deduplicate_by_id
from gridmargin.llm.grouping import find_connected_components, split_skewed_groups
from gridmargin.llm.sampling import sample_texts
from gridmargin.llm.tasks import map_groups
from gridmargin.llm.words import TokenizedTexts
from tests.comparison import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_by_doc_id,
    generate_prose,
    add_typo,
)


@given(st.binary(max_size=40), st.integers(1, 8))
def test_window_hashes_match_iff_windows_are_equal(content, width):
    hashes = arrays.SpanHasher(np.frombuffer(content, np.uint8)).windows(width).tolist()
    windows = brute_force.windows(content, width)
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    actual = arrays.sliding_min(np.array(values, int), width)
    assert actual.tolist() == [
        min(window) for window in brute_force.windows(values, width)
    ]


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=12))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    starts, ends = arrays.merge_spans(starts, starts + lengths)
    covered = {start + offset for start, length in spans for offset in range(length)}
    assert [
        position for span in zip(starts, ends) for position in range(*span)
    ] == sorted(covered)
    assert (starts[1:] > ends[:-1]).all()


@pytest.mark.parametrize("counts", [[0], [1, 0, 2], [255, 256, 0, 1000]])
def test_majority_bits(counts):
    hashes = np.random.default_rng(0).integers(0, 2**64, sum(counts), np.uint64) | 1
    expected = [
        sum(1 << bit for bit in range(64) if 2 * (group >> bit & 1).sum() > len(group))
        for group in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    assert (
        arrays.majority_bits(hashes, np.array(counts)).view(np.uint64).tolist()
        == expected
    )


@given(st.lists(st.tuples(st.integers(-6, 6), st.integers(-6, 6)), max_size=20))
def test_spanning_forest_uses_input_edges_and_preserves_components(edges):
    def label_components(edge_list):
        return brute_force.find_components(
            range(-6, 7), lambda *p: {p, p[::-1]} & set(edge_list)
        )

    forest = list(
        zip(*arrays.build_spanning_forest(*np.array(edges, int).reshape(-1, 2).T))
    )
    assert set(forest) <= set(edges) and label_components(forest) == label_components(
        edges
    )
    assert len(forest) == 13 - len(set(label_components(edges).values()))


@settings(deadline=None)
@given(st.lists(st.text("aB3é中\u0301 \n,😀\x00", max_size=12), max_size=5))
def test_text_normalization_matches_reference(texts):
    assert TokenizedTexts(texts).normal_forms() == [
        brute_force.normalize_line(text) for text in texts
    ]


def test_deduplicates_by_id_and_preserves_schema(odd_docs):
    expected = {doc_id: text or "" for doc_id, text in EDGE_CASE_TEXTS.items()}
    assert collect_by_doc_id(select_texts_unique_by_id(odd_docs), "text") == expected
    deduplicated = deduplicate_by_id(odd_docs)
    assert (deduplicated.dtypes, collect_by_doc_id(deduplicated, "text")) == (
        odd_docs.dtypes,
        EDGE_CASE_TEXTS,
    )


def test_invalid_utf8_is_replaced(spark):
    # The invalid byte is deliberate, synthetic test data.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS string) AS text"
    )
    assert collect_by_doc_id(select_texts_unique_by_id(docs), "text") == {0: "a\ufffdb"}


def test_sample_is_bounded_and_deduplicated(spark):
    docs = create_docs_df(
        spark, ["copy"] * 50 + [str(number) for number in range(20)]
    ).select("text")
    sample = collect_tuples(sample_texts(docs, 15))
    assert len(set(sample)) == len(sample) == 15
    assert collect_tuples(sample_texts(docs.repartition(5), 15)) == sample


def test_sample_drops_most_near_duplicates(spark):
    unique_texts = [generate_prose(seed, 200) for seed in range(1, 20)]
    near_duplicates = [add_typo(generate_prose(0, 200), seed) for seed in range(100)]
    sample = sample_texts(
        create_docs_df(spark, unique_texts + near_duplicates).select("text"), 1_000
    )
    texts = {text for (text,) in collect_tuples(sample)}
    assert texts > set(unique_texts) and len(texts) <= len(unique_texts) + 3


def test_groups_are_not_split_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def count_by_key(batch):
        yield dict(zip(("key", "n"), np.unique(batch["key"], return_counts=True)))

    df = session.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    counts = map_groups(df, "key", count_by_key, "key long, n long", batch_load=10)
    assert collect_tuples(counts) == [(key, 2 * key + 1) for key in range(20)]


def test_only_skewed_groups_are_split(spark):
    def split_by_parity(df):
        return df.withColumn("key", 10 + F.col("id") % 2)

    df = spark.range(9).withColumn("key", (F.col("id") < 6).cast("long"))
    actual = split_skewed_groups(
        df, "key", F.count("*") > 3, [split_by_parity, pytest.fail], "id"
    )
    assert collect_tuples(actual.groupBy("key").count()) == [(0, 3), (10, 3), (11, 3)]


def test_connected_components_never_collects_graph_into_one_task(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.GroupedData.applyInArrow", lambda *_: pytest.fail("gathered")
    )
    edges = (
        spark.range(8)
        .selectExpr("id + 2 AS a", "id AS b")
        .union(spark.sql("SELECT 20, 20"))
    )
    expected = {node: node % 2 for node in range(10)} | {20: 20}
    assert (
        dict(collect_tuples(find_connected_components(edges), "node", "component"))
        == expected
    )
