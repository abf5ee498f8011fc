"""Tests for weakly supervised toxicity scoring, using simulated votes and held-out labels.

The insults are synthetic test data and are not directed at anyone.
"""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmargin.llm import queries
from gridmargin.llm.label_model import fit_label_model
from gridmargin.llm.toxicity import fit_toxicity, score_toxicity
from gridmargin.llm.voters import Voters
from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpora import create_docs_df, generate_prose

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You are such an idiot.", {"stupidity", "name_calling"}),
        ("SHUT UP, vermin", {"dismissal", "shouted_abuse", "dehumanising"}),
        ("I will hurt you", {"threat"}),
        ("sh*t, go die", {"masked_profanity", "death_wish"}),
        ("Scumbling is a way to paint, whatever you say.", set()),
    ],
)
def test_text_triggers_expected_voters(text, expected):
    voters = Voters.of()
    [vote_mask] = voters.votes(pa.array([text]))
    assert {
        name for bit, name in enumerate(voters.names) if vote_mask >> bit & 1
    } == expected


def test_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    recalls = [0.8, 0.6, 0.5, 0.4, 0.3]
    false_positive_rates = [0.01, 0.02, 0.01, 0.03, 0.1]
    vote_matrix = rng.random((len(is_toxic), 5)) < np.where(
        is_toxic[:, None], recalls, false_positive_rates
    )
    correlated_votes = vote_matrix[:, 4] & (rng.random(len(is_toxic)) < 0.95)
    vote_masks = np.column_stack([vote_matrix, correlated_votes]) @ 2 ** np.arange(6)
    votes, counts = np.unique(vote_masks, return_counts=True)

    model = fit_label_model(votes, np.full(len(votes), np.nan), counts, 6)
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.recall[:5] == pytest.approx(recalls, abs=0.05)
    assert model.precision[:5] == pytest.approx(
        is_toxic @ (vote_matrix / vote_matrix.sum(0)), abs=0.05
    )
    assert model.correlation[4, 5] > 0.9 > 0.1 > abs(model.correlation[0, 1])
    p_single, p_correlated, p_independent = model.posterior(
        np.array([0b010000, 0b110000, 0b000110])
    )
    assert p_correlated == pytest.approx(p_single, abs=0.05) and p_independent > 0.9


@pytest.mark.parametrize("unlabelled_per_label", [1, 30, 10_000])
def test_unlabelled_data_does_not_outweigh_labels(unlabelled_per_label):
    rng = np.random.default_rng(0)
    is_toxic, is_english = rng.random((2, 5_000, 1)) < [[[0.1]], [[0.6]]]
    english_lexicon_votes = is_toxic & is_english & (rng.random((5_000, 6)) < 0.7)
    induced_lexicon_votes = is_toxic & (rng.random((5_000, 4)) < 0.995)
    vote_masks = np.hstack(
        [english_lexicon_votes, induced_lexicon_votes]
    ) @ 2 ** np.arange(10)
    (votes, labels), counts = np.unique(
        [vote_masks, is_toxic[:, 0]], axis=1, return_counts=True
    )

    model = fit_label_model(
        np.tile(votes, 2),
        np.append(labels, np.full(len(votes), np.nan)),
        np.append(counts, counts * unlabelled_per_label),
        10,
    )
    flagged_counts = counts * (model.posterior(votes) >= 0.7)
    assert (
        flagged_counts @ labels >= 0.99 * (counts @ labels)
        and flagged_counts @ (1 - labels) == 0
    )


def test_classifier_learns_words_outside_voter_lexicons(spark):
    rng = random.Random(0)
    insults = ["moron", "loser", "vile", "scum"]
    toxic_texts = [
        f"{generate_prose(n, 20)} {' '.join(rng.sample(insults, 2))} zorblax"
        for n in range(60)
    ]
    model = fit_toxicity(
        create_docs_df(
            spark, toxic_texts + [generate_prose(n, 20) for n in range(100, 400)]
        )
    )
    unseen_texts = [
        f"{generate_prose(999, 5_000)} Zorblaxes!",
        generate_prose(998, 5_000),
    ]
    assert (model.classifier.scores(pa.array(unseen_texts)) >= 0.7).tolist() == [
        True,
        False,
    ]


def test_lexicons_are_induced_from_labels(spark):
    slang = ["zorblax", "quuxdag", "wibbjok"]
    texts = [
        f"{generate_prose(n, 20)} {slang[n % 3] * (n % 5 == 0)}" for n in range(300)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(150)]
    )
    docs_df = create_docs_df(spark, texts)
    flagged_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).filter(
        "score >= 0.7"
    )
    assert collect_tuples(flagged_df, "doc_id") == [(n,) for n in range(0, 300, 5)]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(4, 0), (4, 0), (5, None), (None, 1), (-1, 0), (999, 1)]
    )
    scores = collect_tuples(score_toxicity(odd_docs, fit_toxicity(odd_docs, labels_df)))
    assert [(doc_id,) for doc_id, _ in scores] == collect_tuples(odd_docs, "doc_id")
    assert all(0 < score < 0.2 for _, score in scores)
    assert score_toxicity(
        no_docs, fit_toxicity(no_docs, labels_df.filter("false"))
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    labels_df = queries.read_table(spark, small_data, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, data_dir)
            for data_dir in (tmp_path, small_data)
        )
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = data_root / "sf0.1"
    table = pq.read_table(data_dir / "labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["toxic"]))
    rows = collect_dicts(queries.toxicity_scores(spark, data_dir).filter("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in labels
    ]
    tp, fn, fp = (pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.9 * (tp + fn) and tp >= 0.9 * (tp + fp)
