"""Train lexicons and a linear classifier on a bounded sample of texts with soft labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.label_model import sigmoid
from gridmargin.llm.tasks import Columns, map_texts
from gridmargin.llm.voters import HashedTerms

_L1_PENALTY = 0.05
_L2_PENALTY = 0.02
_N_SWEEPS = 60


@dataclass(frozen=True)
class TermFeatures:
    """A sample's most predictive `terms`, best first, with the indices of the texts containing each."""

    terms: np.ndarray
    holders: list[np.ndarray]
    targets: np.ndarray


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression on binary presence features for the sorted `terms`.

    Using presence rather than frequency keeps a few abusive words from being diluted in a long text.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_idx, term_idx = HashedTerms(texts).among(self.terms)
        return sigmoid(
            self.bias + np.bincount(text_idx, self.weights[term_idx], len(texts))
        )


def select_term_features(sample: DataFrame, max_terms: int) -> TermFeatures:
    """Select terms that occur mostly in texts with a high `target` (toxicity probability).

    All terms in the sample are counted in Spark. Only one bit per text and selected term is
    collected to the driver.
    """
    base_rate = min(max(sample.agg(F.avg("target")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    n_texts = F.sum("n_texts")
    n_toxic = F.sum("n_toxic")
    smoothed_rate = (n_toxic + base_rate) / (n_texts + 1)
    log_likelihood_ratio = n_toxic * F.log(smoothed_rate / base_rate)
    log_likelihood_ratio += (n_texts - n_toxic) * F.log(
        (1 - smoothed_rate) / (1 - base_rate)
    )
    top_terms = (
        map_texts(sample, _count_terms, "term long, n_texts long, n_toxic double")
        .groupBy("term")
        .agg(
            F.round(log_likelihood_ratio, 6).alias("surprise"),
            smoothed_rate.alias("rate"),
            n_texts.alias("n_texts"),
        )
        .filter((F.col("n_texts") > 1) & (F.col("rate") > (1 + base_rate) / 2))
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
    )
    terms = top_terms.toArrow()["term"].to_numpy().view(np.uint64)

    rows = map_texts(
        sample, partial(_encode_term_presence, terms), "target double, bits binary"
    ).toArrow()
    rows = rows.sort_by([("bits", "ascending"), ("target", "ascending")])
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8)
    bits = bits.reshape(len(rows), (len(terms) + 7) // 8)
    postings = [
        np.flatnonzero(bits[:, i // 8] & 128 >> i % 8) for i in range(len(terms))
    ]
    return TermFeatures(terms, postings, rows["target"].to_numpy())


def induce_lexicons(features: TermFeatures, n_lexicons: int) -> list[np.ndarray]:
    """Build disjoint lexicons by greedy set cover of the toxic texts, penalizing non-toxic matches.

    Terms that merely co-occur with abuse are skipped, since their texts are already covered.
    Later lexicons get weaker terms, so the label model gives them less weight.
    """
    candidates = dict(enumerate(features.holders))
    lexicons = []
    for _ in range(n_lexicons):
        text_weights = np.where(features.targets > 0.5, 1, -2)
        selected_idx = []
        while gains := {
            i: gain
            for i in candidates
            if (gain := text_weights[candidates[i]].sum()) > 1
        }:
            selected_idx.append(max(gains, key=gains.get))
            covered_idx = candidates.pop(selected_idx[-1])
            text_weights[covered_idx] = np.minimum(text_weights[covered_idx], 0)
        lexicons.append(np.sort(features.terms[selected_idx]))
    return lexicons


def fit_classifier(features: TermFeatures) -> LinearClassifier:
    """Minimize cross-entropy loss with elastic net regularization using coordinate descent."""
    targets = features.targets
    weights = np.zeros(len(features.terms))
    bias = -2.0
    weighted_sums = np.zeros(len(targets))
    for _ in range(_N_SWEEPS):
        for i, text_idx in enumerate(features.holders):
            predicted = sigmoid(bias + weighted_sums[text_idx])
            gradient = (
                (predicted - targets[text_idx]).sum()
                + _L1_PENALTY
                + _L2_PENALTY * weights[i]
            )
            hessian = (predicted * (1 - predicted)).sum() + _L2_PENALTY
            step = min(max(-gradient / hessian, -weights[i], -1.0), 2.0)
            weights[i] += step
            weighted_sums[text_idx] += step
        predicted = sigmoid(bias + weighted_sums)
        step = (targets - predicted).sum() / ((predicted * (1 - predicted)).sum() + 1)
        bias += min(max(step, -1.0), 1.0)
    nonzero_idx = np.flatnonzero(weights)
    nonzero_idx = nonzero_idx[np.argsort(features.terms[nonzero_idx])]
    return LinearClassifier(
        features.terms[nonzero_idx], weights[nonzero_idx], float(bias)
    )


def _count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    text_idx, terms = HashedTerms(batch["text"]).all()
    distinct_terms, term_idx = np.unique(terms, return_inverse=True)
    yield {
        "term": distinct_terms.view(np.int64),
        "n_texts": np.bincount(term_idx),
        "n_toxic": np.bincount(term_idx, batch["target"].to_numpy()[text_idx]),
    }


def _encode_term_presence(
    terms: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Columns]:
    order = np.argsort(terms)
    text_idx, term_idx = HashedTerms(batch["text"]).among(terms[order])
    presence = np.zeros((len(batch), len(terms)), bool)
    presence[text_idx, order[term_idx]] = True
    yield {
        "target": batch["target"],
        "bits": [row.tobytes() for row in np.packbits(presence, axis=1)],
    }
