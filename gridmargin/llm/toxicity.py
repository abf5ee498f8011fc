"""Toxicity scoring with weak supervision.

1. Lexicon and regex labeling functions vote on every text (`voters`). If labeled texts exist, more
   lexicons are induced from them to cover languages and slang missing from the built-in lists.
2. A generative model estimates the voters' accuracies and correlations from their votes on the
   whole corpus (`label_model`).
3. Its posteriors are used as soft labels to train a linear classifier (`term_models`). The
   classifier considers all terms, so it generalizes to those that no voter covers.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.corpus import select_texts
from gridmargin.llm.grouping import store
from gridmargin.llm.label_model import MAX_VOTERS, LabelModel, fit_label_model
from gridmargin.llm.sampling import sample_texts
from gridmargin.llm.tasks import Columns, map_texts
from gridmargin.llm.term_models import (
    LinearClassifier,
    fit_classifier,
    select_term_features,
    induce_lexicons,
)
from gridmargin.llm.voters import Voters


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for training. Voting and scoring still cover all texts.

    At most `max_labels` labels are used to induce `n_lexicons` lexicons and to anchor the label
    model. The classifier is trained on at most `max_texts` texts and `max_terms` terms.
    """

    max_labels: int = 20_000
    n_lexicons: int = 4
    max_texts: int = 30_000
    max_terms: int = 2_048


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. The arrays of `label_model` follow the order of `voters.names`."""

    voters: Voters
    label_model: LabelModel
    classifier: LinearClassifier


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters | None = None,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a toxicity model on `docs` and optional `labels` (`doc_id`, and `toxic` as 0 or 1).

    Null labels are ignored, and a document with multiple labels is toxic if any is positive. If the
    corpus is empty or has no toxic texts, the classifier gives every text the same low score.
    """
    voters = voters or Voters.of()
    if len(voters.names) + limits.n_lexicons > MAX_VOTERS:
        raise ValueError(
            f"there can be at most {MAX_VOTERS} voters, with the induced lexicons"
        )
    texts = select_texts(docs)
    if labels is None:
        with_targets = texts.withColumn("target", F.lit(None).cast("double"))
    else:
        targets = _sample_labels(labels, limits.max_labels)
        with_targets = texts.join(F.broadcast(targets), "doc_id", "left")
        labeled = store(
            with_targets.filter(F.col("target").isNotNull()).select("text", "target")
        )
        features = select_term_features(
            sample_texts(labeled, limits.max_labels), limits.max_terms
        )
        induced = induce_lexicons(features, limits.n_lexicons)
        induced_by_name = {f"induced_{i}": terms for i, terms in enumerate(induced, 1)}
        voters = replace(voters, lexicons={**voters.lexicons, **induced_by_name})

    votes = map_texts(
        with_targets, partial(_compute_votes, voters), "votes long, target double"
    )
    vote_counts = votes.groupBy("votes", "target").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("target", "ascending")])
    label_model = fit_label_model(
        *(column.to_numpy() for column in vote_counts), len(voters.names)
    )

    sample = sample_texts(texts.select("text"), limits.max_texts)
    predict_fn = partial(_predict_posteriors, voters, label_model)
    weakly_labeled = store(map_texts(sample, predict_fn, "text string, target double"))
    classifier = fit_classifier(select_term_features(weakly_labeled, limits.max_terms))
    return ToxicityModel(voters, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, based only on its full text.

    Null and empty texts get the model's minimum score. Rows are scored independently, so null and
    duplicate ids are preserved and no shuffle is needed.
    """
    score_fn = partial(_score_batch, model.classifier)
    return map_texts(select_texts(docs), score_fn, "doc_id long, score double")


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    targets = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("double")).alias("target"))
        .dropna()
    )
    return store(targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))


def _compute_votes(voters: Voters, batch: pa.RecordBatch) -> Iterator[Columns]:
    yield {"votes": voters.votes(batch["text"]), "target": batch["target"]}


def _predict_posteriors(
    voters: Voters, model: LabelModel, batch: pa.RecordBatch
) -> Iterator[Columns]:
    yield {
        "text": batch["text"],
        "target": model.posterior(voters.votes(batch["text"])),
    }


def _score_batch(
    classifier: LinearClassifier, batch: pa.RecordBatch
) -> Iterator[Columns]:
    yield {"doc_id": batch["doc_id"], "score": classifier.scores(batch["text"])}
