"""A generative label model for combining the votes of toxicity labelling functions (voters).

The latent label is drawn first. Each voter then fires with a probability conditioned on the label
and, if it is correlated with another voter given the label, on that parent's vote. This prevents
highly correlated voters from being counted as independent evidence.

The dependencies form a forest, selected by conditional mutual information (Chow and Liu, 1968).
The structure and probabilities are fitted by expectation maximisation (EM) on the count of texts
per vote pattern, with known labels held fixed. Dependencies are added one at a time while the
Bayesian information criterion (BIC) improves, since a full forest could explain the agreement
between voters without using the label.

The total weight of unlabelled texts is capped at that of labelled texts. Otherwise they would
dominate the fit on a large corpus, and the latent label would drift towards whatever most voters
detect, such as English-language abuse.
"""

from dataclasses import dataclass

import numpy as np

# The model is fitted on at most 2**MAX_VOTERS vote patterns.
MAX_VOTERS = 20

# Weak prior (pseudo-count of one) on a voter's firing rate for clean and toxic texts.
_PRIOR_FIRING_RATES = np.array([0.01, 0.3])

_N_ITERATIONS = 50

# Lower bound on the weight cap for unlabelled texts, so they still contribute when labels are few.
_MIN_UNLABELLED_WEIGHT = 500


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters and per-voter metrics.

    `firing` holds probabilities indexed by `[label, voter, parent vote]`, and `parents` is -1 for
    voters without a parent. `precision` and `recall` are per-voter estimates for the toxic class,
    and `correlation` is the pairwise correlation of votes given the label.
    """

    toxic_share: float
    parents: np.ndarray
    firing: np.ndarray
    precision: np.ndarray
    recall: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        clean, toxic = self.log_joint(votes)
        return sigmoid(toxic - clean)

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and vote bitmask."""
        fired = _unpack_votes(votes, len(self.parents))
        probs = self.firing[
            :, np.arange(len(self.parents)), _parent_votes(fired, self.parents)
        ]
        log_likelihood = np.log(np.where(fired, probs, 1 - probs)).sum(axis=2)
        return log_likelihood + np.log([[1 - self.toxic_share], [self.toxic_share]])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, n_voters: int
) -> LabelModel:
    """Fit the model to text `counts` per combination of `votes` and `labels` (0, 1 or NaN)."""
    fired = _unpack_votes(votes, n_voters)
    has_label = ~np.isnan(labels)
    n_unlabelled = counts[~has_label].sum()
    max_unlabelled_weight = max(counts[has_label].sum(), _MIN_UNLABELLED_WEIGHT)
    if (labels == 1).any() and n_unlabelled > max_unlabelled_weight:
        counts = np.where(
            has_label, counts, counts * (max_unlabelled_weight / n_unlabelled)
        )
    best_model, best_score = None, -np.inf
    for n_dependencies in range(n_voters):
        posterior = np.where(votes != 0, 0.8, 0.01)
        for _ in range(_N_ITERATIONS):
            posterior = np.where(has_label, labels, posterior)
            weights = np.stack([1 - posterior, posterior]) * counts
            model = _maximize_likelihood(fired, weights, n_dependencies)
            posterior = model.posterior(votes)
        clean, toxic = model.log_joint(votes)
        log_p = np.where(
            has_label, np.where(labels == 1, toxic, clean), np.logaddexp(clean, toxic)
        )
        score = counts @ log_p - n_dependencies * np.log(counts.sum() + 2)
        if score <= best_score:
            break
        best_model, best_score = model, score
    return best_model


def _unpack_votes(votes: np.ndarray, n_voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(n_voters) & 1


def _parent_votes(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, fired[:, parents], 0)


def _maximize_likelihood(
    fired: np.ndarray, weights: np.ndarray, n_dependencies: int
) -> LabelModel:
    """Run the M-step. `weights[label, row]` is the expected count per label and vote pattern."""
    n_texts = weights.sum(axis=1)
    n_fired = weights @ fired
    n_both = np.stack([(fired.T * label_weights) @ fired for label_weights in weights])
    rates = (n_fired + _PRIOR_FIRING_RATES[:, None]) / (n_texts[:, None] + 1)

    parents = _maximum_spanning_forest(
        _mutual_information(n_texts, n_fired, n_both), n_dependencies
    )
    parent_fired = _parent_votes(fired, parents)
    firing_probs = [
        (weights @ (fired * mask) + rates) / (weights @ mask + 1)
        for mask in (1 - parent_fired, parent_fired)
    ]

    expected = (
        n_fired[:, :, None]
        * n_fired[:, None, :]
        / np.maximum(n_texts, 1e-9)[:, None, None]
    )
    covariance = (n_both - expected).sum(axis=0)
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        toxic_share=(n_texts[1] + 0.1) / (n_texts.sum() + 1),
        parents=parents,
        firing=np.stack(firing_probs, axis=2),
        precision=(n_fired[1] + 0.5) / (n_fired.sum(axis=0) + 1),
        recall=rates[1],
        correlation=covariance / np.outer(stddev, stddev),
    )


def _mutual_information(
    n_texts: np.ndarray, n_fired: np.ndarray, n_both: np.ndarray
) -> np.ndarray:
    """Return the mutual information of each voter pair given the label, summed over all texts."""
    total = n_texts[:, None, None]
    first = n_fired[:, :, None]
    second = n_fired[:, None, :]
    joint = np.array(
        [[total - first - second + n_both, second - n_both], [first - n_both, n_both]]
    )
    joint = np.maximum(joint, 1e-9)
    expected = (
        joint.sum(0, keepdims=True) * joint.sum(1, keepdims=True) / joint.sum((0, 1))
    )
    return (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))


def _maximum_spanning_forest(weights: np.ndarray, n_edges: int) -> np.ndarray:
    """Return each node's parent (or -1), keeping the top `n_edges` of a maximum spanning tree."""
    nodes = np.arange(len(weights))
    parents = np.full(len(weights), -1)
    in_tree = nodes == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), weights.shape)
        parents[node], in_tree[node] = parent, True
    heaviest_first = 1 + np.argsort(-weights[parents[1:], nodes[1:]], kind="stable")
    parents[heaviest_first[n_edges:]] = -1
    return parents
