"""Weak supervision: learn from the votes of noisy labelers without ground truth."""

from typing import NamedTuple

import numpy as np

_VOTE_VALUES = np.array([-1, 0, 1])
# Weight of each labeler's prior, expressed as a number of spans per class.
_PRIOR_PSEUDO_COUNT = 20


class LabelModel(NamedTuple):
    """The positive class prior and each labeler's log-odds ``evidence`` for votes -1, 0 (abstain) and 1."""

    prior: float
    evidence: np.ndarray

    def soft_labels(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row is positive, given its votes."""
        return sigmoid(
            logit(self.prior)
            + self.evidence[np.arange(len(self.evidence)), votes + 1].sum(axis=-1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_positive: np.ndarray,
    accuracies: np.ndarray,
    evidence_range: tuple[float, float] = (0, 4),
    prior_range: tuple[float, float] = (0, 1),
    max_iterations: int = 500,
) -> LabelModel:
    """Estimate the prior and each labeler's rates per class by expectation-maximisation (Dawid and Skene 1979).

    ``votes`` has one row per vote pattern, ``counts`` holds each pattern's frequency, and
    ``known_positive`` flags spans known to be positive, which are excluded from the class prior.
    Labelers are initialized with equal coverage on both classes and the given ``accuracies``. Each
    vote's evidence is clipped to ``evidence_range``, expressed in multiples of its initial value.
    """
    coverage = (counts @ (votes != 0) + 1) / (counts.sum() + 2)
    positive_rates = np.stack(
        [coverage * (1 - accuracies), 1 - coverage, coverage * accuracies], axis=1
    )
    prior_rates = np.stack([positive_rates[:, ::-1], positive_rates])
    model, one_hot = (
        LabelModel(np.mean(prior_range), np.log(prior_rates[1] / prior_rates[0])),
        votes[..., None] == _VOTE_VALUES,
    )
    min_evidence, max_evidence = np.sort(
        [model.evidence * multiplier for multiplier in evidence_range], axis=0
    )
    uncertain_counts = counts * (~known_positive & votes.any(axis=1))
    for _ in range(max_iterations):
        labels = np.where(known_positive, 1.0, model.soft_labels(votes))
        expected_counts = (
            np.tensordot(np.stack([1 - labels, labels]) * counts, one_hot, 1)
            + _PRIOR_PSEUDO_COUNT * prior_rates
        )
        rates = expected_counts / expected_counts.sum(axis=-1, keepdims=True)
        prior = np.clip(
            (labels @ uncertain_counts + 1) / (uncertain_counts.sum() + 2), *prior_range
        )
        prev_model, model = model, LabelModel(
            prior, np.log(rates[1] / rates[0]).clip(min_evidence, max_evidence)
        )
        if np.allclose(
            model.evidence, prev_model.evidence, rtol=0, atol=1e-7
        ) and np.isclose(prior, prev_model.prior):
            break
    return model


def fit_logistic(
    rows: list[list[int]],
    labels: np.ndarray,
    feature_count: int,
    l2_penalty: float = 0.05,
    steps: int = 300,
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights. Each row lists its active feature indices."""
    row_indices = np.repeat(
        np.arange(len(rows)), np.array([len(row) for row in rows], np.int64)
    )
    active_features, col_indices = np.unique(
        np.array([feature for row in rows for feature in row], np.int64),
        return_inverse=True,
    )
    weights = np.zeros(len(active_features))
    squared_grad_sum = np.ones(len(active_features))
    for _ in range(steps):
        errors = (
            sigmoid(np.bincount(row_indices, weights[col_indices], len(rows))) - labels
        )
        gradient = (
            np.bincount(col_indices, errors[row_indices], len(active_features))
            + l2_penalty * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return np.bincount(active_features, weights, feature_count).astype(np.float32)
