"""Weak supervision: estimate labeling function accuracies without ground truth, then train a classifier.

Implements data programming (Ratner et al., 2016) with the label model of Dawid and Skene (1979). Both models
are fitted on bounded-size summaries that Spark computes from the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_VOTES = 20
_MIN_CLASS_SHARE = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior (`share`) and each labeling function's accuracy when it does not abstain."""

    share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, prior_accuracies: np.ndarray
    ) -> LabelModel:
        """Fit by expectation-maximisation on distinct rows of votes (1, -1, or 0 to abstain) and their counts.

        A single vote carries no information about accuracy, so accuracies are estimated only from rows with
        multiple votes. `prior_accuracies` are applied as pseudo-counts, which determines the positive class.
        """
        model = cls(0.5, prior_accuracies)
        overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
        for _ in range(1000):
            positive_probs = model.posterior(votes)[:, None]
            expected_correct = overlap_counts @ (
                (votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs)
            )
            accuracies = (expected_correct + _PSEUDO_VOTES * prior_accuracies) / (
                overlap_counts @ (votes != 0) + _PSEUDO_VOTES
            )
            class_prior = (counts @ positive_probs[:, 0] + _PSEUDO_VOTES / 2) / (
                counts.sum() + _PSEUDO_VOTES
            )
            class_prior = float(
                np.clip(class_prior, _MIN_CLASS_SHARE, 1 - _MIN_CLASS_SHARE)
            )
            previous = model
            model = cls(class_prior, np.clip(accuracies, 0.5, 0.99))
            if np.allclose(
                [model.share, *model.accuracies],
                [previous.share, *previous.accuracies],
                rtol=1e-8,
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(logit(self.share) + votes @ logit(self.accuracies))


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels. Each row of `features` lists the active feature indices."""
    weights = np.zeros(n_features)
    squared_grad_sum = np.full(n_features, 1e-9)
    for _ in range(300):
        errors = sigmoid(weights[features].sum(axis=1)) - soft_labels
        gradient = (
            np.bincount(features.ravel(), errors.repeat(features.shape[1]), n_features)
            + l2_penalty * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights
