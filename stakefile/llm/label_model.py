"""Weak supervision from labeler votes, without ground truth (Ratner et al., NeurIPS 2016).

The label model and the classifier both take one row per distinct pattern of votes and features,
with its count. This is a sufficient statistic for the corpus, and its size depends only on the
labelers.
"""

from __future__ import annotations

import numpy as np

# The prior is equivalent to 9 correct votes out of 10. Estimates are clipped to stay above chance.
_PRIOR_RELIABILITY = 0.9
_PRIOR_VOTES = 10
_RELIABILITY_RANGE = (0.55, 0.99)
# Probability that a candidate is positive when all labelers abstain.
_ABSTAIN_PROBABILITY = 0.05
_L2_PENALTY = 0.01
_TOLERANCE = 1e-7


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    A single vote carries no information about its labeler's accuracy, so only patterns with
    multiple votes are used.
    """
    has_vote = votes != 0
    counts = counts * (has_vote.sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        soft_labels = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            has_vote * np.where(votes > 0, soft_labels, 1 - soft_labels)
        )
        updated = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ has_vote + _PRIOR_VOTES
        )
        updated = updated.clip(*_RELIABILITY_RANGE)
        if np.abs(updated - reliabilities).max() < _TOLERANCE:
            return updated
        reliabilities = updated


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each pattern is positive, assuming independent labeler errors."""
    probabilities = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
    return np.where(votes.any(axis=1), probabilities, _ABSTAIN_PROBABILITY)


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using Newton's method with backtracking."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - soft_labels * log_odds)
        return cross_entropy + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        predictions = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predictions - soft_labels)) + _L2_PENALTY * weights
        )
        hessian = features.T * (counts * predictions * (1 - predictions)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights - step) >= (1 - _TOLERANCE) * loss(weights):
            return weights - step
        weights -= step


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
