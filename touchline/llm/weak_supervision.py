"""Weak supervision from labeler votes instead of true labels (Dawid and Skene, 1979; Ratner et al., 2016).

Votes are 1, -1, or 0 to abstain. Each labeler's accuracy is estimated from agreement on overlapping votes.
"""

from __future__ import annotations

import numpy as np

# The prior on labeler accuracy is equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Assume labelers beat chance. They are never fully independent, so agreement cannot imply perfect accuracy.
_ACCURACY_RANGE = (0.55, 0.98)
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000

_STEPS = 400
_SHRINKAGE = 0.3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def vote_weights(accuracies: np.ndarray) -> np.ndarray:
    """Return the log-odds contribution of each labeler's vote."""
    return np.log(accuracies / (1 - accuracies))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization over vote patterns and their counts."""
    # Ignore single-vote patterns: they carry no information about accuracy and only slow convergence.
    counts = counts * (np.count_nonzero(patterns, axis=1) > 1)
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(patterns @ vote_weights(accuracies))
        expected_correct = (counts * posterior) @ (patterns > 0) + (
            counts * (1 - posterior)
        ) @ (patterns < 0)
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (patterns != 0) + _PRIOR_VOTES
        )
        prev_accuracies = accuracies
        accuracies = np.clip(estimate, *_ACCURACY_RANGE)
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            return accuracies
    raise ArithmeticError("The labelers' accuracies did not settle")


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights on a sparse COO matrix, with probabilities as `targets`.

    Weights are L2-regularized towards `start`. A feature that appears in no row keeps its `start` value.
    """
    # Scaling steps by this upper bound on the curvature prevents overshooting.
    row_norms = np.bincount(rows, np.abs(values), len(targets))
    curvature = (
        np.bincount(features, np.abs(values) * row_norms[rows], len(start)) / 4
        + _SHRINKAGE
    )
    weights = lookahead = start
    for step in range(_STEPS):
        errors = (
            sigmoid(np.bincount(rows, values * lookahead[features], len(targets)))
            - targets
        )
        gradient = np.bincount(
            features, values * errors[rows], len(start)
        ) + _SHRINKAGE * (lookahead - start)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
