"""Logistic regression with sparse, non-negative weights, for a sample of bounded size.

Spark ML's implementation cannot combine coefficient bounds with an L1 penalty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillstar.llm.batches import lengths_to_offsets

_L2_PENALTY = 0.02
_MAX_ITERATIONS = 200
_TOLERANCE = 0.005


class TrainingExamples(NamedTuple):
    """A sparse COO matrix of ``signs`` (1 or -1), with a label and sample weight for each row.

    ``importance`` holds the sample weights. The intercept applies only to the first
    ``with_intercept`` rows.
    """

    rows: np.ndarray
    columns: np.ndarray
    signs: np.ndarray
    labels: np.ndarray
    importance: np.ndarray
    with_intercept: int


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_weights(
    examples: TrainingExamples, prior_weights: np.ndarray, l1_penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the regularized log loss.

    Each weight has its own L1 penalty and a small L2 penalty centred on its prior. Each coordinate
    descent pass takes a damped Newton step for every weight that is positive or has a negative
    gradient.
    """
    num_features = len(l1_penalties)
    linear_terms = l1_penalties - _L2_PENALTY * prior_weights
    order = np.argsort(examples.columns, kind="stable")
    offsets = lengths_to_offsets(np.bincount(examples.columns, minlength=num_features))
    labels = examples.labels
    sample_weights = examples.importance
    intercept = 0.0
    weights = np.zeros(num_features)
    log_odds = np.zeros(len(labels))

    def take_newton_step(
        rows: np.ndarray,
        signs: np.ndarray,
        value: float,
        linear_term: float,
        lower_bound: float,
    ) -> float:
        probs = sigmoid(log_odds[rows])
        gradient = (
            (sample_weights[rows] * (probs - labels[rows])) @ signs
            + _L2_PENALTY * value
            + linear_term
        )
        hessian = sample_weights[rows] @ (probs * (1 - probs)) + _L2_PENALTY
        step = max(min(-gradient / hessian, 1.0), -1.0, lower_bound - value)
        log_odds[rows] += step * signs
        return step

    intercept_rows = np.arange(examples.with_intercept)
    for _ in range(_MAX_ITERATIONS):
        steps = [
            take_newton_step(
                intercept_rows, np.ones(len(intercept_rows)), intercept, 0.0, -np.inf
            )
        ]
        intercept += steps[0]
        residuals = (sample_weights * (sigmoid(log_odds) - labels))[
            examples.rows
        ] * examples.signs
        should_increase = (
            np.bincount(examples.columns, residuals, num_features) < -linear_terms
        )
        for column in np.flatnonzero(should_increase | (weights > 0)):
            entries = order[offsets[column] : offsets[column + 1]]
            rows, signs = examples.rows[entries], examples.signs[entries]
            steps.append(
                take_newton_step(
                    rows, signs, weights[column], linear_terms[column], 0.0
                )
            )
            weights[column] += steps[-1]
        if max(map(abs, steps)) < _TOLERANCE:
            break
    return float(intercept), weights
