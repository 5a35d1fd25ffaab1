"""Logistic regression models, fitted on a bounded sample of labelled rows and applied as column expressions."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, zip_with

_MAX_STEPS = 100
_ROW_BATCH_SIZE = 2048


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression using Newton's method with step halving.

    Return one weight per feature, followed by the intercept. ``ridge`` is the L2 penalty that shrinks the
    weights towards ``prior`` (zero by default), keeping them finite for empty, single-class or separable data.
    """
    prior = (
        np.zeros(features.shape[1] + 1) if prior is None else np.asarray(prior, float)
    )

    def iter_batches(
        weights: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(features), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            design = np.column_stack([features[rows], np.ones(len(labels[rows]))])
            yield design, design @ weights, labels[rows]

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = sum(
            np.sum(np.logaddexp(0, log_odds) - y * log_odds)
            for _, log_odds, y in iter_batches(weights)
        )
        return log_loss + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_STEPS):
        gradient = ridge * (weights - prior)
        hessian = ridge * np.eye(len(prior))
        for design, log_odds, y in iter_batches(weights):
            probs = sigmoid(log_odds)
            gradient += design.T @ (probs - y)
            hessian += design.T * (probs * (1 - probs)) @ design
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def predict_log_odds(features: Column, weights: np.ndarray) -> Column:
    """Return the log-odds predicted by ``weights`` for an array column of features."""
    terms = zip_with(features, lit(weights[:-1]), lambda value, weight: value * weight)
    return aggregate(terms, lit(float(weights[-1])), lambda acc, term: acc + term)


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert a column of log-odds to probabilities."""
    return 1 / (1 + exp(-log_odds))
