"""L2-regularized (ridge) logistic regression for a bounded, in-memory sample."""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 30
TOLERANCE = 1e-3
ROWS_PER_BATCH = 1024


class LogisticModel(NamedTuple):
    """A linear model of the log odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives each row the same result regardless of batching.
        return (features * self.weights).sum(axis=1) + self.bias

    def loss(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the sum of squared errors, smoothed by 0.25 (one 50/50 guess) so near-perfect models score alike."""
        return float(((sigmoid(self.log_odds(features)) - labels) ** 2).sum() + 0.25)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    initial_model: LogisticModel | None = None,
) -> LogisticModel:
    """Fit a model using Newton's method with backtracking line search. Targets may be soft labels in [0, 1]."""
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)
    theta = (
        np.zeros(len(penalty)) if initial_model is None else np.append(*initial_model)
    )

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (features @ params[:-1].astype(features.dtype)).astype(float) + params[
            -1
        ]
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty @ params**2 / 2, sigmoid(logits)

    loss, probs = evaluate(theta)
    for _ in range(MAX_ITERATIONS):
        errors = probs - targets
        gradient = (
            np.append(errors.astype(features.dtype) @ features, errors.sum())
            + penalty * theta
        )
        step = np.linalg.solve(
            _compute_hessian(features, probs) + np.diag(penalty), gradient
        )
        while (
            gradient @ step > TOLERANCE and (trial := evaluate(theta - step))[0] >= loss
        ):
            step /= 2
        if gradient @ step <= TOLERANCE:
            break
        theta, (loss, probs) = theta - step, trial
    return LogisticModel(theta[:-1].astype(features.dtype), float(theta[-1]))


def _compute_hessian(features: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Compute the Hessian of the loss in batches to avoid copying the full feature matrix."""
    hessian = np.zeros((features.shape[1] + 1,) * 2)
    std_devs = np.sqrt(probs * (1 - probs)).astype(features.dtype)[:, None]
    for start in range(0, len(features), ROWS_PER_BATCH):
        rows = slice(start, start + ROWS_PER_BATCH)
        scaled = np.hstack([features[rows] * std_devs[rows], std_devs[rows]])
        hessian += scaled.T @ scaled
    return hessian


def calibrate(logits: np.ndarray, labels: np.ndarray, ridge: float) -> LogisticModel:
    """Fit Platt scaling to one or more score columns. Smoothed targets prevent overconfidence on small samples."""
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    return fit_logistic(logits.astype(float), targets, ridge)
