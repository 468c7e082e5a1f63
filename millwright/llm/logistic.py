"""Logistic regression on a small sparse matrix. A chain needs many fits, each too small to justify a Spark job."""

from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10


class Entries(NamedTuple):
    """The non-zero entries of a sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Entries"]) -> "Entries":
        """Concatenate the entries of all parts."""
        return cls(*map(np.concatenate, zip(*parts)))

    def where(self, mask: np.ndarray) -> "Entries":
        """Return the entries selected by `mask`."""
        return Entries(self.row[mask], self.column[mask], self.value[mask])

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.row, self.value * weights[self.column], minlength=n_rows
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: Entries,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalties: np.ndarray,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising the sample-weighted log loss plus a per-feature L2 penalty."""

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights, len(labels))
        errors = sample_weights * (sigmoid(logits) - labels)
        gradient = np.bincount(
            features.column,
            features.value * errors[features.row],
            minlength=len(weights),
        )
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return loss + l2_penalties @ weights**2 / 2, gradient + l2_penalties * weights

    weights, history = np.zeros(len(l2_penalties)), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = compute_loss_and_gradient(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_compute_lbfgs_step(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        weights += step
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return weights


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - gradient_diff @ direction / (step @ gradient_diff))
    return direction
