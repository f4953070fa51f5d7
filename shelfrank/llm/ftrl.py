"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfrank.functions.draws import DEFAULT_SEED

# A sparse training example: (distinct feature indices, feature values, class index).
Example = tuple[np.ndarray, np.ndarray, int]

_TEMPERATURE_GRID = np.geomspace(0.02, 20, 301)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic net regularization.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``. As in the paper, ``n`` is
    the sum of squared gradients and ``z`` is the linear accumulator.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2
    seed: int = DEFAULT_SEED

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Return weights of shape (n_features, n_classes), exactly zero where ``|z| <= l1``."""
        z, n = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                z_old, n_old = z[features], n[features]
                weights = self._weights(z_old, n_old)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                n[features] = n_new = n_old + gradient**2
                sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
                z[features] = z_old + gradient - sigma * weights
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes held-out log loss (Guo et al., 2017); 1 if no data.

    Labels are smoothed with a pseudo-count of one error, as in Platt scaling, so that a perfectly
    classified sample does not push every score to 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    n_classes = logits.shape[1]
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    return float(
        min(_TEMPERATURE_GRID, key=lambda t: -np.sum(targets * log_softmax(logits / t)))
    )
