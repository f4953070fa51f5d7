"""NumPy operations shared by the neural network models."""

from __future__ import annotations

import numpy as np
from numpy.random import Generator

_SELU_SCALE = 1.0507009874
_SELU_SCALED_ALPHA = 1.7580993408
_LEAKY_RELU_SLOPE = 0.01


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -z))


def _elu_negative_part(z: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(z, 0)) - 1


# Maps each name to (activation(z), derivative(z, y)), where y is the activation's output.
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0), lambda z, y: z > 0),
    "relu6": (lambda z: z.clip(0, 6), lambda z, y: (z > 0) & (z < 6)),
    "lrelu": (
        lambda z: np.maximum(z, _LEAKY_RELU_SLOPE * z),
        lambda z, y: np.maximum(np.sign(z), _LEAKY_RELU_SLOPE),
    ),
    "elu": (
        lambda z: np.maximum(z, 0) + _elu_negative_part(z),
        lambda z, y: np.minimum(y, 0) + 1,
    ),
    "selu": (
        lambda z: _SELU_SCALE * np.maximum(z, 0)
        + _SELU_SCALED_ALPHA * _elu_negative_part(z),
        lambda z, y: np.where(z > 0, _SELU_SCALE, y + _SELU_SCALED_ALPHA),
    ),
    "tanh": (np.tanh, lambda z, y: 1 - y * y),
    "swish": (lambda z: z * sigmoid(z), lambda z, y: y + sigmoid(z) * (1 - y)),
    "none": (lambda z: z, lambda z, y: 1),
}


def dropout_mask(
    inputs: np.ndarray, rate: float, rng: Generator | None
) -> np.ndarray | int:
    """Return an inverted dropout mask, or 1 if ``rng`` is None (inference) or ``rate`` is 0."""
    if rng is None or rate == 0:
        return 1
    return (rng.random(inputs.shape, np.float32) >= rate).astype(inputs.dtype) / (
        1 - rate
    )


def xavier_bound(fan_in: int, fan_out: int) -> float:
    """Return the bound for variance-preserving uniform initialization (Glorot and Bengio)."""
    return (6 / (fan_in + fan_out)) ** 0.5


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the vectors in ``values`` by row index, returning the unique indices and their sums."""
    unique_rows, inverse = np.unique(row_indices.ravel(), return_inverse=True)
    dim = values.shape[-1]
    flat_indices = (inverse[:, None] * dim + np.arange(dim)).ravel()
    return unique_rows, np.bincount(flat_indices, values.ravel()).reshape(
        -1, dim
    ).astype(values.dtype)


def fm_interaction_term(embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sum of pairwise field dot products and its gradient (Rendle, 2010)."""
    other_fields_sum = embeddings.sum(axis=1, keepdims=True) - embeddings
    return (other_fields_sum * embeddings).sum(axis=(1, 2)) / 2, other_fields_sum
