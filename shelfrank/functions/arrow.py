"""Conversions between Arrow list columns and NumPy arrays inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D array, in row order."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def list_offsets(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each row's start offset in :func:`flatten_values`, followed by the total length."""
    lengths = (
        pc.list_value_length(list_array).fill_null(0).to_numpy(zero_copy_only=False)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element of :func:`flatten_values`."""
    return np.repeat(np.arange(len(list_array)), np.diff(list_offsets(list_array)))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a read-only matrix."""
    values = flatten_values(list_array)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def matrix_to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows to a binary column, which Spark transfers without decoding."""
    offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def bytes_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a column produced by :func:`matrix_to_bytes` into a read-only matrix."""
    values = np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype)
    return values.reshape(len(rows), len(values) // max(len(rows), 1))
