"""Conversions between NumPy matrices and the Arrow list arrays used for Spark array columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, num_cols: int) -> np.ndarray:
    """Convert Arrow lists to matrix rows. Every list must contain ``num_cols`` values."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), num_cols)


def flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the zero-based offsets that delimit each list."""
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]
