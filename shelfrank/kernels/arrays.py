"""Conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target element count for a kernel's temporary matrices, small enough to fit in the CPU cache.
WORKING_ELEMENTS = 1 << 17
# Maximum number of elements to copy when combining a multi-chunk column into a single matrix.
COPIED_ELEMENTS = 1 << 24


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element."""
    return (
        np.repeat(np.arange(len(lists)), list_lengths(lists)),
        pc.list_flatten(lists).to_numpy(),
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``width``."""
    lengths = list_lengths(lists)
    values = pc.list_flatten(lists).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    if lengths.max() > width:
        values = values[positions_in_runs(lengths) < width]
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def make_row_reader(
    lists: pa.ChunkedArray, width: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that copies rows of the :func:`to_matrix` result by index.

    Large columns are read chunk by chunk to avoid copying them into a single matrix.
    """
    if lists.num_chunks == 1 or len(lists) * width <= COPIED_ELEMENTS:
        return partial(np.take, to_matrix(lists, width), axis=0)
    matrices = [to_matrix(chunk, width) for chunk in lists.chunks]
    offsets = np.cumsum([0, *map(len, matrices)])

    def read_rows(indices: np.ndarray) -> np.ndarray:
        order = np.argsort(indices, axis=None)
        sorted_indices = indices.ravel()[order]
        result = np.empty((indices.size, width))
        bounds = np.searchsorted(sorted_indices, offsets)
        for matrix, offset, span in zip(
            matrices, offsets, map(slice, bounds, bounds[1:])
        ):
            result[order[span]] = matrix[sorted_indices[span] - offset]
        return result.reshape(*indices.shape, width)

    return read_rows


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflowing on large values. All-zero rows become NaN."""
    with np.errstate(invalid="ignore"):
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def row_chunks(num_rows: int, elements_per_row: int) -> list[slice]:
    """Split rows into consecutive slices sized for ``WORKING_ELEMENTS``, at least one row each."""
    chunk_size = max(1, WORKING_ELEMENTS // max(elements_per_row, 1))
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
