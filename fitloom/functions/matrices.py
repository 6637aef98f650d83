"""Conversions between Arrow list columns and NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_native_dtype_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix, preserving the dtype."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return to_native_dtype_matrix(vectors).astype(np.float64)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def mask_to_index_lists(mask: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true values in each row of a boolean matrix."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


def split_into_chunks(matrix: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    """Split a matrix into views of at most `chunk_size` rows to limit downstream memory use."""
    chunk_size = max(1, chunk_size)
    return [
        matrix[start : start + chunk_size]
        for start in range(0, len(matrix), chunk_size)
    ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows using one matrix product."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_distances, 0, out=sq_distances)
