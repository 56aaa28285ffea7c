"""Vectorised helpers for Arrow batches that avoid creating a Python object per row."""

import numpy as np
import pyarrow as pa


def split_by_key(table: pa.Table, key: str) -> dict[str, pa.Table]:
    """Split `table` into one table per distinct value of the `key` column."""
    sorted_table = table.sort_by(key)
    counts = sorted_table[key].value_counts().to_pylist()
    offsets = np.cumsum([0, *(entry["counts"] for entry in counts)])
    return {
        entry["values"]: sorted_table.slice(offset, entry["counts"])
        for entry, offset in zip(counts, offsets)
    }


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of `to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def vector(column: pa.ChunkedArray, row_index: int = 0) -> np.ndarray:
    """Return one row of a list column as a NumPy array."""
    return column[row_index].values.to_numpy(zero_copy_only=False)
