"""Conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of elements in a kernel's temporary matrix.
MAX_TEMP_ELEMENTS = 2**20


def table_to_columns(table: pa.Table | pa.RecordBatch) -> dict:
    """Return a table's columns keyed by name, for passing them through unchanged."""
    return dict(zip(table.column_names, table.columns))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def scatter_matrix(batch: pa.RecordBatch) -> dict:
    """Sum the outer products of a batch's single vector column, with one record per ``row``."""
    vectors = as_matrix(batch.column(0))
    return {
        "row": np.arange(vectors.shape[1]),
        "sums": as_list_array(vectors.T @ vectors),
    }


def row_slices(
    n_rows: int, n_cols: int, max_elements: int = MAX_TEMP_ELEMENTS
) -> list[slice]:
    """Split a matrix's rows into consecutive slices of at most about ``max_elements`` elements."""
    step = max(max_elements // n_cols, 1)
    return [slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step)]


def group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct integer in ascending order, with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return list(zip(distinct.tolist(), np.split(order, starts[1:])))
