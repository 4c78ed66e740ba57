"""Residuals and gradients for one tile of the co-occurrence matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.kernels.arrays import (
    as_matrix,
    as_list_array,
    table_to_columns,
    group_indices_by_value,
    row_slices,
)

# Values per chunk, small enough to fit in a CPU core's cache.
_CHUNK_SIZE = 2**15


class TileCells(NamedTuple):
    """The cells of one tile. ``left`` and ``right`` index into the tile's vectors and biases."""

    left: np.ndarray
    right: np.ndarray
    weight: np.ndarray
    log_x: np.ndarray


def compute_residuals(
    cells: TileCells, vectors: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Return each cell's residual: the dot product plus both biases, minus the log count."""
    dot_products = np.empty(len(cells.left))
    for chunk in row_slices(len(dot_products), vectors.shape[1], _CHUNK_SIZE):
        vector_pair = vectors.take(cells.left[chunk], axis=0), vectors.take(
            cells.right[chunk], axis=0
        )
        dot_products[chunk] = np.einsum("ck,ck->c", *vector_pair)
    return dot_products + biases[cells.left] + biases[cells.right] - cells.log_x


def sum_per_word(
    cells: TileCells, values: np.ndarray | None, n_words: int
) -> np.ndarray:
    """Sum ``values`` over each word's cells, or count the cells if ``values`` is None."""
    return np.bincount(cells.left, values, n_words) + np.bincount(
        cells.right, values, n_words
    )


def compute_vector_gradients(
    cells: TileCells, weighted_residuals: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """For each word, sum the weighted residual times the context word's vector over its cells."""
    word_indices = np.concatenate([cells.left, cells.right], dtype=np.int64)
    # Stable sort by word using packed (word, position) keys; several times faster than argsort.
    order = np.sort(word_indices << 32 | np.arange(len(word_indices))) & 0xFFFFFFFF
    context_indices = np.concatenate([cells.right, cells.left])[order]
    weighted_residuals = np.tile(weighted_residuals, 2)[order]
    degrees = np.bincount(word_indices, minlength=len(vectors))
    starts = np.cumsum(degrees) - degrees
    gradients = np.zeros_like(vectors)
    # Words with the same cell count form a dense block, so one einsum handles them together.
    for degree, words in group_indices_by_value(degrees):
        for chunk in row_slices(
            len(words), max(degree, 1) * vectors.shape[1], _CHUNK_SIZE
        ):
            idx = starts[words[chunk], None] + np.arange(degree)
            context_vectors = vectors.take(context_indices[idx], axis=0)
            gradients[words[chunk]] = np.einsum(
                "wc,wck->wk", weighted_residuals[idx], context_vectors
            )
    return gradients


def score_tile(rows: pa.Table, words: pa.Table) -> dict | None:
    """Return the cells whose two words are both in ``words``, with a ``residual`` column added."""
    rows, cells = _index_cells(rows, words)
    if not len(rows):
        return None
    residual = compute_residuals(
        cells, as_matrix(words["vector"]), words["bias"].to_numpy()
    )
    return table_to_columns(rows) | {"residual": residual}


def compute_tile_cost(rows: pa.Table, records: pa.Table) -> dict:
    """Return the tile's count of valid ``cells`` and their total ``loss`` for each ``run_name``."""
    totals = {"run_name": pc.unique(records["run_name"]), "cells": [], "loss": []}
    for run_name in totals["run_name"]:
        words = records.filter(pc.equal(records["run_name"], run_name))
        _, cells = _index_cells(rows, words)
        residual = compute_residuals(
            cells, as_matrix(words["vector"]), words["bias"].to_numpy()
        )
        totals["cells"].append(len(residual))
        totals["loss"].append(np.sum(cells.weight * residual**2))
    return totals


def sum_tile(rows: pa.Table, words: pa.Table) -> dict | None:
    """Return each word's valid cell count ``n`` (possibly 0), ``grad`` and ``grad_bias``."""
    rows, cells = _index_cells(rows, words)
    if not len(rows):
        return None
    vectors = as_matrix(words["vector"])
    weighted_residuals = cells.weight * compute_residuals(
        cells, vectors, words["bias"].to_numpy()
    )
    return {
        "word_id": words["word_id"],
        "n": sum_per_word(cells, None, len(words)),
        "grad": as_list_array(
            compute_vector_gradients(cells, weighted_residuals, vectors)
        ),
        "grad_bias": sum_per_word(cells, weighted_residuals, len(words)),
    }


def _index_cells(rows: pa.Table, words: pa.Table) -> tuple[pa.Table, TileCells]:
    word_ids = words["word_id"].combine_chunks()
    rows = rows.append_column("left", pc.index_in(rows["i"], word_ids))
    rows = rows.append_column("right", pc.index_in(rows["j"], word_ids)).drop_null()
    return rows, TileCells(*(rows[name].to_numpy() for name in TileCells._fields))
