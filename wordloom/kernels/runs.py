"""Pack runs of already ordered tokens into arrays, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack_runs(tokens: pa.RecordBatch, keys: Sequence[str], longest: int) -> dict:
    """Return one row per run of consecutive positions with the same ``keys``.

    Each row holds the keys, the run's first ``position``, and every other column as a list.
    """
    continues_run = np.diff(np.asarray(tokens["position"])) == 1
    for key in keys:
        codes = np.asarray(
            pc.dictionary_encode(tokens[key], null_encoding="encode").indices
        )
        continues_run &= codes[1:] == codes[:-1]
    continues_run[longest - 1 :: longest] = False
    offsets = np.flatnonzero(np.concatenate([[True], ~continues_run, [True]])).astype(
        np.int32
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, tokens[name])
        for name in tokens.column_names
    }
    return list_columns | {
        name: tokens[name].take(offsets[:-1]) for name in (*keys, "position")
    }


def join_runs(pieces: pa.RecordBatch, keys: Sequence[str], longest: int) -> dict:
    """Repack ordered runs, merging those that are contiguous."""
    list_column_names = [
        name for name in pieces.column_names if name not in (*keys, "position")
    ]
    row_indices, positions = get_list_positions(pieces[list_column_names[0]])
    tokens = {name: pieces[name].flatten() for name in list_column_names}
    tokens |= {key: pieces[key].take(row_indices) for key in keys}
    tokens["position"] = np.asarray(pieces["position"])[row_indices] + positions
    return pack_runs(pa.record_batch(tokens), keys, longest)


def get_list_positions(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row of each element of a list column."""
    lengths = np.asarray(list_array.value_lengths())
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )
