"""Ragged arrays backed by a flat buffer, for vectorized batch processing without Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Temporary arrays use about 30 times as much memory.
BATCH_BYTES = 2**21

_CACHE_BLOCK = 2**15
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Variable-length rows, where row ``k`` is ``values[offsets[k]:offsets[k + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, rows: pa.Array | list[bytes], dtype: str = "u1") -> Ragged:
        """Reinterpret non-null string or binary values as rows of ``dtype`` elements."""
        rows = pa.array(rows, pa.large_binary())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def gather(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Ragged:
        """Copy the given ranges of ``values`` into a new array, one row per range."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def slices_by_weight(weights: np.ndarray, budget: int) -> list[slice]:
    """Return consecutive slices, each exceeding ``budget`` by less than its last weight, if at all."""
    bounds = [
        *find_run_starts(lengths_to_offsets(weights)[:-1] // budget).tolist(),
        len(weights),
    ]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``BATCH_BYTES`` of text in ``column``."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[column]))
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, BATCH_BYTES)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    for _ in range(2):
        values = values * _ODD
        values ^= values >> np.uint64(32)
    return values


def rolling_hashes(data: np.ndarray, width: int, least_of: int = 1) -> np.ndarray:
    """Compute a 64-bit rolling hash of every ``width``-byte window.

    If ``least_of`` is greater than 1, return the sliding minimum of that many consecutive hashes.
    """
    lookahead = width + least_of - 2
    hashes = np.empty(max(len(data) - lookahead, 0), np.uint64)
    for start in range(0, len(hashes), _CACHE_BLOCK):
        block = data[start : start + _CACHE_BLOCK + lookahead].astype(np.uint64)
        block = mix64(
            _sliding_reduce(
                block, width, lambda a, b, shift: a * _hash_base_power(shift) + b
            )
        )
        hashes[start : start + _CACHE_BLOCK] = _sliding_reduce(
            block, least_of, lambda a, b, _: np.minimum(a, b)
        )
    return hashes


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], shift)
        current_width += shift
    return values


def _hash_base_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_ODD), exponent, 2**64))
