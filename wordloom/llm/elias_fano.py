"""Elias-Fano encoding of sorted integers (Elias, 1974; Fano, 1971).

Each value takes about ``2 + log2(max_value / count)`` bits. The low bits are bit-packed. The high
bits are stored in unary: value ``k`` sets bit ``high + k`` of a bit vector, so finding the ``k``-th
set bit (a *select* query) recovers them. A directory with one 32-bit cumulative count per 512 bits
locates the block containing that bit, and popcounts over the block's eight words locate the bit.

Binary layout, little-endian: count, number of low bits and number of blocks (32 bits each), the
directory, the bit vector, and the low bits.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<III"
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**31 unsigned 64-bit values, which must be in non-decreasing order."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("values must be in non-decreasing order")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    n_blocks = ((max_value >> width) + count) // _BLOCK_BITS + 1
    unary = np.zeros(n_blocks * _BLOCK_BITS, bool)
    unary[(values >> np.uint64(width)).astype(np.int64) + np.arange(count)] = True
    directory = np.cumsum(unary.reshape(n_blocks, -1).sum(axis=1)).astype("<u4")
    bits = [
        np.packbits(part, bitorder="little")
        for part in (unary, _unpack_bits(values)[:, :width])
    ]
    header = struct.pack(_HEADER_FORMAT, count, width, n_blocks)
    return header + b"".join(part.tobytes() for part in (directory, *bits))


class EliasFano:
    """Random-access reader for a sequence encoded in the first ``n_bytes`` of a buffer."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, self._width, n_blocks = struct.unpack_from(_HEADER_FORMAT, buffer)
        low_bytes = (self._count * self._width + 7) // 8
        sizes = [
            struct.calcsize(_HEADER_FORMAT),
            4 * n_blocks,
            8 * _BLOCK_WORDS * n_blocks,
            low_bytes,
        ]
        self.n_bytes = sum(sizes)
        encoded = np.frombuffer(buffer, np.uint8, self.n_bytes)
        _, directory, unary, self._low = np.split(encoded, np.cumsum(sizes)[:-1])
        self._ones_through = directory.view("<u4")
        self._blocks = unary.view("<u8").reshape(n_blocks, _BLOCK_WORDS)

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray | list[int]) -> np.ndarray:
        """Return the values at the given zero-based indices without decoding the rest."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"there are only {self._count} values")
        values = (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self._width
        )
        for bit in range(self._width):
            pos = indices * self._width + bit
            values |= (self._low[pos >> 3] >> (pos & 7) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the bit vector positions of the set bits with the given zero-based ranks."""
        rows = np.arange(len(ranks))
        block_idx = np.searchsorted(
            self._ones_through, ranks.astype(np.uint32), "right"
        )
        words = self._blocks[block_idx]
        popcounts = np.bitwise_count(words)
        cum_popcounts = np.cumsum(popcounts, axis=1, dtype=np.int64)
        ranks = ranks - (self._ones_through[block_idx] - cum_popcounts[:, -1])
        word_idx = (cum_popcounts <= ranks[:, None]).sum(axis=1)
        ranks = ranks - (cum_popcounts - popcounts)[rows, word_idx]
        cum_bits = np.cumsum(
            _unpack_bits(words[rows, word_idx]), axis=1, dtype=np.uint8
        )
        return (
            block_idx * _BLOCK_BITS
            + word_idx * 64
            + (cum_bits <= ranks[:, None]).sum(axis=1)
        )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
