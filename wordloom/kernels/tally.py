"""Sort-based counting of integer keys, with partial counts packed into payloads for the shuffle.

A key is ``cell * n_kinds + kind``. A cell's remainder modulo the number of buckets can be recovered
from its bucket and quotient, so a payload stores only the quotients, sorted and delta-encoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.kernels.arrays import group_indices_by_value
from wordloom.kernels.runs import get_list_positions

# Ids per chunk, small enough to fit in a CPU core's cache.
_CHUNK_SIZE = 2**15


def generate_pair_keys(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    min_id: int,
    id_span: int,
    ordered: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a ``key`` per co-occurring pair of distinct ids, with the anchor's ``by`` columns."""
    for segments in _split_segment_batches(batches):
        rows, positions = get_list_positions(segments["stretch"])
        values = segments["stretch"].flatten().cast(pa.int64())
        ids = np.asarray(pc.subtract(values, min_id).fill_null(-1))
        anchor_indices = np.flatnonzero(
            (positions < np.asarray(segments["n_anchors"])[rows]) & (ids >= 0)
        )
        rows, positions, anchor_ids = (
            rows[anchor_indices],
            positions[anchor_indices],
            ids[anchor_indices],
        )
        remaining = (
            np.asarray(segments["stretch"].value_lengths())[rows] - positions - 1
        )
        window_sizes = np.minimum(remaining, np.asarray(segments["reach"])[rows])
        group_columns = {
            name: segments[name].values.take(
                np.asarray(segments[name].offsets)[rows] + positions
            )
            for name in by
        }
        for distance in range(1, window_sizes.max(initial=0) + 1):
            first = anchor_ids
            second = ids.take(anchor_indices + distance, mode="clip")
            pair_indices = np.flatnonzero(
                (distance <= window_sizes) & (second >= 0) & (first != second)
            )
            if not ordered:
                first, second = np.maximum(first, second), np.minimum(first, second)
            yield pa.record_batch(
                group_columns | {"key": first * id_span + second}
            ).take(pair_indices)


def pack_counts(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    n_buckets: int,
    n_kinds: int,
    chunk: int,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``chunk`` keys at a time into one ``payload`` per ``by`` group and ``bucket``.

    Each row counts once, or is weighted by ``_amount`` if that column is present.
    """
    for rows in _rebatch(batches, chunk):
        for group in _split_by_group(rows, by):
            payloads = _build_bucket_payloads(*_count(group), n_buckets, n_kinds)
            yield pa.record_batch(
                _repeat_group_keys(group, by, len(payloads["bucket"])) | payloads
            )


def merge_counts(
    parcels: pa.Table,
    by: Sequence[str],
    n_buckets: int,
    weights: Mapping[str, Sequence[int]],
) -> dict:
    """Merge a bucket's partial counts into weighted sums over kinds, per ``by`` and ``cell``."""
    n_kinds = len(next(iter(weights.values())))
    merged = []
    for group in _split_by_group(parcels, by):
        partial_counts = map(
            _decode_counts, group["payload"], group["size"].to_pylist()
        )
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        (quotients, kinds), counts = np.divmod(keys[order], n_kinds), counts[order]
        starts = np.flatnonzero(np.diff(quotients, prepend=-1))
        quotients = quotients[starts]
        remainders = (group["bucket"][0].as_py() - _hash_values(quotients)) % n_buckets
        cells = _repeat_group_keys(group, by, len(starts)) | {
            "cell": quotients * n_buckets + remainders
        }
        for name, weight in weights.items():
            cells[name] = np.add.reduceat(counts * np.asarray(weight)[kinds], starts)
        merged.append(cells)
    return {
        name: pa.chunked_array([cells[name] for cells in merged]) for name in merged[0]
    }


def _count(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = rows["key"].to_numpy()
    if "_amount" not in rows.column_names:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(
        rows["_amount"].to_numpy()[order], starts
    )


def _build_bucket_payloads(
    keys: np.ndarray, counts: np.ndarray, n_buckets: int, n_kinds: int
) -> dict:
    cells = keys // n_kinds
    quotients = cells // n_buckets
    buckets = ((cells + _hash_values(quotients)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    keys -= (cells - quotients) * n_kinds
    bucket_ids, bucket_indices = zip(*group_indices_by_value(buckets))
    return {
        "bucket": pa.array(bucket_ids, pa.int32()),
        "size": pa.array(map(len, bucket_indices), pa.int32()),
        "payload": pa.array(
            [_encode_counts(keys[idx], counts[idx]) for idx in bucket_indices],
            pa.binary(),
        ),
    }


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    # Group bytes by significance (byte-stream split) so the many zero bytes compress well.
    values = np.concatenate([np.diff(keys, prepend=0), counts], dtype="<i8")
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.copy().data, "zstd", asbytes=True
    )


def _decode_counts(
    payload: pa.BinaryScalar, size: int
) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(payload.as_buffer(), 16 * size, "zstd"), np.uint8
    )
    deltas, counts = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(2, -1)
    return np.cumsum(deltas), counts


def _hash_values(values: np.ndarray) -> np.ndarray:
    hashes = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(33)).view(np.int64)


def _split_segment_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = np.cumsum(np.asarray(batch["stretch"].value_lengths()))
        for _, rows in group_indices_by_value(end_offsets // _CHUNK_SIZE):
            yield batch.slice(rows[0], len(rows))


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= size:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


def _split_by_group(rows: pa.Table, by: Sequence[str]) -> Iterator[pa.Table]:
    if not by:
        yield rows
        return
    codes = pc.dictionary_encode(
        rows[by[0]].combine_chunks(), null_encoding="encode"
    ).indices
    for _, indices in group_indices_by_value(codes.to_numpy()):
        yield from _split_by_group(rows.take(indices), by[1:])


def _repeat_group_keys(group: pa.Table, by: Sequence[str], n_rows: int) -> dict:
    return {name: pa.repeat(group[name][0], n_rows) for name in by}
