"""Misra-Gries frequent-items (heavy hitters) summary with batched updates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_BATCHES_PER_UPDATE = 32


def summarize_frequent_keys(
    batches: Iterable[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize a partition of ``n`` keys as at most ``n_counters`` rows of ``key`` and ``count``.

    Counts are never overestimated, and are underestimated by at most ``n / (n_counters + 1)``. An
    extra row with a null key holds the total of all decrements, so the counts sum to ``n``.
    """
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    total_count = 0
    batches = iter(batches)
    while key_arrays := [
        batch["key"].to_numpy() for batch in islice(batches, _BATCHES_PER_UPDATE)
    ]:
        new_keys, new_counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        total_count += int(new_counts.sum())
        keys, key_indices = np.unique(
            np.concatenate([keys, new_keys]), return_inverse=True
        )
        counts = np.bincount(key_indices, np.concatenate([counts, new_counts])).astype(
            np.int64
        )
        if len(keys) > n_counters:
            counts -= np.partition(counts, -n_counters - 1)[-n_counters - 1]
            keys = keys[counts > 0]
            counts = counts[counts > 0]
    yield pa.record_batch(
        {
            "key": pa.array([*keys.tolist(), None], pa.int64()),
            "count": np.append(counts, total_count - counts.sum()),
        }
    )
