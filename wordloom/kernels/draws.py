"""Deterministic mini-batch sampling that works on both Spark columns and NumPy arrays.

Each cell has a fixed sample key, the hash of its two word ids. A sampler applies a random affine
map to the keys modulo a prime, so samples are pairwise independent and do not depend on
partitioning or row order.
"""

from __future__ import annotations

import random
from typing import NamedTuple, TypeVar

Keys = TypeVar("Keys")

PRIME = 2**31 - 1
SAMPLE_KEY_SQL = f"pmod(xxhash64(i, j), {PRIME})"


class BatchSampler(NamedTuple):
    """Affine hash parameters for one mini-batch. Keys that hash below ``bound`` are sampled."""

    multiplier: int
    offset: int
    bound: float


def create_batch_sampler(seed: int, fraction: float) -> BatchSampler:
    """Create a sampler that selects each cell with probability ``fraction``."""
    rng = random.Random(str(seed))
    return BatchSampler(rng.randrange(1, PRIME), rng.randrange(PRIME), fraction * PRIME)


def is_sampled(keys: Keys, sampler: BatchSampler) -> Keys:
    """Return whether each 64-bit key is in the mini-batch."""
    return (keys * sampler.multiplier + sampler.offset) % PRIME < sampler.bound
