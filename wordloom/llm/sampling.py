"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import keyed_uniform


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest hashes of the unique column ``key``.

    A pre-filter keeps about twice that many rows, so the data shuffled to a single task does not
    grow with the table.
    """
    sample_score = keyed_uniform(F.lit("sample"), key)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(sample_score < fraction).orderBy(sample_score, key).limit(limit)
