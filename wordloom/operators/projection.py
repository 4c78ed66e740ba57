"""PCA projection of unit word vectors onto their first two principal components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import nine_decimals
from wordloom.functions.vectors import dot, vector_sum
from wordloom.kernels.arrays import scatter_matrix
from wordloom.operators.search import UnitVectors
from wordloom.plans.tiles import apply_to_batches
from wordloom.settings import VECTOR_SIZE, require

# Variance below this threshold is floating-point noise and is treated as zero.
_VARIANCE_EPSILON = 1e-24


def word_map(unit_vectors: UnitVectors, size: int = VECTOR_SIZE) -> DataFrame:
    """Return each word's ``x`` and ``y``, and the ``explained`` variance ratio of the two axes.

    Each axis is oriented so that its largest-magnitude component is positive. If all unit vectors
    are equal, they project to the origin and ``explained`` is null. Only a ``size`` by ``size``
    matrix is collected to the driver.
    """
    require(size >= 2, "a map needs vectors of at least 2 components")
    [total] = unit_vectors.words.select(vector_sum("unit", size)).first()
    mean = (
        np.array(total) / unit_vectors.count if unit_vectors.count else np.zeros(size)
    )
    deviation = F.zip_with("unit", _vector_literal(mean), lambda a, b: a - b)
    centred = unit_vectors.words.withColumn("unit", deviation)
    scatter = _compute_scatter_matrix(centred, size)
    axes, explained = np.zeros((2, size)), None
    if scatter.trace() > _VARIANCE_EPSILON * unit_vectors.count:
        # Round so that the summation order cannot affect the choice between tied axes.
        eigenvalues, eigenvectors = np.linalg.eigh(
            (scatter / scatter.trace()).round(14) + 0.0
        )
        axes, explained = eigenvectors.T[:-3:-1], float(eigenvalues[-2:].sum())
        axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    with_axes = centred.withColumns(
        {"x_axis": _vector_literal(axes[0]), "y_axis": _vector_literal(axes[1])}
    )
    return with_axes.select(
        "word_id",
        "word",
        *(nine_decimals(dot("unit", f"{name}_axis")).alias(name) for name in "xy"),
        nine_decimals(F.lit(explained).cast("double")).alias("explained"),
    )


def _compute_scatter_matrix(centred: DataFrame, size: int) -> np.ndarray:
    partial_sums = apply_to_batches(
        centred.select("unit"), scatter_matrix, "row int, sums array<double>"
    )
    scatter = np.zeros((size, size))
    for row_index, sums in (
        partial_sums.groupBy("row").agg(vector_sum("sums", size)).collect()
    ):
        scatter[row_index] = sums
    return scatter


def _vector_literal(vector: np.ndarray) -> Column:
    return F.lit(vector.tolist())
