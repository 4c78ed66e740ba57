"""Arithmetic on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: str, size: int) -> Column:
    """Check whether a vector has exactly ``size`` elements, all finite. Never returns null."""
    # array_contains returns null, not false, if there is no match and an element is null.
    return F.expr(f"""
        coalesce(
            size({vector}) = {size}
            AND NOT array_contains({vector}, double('nan'))
            AND array_max({vector}) < double('inf')
            AND array_min({vector}) > double('-inf'),
            false)
    """)


def is_nonzero_vector(vector: str) -> Column:
    """Check whether a finite vector has at least one nonzero element."""
    return F.expr(f"array_max({vector}) > 0 OR array_min({vector}) < 0")


def unit_vector(vector: str) -> Column:
    """L2-normalize a finite vector, returning null for the zero vector.

    ``hypot`` computes the norm without squaring, which could overflow or underflow.
    """
    normalize_sql = (
        f"_length -> if(_length > 0, transform({vector}, _c -> _c / _length), NULL)"
    )
    return F.expr(
        f"aggregate({vector}, 0D, (_length, _c) -> hypot(_length, _c), {normalize_sql})"
    )


def dot(left: str, right: str) -> Column:
    """Return the dot product of two vectors, or null if either is null."""
    return _sum_over_components(left, right, "l * r")


def cosine_distance(left_unit: str, right_unit: str) -> Column:
    """Return one minus the cosine similarity of two unit vectors."""
    return 1.0 - dot(left_unit, right_unit)


def squared_distance(left: str, right: str) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return _sum_over_components(left, right, "(l - r) * (l - r)")


def vector_sum(vector: str, size: int) -> Column:
    """Sum a group's vectors element-wise. One ``sum`` per component allows map-side aggregation."""
    return F.expr(f"array({', '.join(f'sum({vector}[{k}])' for k in range(size))})")


def _sum_over_components(left: str, right: str, term: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (l, r) -> {term}), 0D, (s, t) -> s + t)"
    )
