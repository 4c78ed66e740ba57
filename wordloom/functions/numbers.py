"""Deterministic numeric expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: str) -> Column:
    """Check whether a value is finite. False for null, NaN and both infinities."""
    return F.expr(f"coalesce(abs({value}) < double('inf'), false)")


def nine_decimals(value: Column) -> Column:
    """Round to nine decimal places so floating-point noise does not break ties between scores.

    Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(value * 1e9) / 1e9 + 0.0


def deterministic_sum(value: str) -> Column:
    """Sum non-negative doubles independently of row order, returning 0 for empty input.

    Uses exact decimal addition. Totals of 1e19 or more fall back to floating point to avoid
    decimal overflow, so their last digits may depend on row order. Neither path drops rows.
    """
    decimal_sum = f"double(try_sum(try_cast({value} AS decimal(38, 18))))"
    return F.expr(f"coalesce(if(sum({value}) < 1e19, {decimal_sum}, sum({value})), 0D)")


def keyed_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform pseudorandom value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning, row reordering and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * 2.0**-53


def integer_array_sql(values: Iterable[int]) -> str:
    """Build SQL for a constant array. A single string literal keeps long arrays fast to parse."""
    return f"try_cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"
