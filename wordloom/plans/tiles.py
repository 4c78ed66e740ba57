"""Apply NumPy kernels to Spark groups or record batches.

A kernel takes Arrow tables and returns a dict of columns, or None for no rows. Columns not in the
output schema are dropped. Each group is held in memory, so the grouping keys must bound its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Kernel = Callable[..., dict | None]

_parse_ddl = cache(StructType.fromDDL)


def columns_to_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the DDL schema string for the given columns of ``df``."""
    types = dict(df.dtypes)
    return ", ".join(f"{column} {types[column]}" for column in columns)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    ddl: str,
    **options: Any,
) -> DataFrame:
    """Call ``kernel(left_group, right_group, **options)`` for every key. One side may be empty."""
    bound_kernel = _bind_kernel(kernel, ddl, options)
    groups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return groups.applyInArrow(
        lambda left_group, right_group: bound_kernel(left_group, right_group),
        _parse_ddl(ddl),
    )


def apply_to_groups(
    df: DataFrame, key: str, kernel: Kernel, ddl: str, **options: Any
) -> DataFrame:
    """Call ``kernel(group, **options)`` for every key."""
    bound_kernel = _bind_kernel(kernel, ddl, options)
    return df.groupBy(key).applyInArrow(
        lambda group: bound_kernel(group), _parse_ddl(ddl)
    )


def apply_to_batches(
    df: DataFrame, kernel: Kernel, ddl: str, **options: Any
) -> DataFrame:
    """Call ``kernel(batch, **options)`` for every batch of rows, with no shuffle."""
    bound_kernel = _bind_kernel(kernel, ddl, options)

    def process_batches(batches):
        for batch in filter(len, batches):
            yield from bound_kernel(batch).to_batches()

    return df.mapInArrow(process_batches, _parse_ddl(ddl))


def apply_to_packed_rows(
    df: DataFrame, kernel: Kernel, ddl: str, **options: Any
) -> DataFrame:
    """Call ``kernel(single_row_batch, **options)`` for every row, where a row packs a whole group."""
    bound_kernel = _bind_kernel(kernel, ddl, options)

    def process_batches(batches):
        for batch in batches:
            for row_index in range(len(batch)):
                yield from bound_kernel(batch.slice(row_index, 1)).to_batches()

    return df.mapInArrow(process_batches, _parse_ddl(ddl))


def _bind_kernel(
    kernel: Kernel, ddl: str, options: dict[str, Any]
) -> Callable[..., pa.Table]:
    schema = to_arrow_schema(_parse_ddl(ddl))

    def bound_kernel(*tables):
        # As in SQL, overflow produces infinities and NaN; the caller must check for them.
        with np.errstate(all="ignore"):
            columns = kernel(*tables, **options)
        return pa.table(columns, schema=schema) if columns else schema.empty_table()

    return bound_kernel
