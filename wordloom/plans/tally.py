"""High-cardinality aggregation of id pairs, where the distinct pairs far exceed a task's memory.

A plain ``groupBy`` then fills each task's memory, spills, and shuffles a whole row for most pairs.
Instead, each task sorts one bounded chunk of pairs at a time and emits its partial counts as packed
binary payloads, which are then merged per bucket of cells. Both strategies give exact counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wordloom.functions.numbers import integer_array_sql
from wordloom.kernels.tally import merge_counts, pack_counts, generate_pair_keys
from wordloom.plans.parallel import core_count
from wordloom.plans.tiles import apply_to_groups, columns_to_ddl

# Up to this many groups fit in a task's hash table, where a plain groupBy performs best.
MAX_PLAIN_GROUPS = 2**19
PAIRS_AT_ONCE = 2**22
PAIRS_PER_BUCKET = 2**22
BUCKETS_PER_TASK = 8


def aggregate_pairs(
    pairs: DataFrame,
    keys: tuple[str, str],
    weights: Mapping[str, Sequence[int]],
    kind: str = "0",
    by: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Group by ``by`` and ``keys``, and compute a weighted sum for each name in ``weights``.

    ``kind`` is SQL for a pair's index into the weight lists, so ``{"n": [1]}`` is a plain count.
    ``amount`` optionally names a column with the number of pairs that each row represents.
    ``pairs`` is scanned twice, first to compute its bounds, so it must be deterministic.
    """
    n_kinds = len(next(iter(weights.values())))
    bounds = _compute_pair_bounds(pairs, keys, amount)
    if not bounds.is_worth_packing(n_kinds):
        sums = [
            _weighted_sum(weight, kind, amount).alias(name)
            for name, weight in weights.items()
        ]
        return pairs.groupBy(*by, *keys).agg(*sums)

    first, second = (f"({key} - {bounds.lowest}L)" for key in keys)
    key_sql = f"({first} * {bounds.span} + {second}) * {n_kinds} + ({kind}) AS key"
    keyed_df = pairs.selectExpr(
        *by, key_sql, *([f"bigint({amount}) AS _amount"] if amount else [])
    )
    return _sum_packed_pairs(
        keyed_df, pack_counts, bounds, pairs.select(*by, *keys), weights
    )


def count_chunk_pairs(
    chunks: DataFrame, pairs: DataFrame, name: str, ordered: bool
) -> DataFrame:
    """Return each distinct row of ``pairs``, with its count in the column ``name``.

    ``pairs`` lists the pairs of different ids in the windows of ``chunks``: any anchor columns,
    then two ids. The first id is the anchor if ``ordered``, otherwise the larger of the two. At low
    cardinality ``pairs`` is aggregated directly; otherwise each counting task generates the pairs
    from ``chunks``.
    """
    by = pairs.columns[:-2]
    bounds = _compute_chunk_bounds(chunks)
    if not bounds.is_worth_packing(n_kinds=1):
        return pairs.groupBy(*pairs.columns).agg(F.expr(f"count(*) AS {name}"))
    _, min_id, span = bounds

    def pack_chunk_pairs(batches, **options):
        return pack_counts(
            generate_pair_keys(batches, by, min_id, span, ordered), **options
        )

    return _sum_packed_pairs(chunks, pack_chunk_pairs, bounds, pairs, {name: [1]})


class _PairBounds(NamedTuple):
    """An upper bound on the number of pairs, and the range of their ids."""

    n_pairs: int = 0
    lowest: int = 0
    span: int = 0

    def is_worth_packing(self, n_kinds: int) -> bool:
        return (
            min(self.n_pairs, self.span**2) > MAX_PLAIN_GROUPS
            and self.span**2 * n_kinds < 2**62
        )


def _sum_packed_pairs(
    df: DataFrame,
    pack_fn: Callable,
    bounds: _PairBounds,
    schema_df: DataFrame,
    weights: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Sum the partial counts from ``pack_fn``. ``schema_df`` has the ``by`` columns, then both keys."""
    by = schema_df.columns[:-2]
    keys = schema_df.columns[-2:]
    n_pairs, min_id, span = bounds
    n_kinds = len(next(iter(weights.values())))
    cores = core_count(df.sparkSession)
    n_buckets = cores * math.ceil(n_pairs / PAIRS_PER_BUCKET / cores)
    group_fields = [columns_to_ddl(schema_df, [name]) for name in by]
    partial_counts = df.mapInArrow(
        partial(
            pack_fn, by=by, n_buckets=n_buckets, n_kinds=n_kinds, chunk=PAIRS_AT_ONCE
        ),
        ", ".join([*group_fields, "bucket int, size int, payload binary"]),
    )
    partitioned = partial_counts.repartitionById(
        max(cores, n_buckets // BUCKETS_PER_TASK), "bucket"
    )
    ddl = ", ".join([*group_fields, *(f"{name} bigint" for name in ("cell", *weights))])
    cells = apply_to_groups(
        partitioned,
        "bucket",
        merge_counts,
        ddl,
        by=by,
        n_buckets=n_buckets,
        weights=weights,
    )
    id_exprs = [
        f"cast(cell {operator} {span} + {min_id}L AS {dict(schema_df.dtypes)[key]}) AS {key}"
        for key, operator in zip(keys, ("div", "%"))
    ]
    return cells.selectExpr(*by, *id_exprs, *weights)


def _compute_pair_bounds(
    pairs: DataFrame, keys: tuple[str, str], amount: str | None
) -> _PairBounds:
    """Return the bounds; empty if an id or amount is null or non-integer, or a sum may overflow."""
    numeric_cols = [*keys, amount] if amount else keys
    if not all(
        isinstance(pairs.schema[name].dataType, IntegralType) for name in numeric_cols
    ):
        return _PairBounds()
    first, second = keys
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in numeric_cols)
    no_overflow_sql = f"sum(abs(double({amount}))) < {2**53}" if amount else "true"
    n_pairs, is_valid, min_id, max_id = pairs.selectExpr(
        "count(*)",
        f"every({not_null_sql}) AND {no_overflow_sql}",
        f"min(least({first}, {second}))",
        f"max(greatest({first}, {second}))",
    ).first()
    return (
        _PairBounds(n_pairs, min_id, max_id - min_id + 1) if is_valid else _PairBounds()
    )


def _compute_chunk_bounds(chunks: DataFrame) -> _PairBounds:
    if not isinstance(chunks.schema["stretch"].dataType.elementType, IntegralType):
        return _PairBounds()
    n_pairs, min_id, max_id = chunks.selectExpr(
        "sum(bigint(n_anchors) * reach)",
        "min(array_min(stretch))",
        "max(array_max(stretch))",
    ).first()
    return (
        _PairBounds()
        if min_id is None
        else _PairBounds(n_pairs, min_id, max_id - min_id + 1)
    )


def _weighted_sum(weight: Sequence[int], kind: str, amount: str | None) -> Column:
    weight_sql = f"{integer_array_sql(weight)}[{kind}]"
    if amount:
        return F.expr(f"sum(if({weight_sql} = 0, 0, {weight_sql} * {amount}))")
    return F.expr("count(*)" if set(weight) == {1} else f"sum({weight_sql})")
