"""Row numbers, running totals, shares and top-k without moving all data to a single partition.

The table is range-partitioned and sorted, and only the totals, one row per partition, are
collected. A row's global value is its partition's offset plus its value within the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.numbers import integer_array_sql
from wordloom.plans.scratch import materialize, materialize_with_metrics

RANGE_COLUMN = "_range"

# The low 33 bits of the id are the row's index within its partition.
ROW_IN_RANGE_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"


def sort_into_ranges(
    df: DataFrame,
    order: Sequence[Column | str],
    columns: Sequence[Column | str] = ("*",),
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
    n_ranges: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Range-partition and sort ``df``; return ``columns`` and the partition id in ``RANGE_COLUMN``.

    Range bounds are sampled, so the result is materialized to give later passes and task retries
    the same partitioning and order. Equal rows land in the same partition, so ``distinct``
    deduplicates without an extra shuffle.
    """
    ranges = df.repartitionByRange(*([n_ranges] if n_ranges else []), *order)
    ranges = (ranges.distinct() if distinct else ranges).sortWithinPartitions(*order)
    return checkpoint(
        ranges.select(*columns, F.spark_partition_id().alias(RANGE_COLUMN))
    )


def range_offsets(ranges: DataFrame, weights: Sequence[str]) -> list[tuple[str, int]]:
    """For each integer weight, return SQL for its sum over earlier ranges, and its grand total."""
    sums = ranges.groupBy(RANGE_COLUMN).agg(
        *(F.expr(f"coalesce(sum({w}), 0)") for w in weights)
    )
    sums_by_range = {row[0]: row[1:] for row in sums.collect()}
    zeros = (0,) * len(weights)
    ordered_sums = [
        sums_by_range.get(range_id, zeros)
        for range_id in range(max(sums_by_range, default=0) + 1)
    ]
    offsets = []
    for totals in zip(*ordered_sums):
        *starts, total = accumulate(totals, initial=0)
        offsets.append((f"{integer_array_sql(starts)}[{RANGE_COLUMN}]", total))
    return offsets


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global row number, sorted by ``order``."""
    ranges = sort_into_ranges(df, order)
    [(offset, _)] = range_offsets(ranges, ["1"])
    return ranges.selectExpr(*df.columns, f"{offset} + {ROW_IN_RANGE_SQL} AS {name}")


def with_running_totals(
    df: DataFrame, order: Sequence[str], **weights: str
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each ``name="integer weight"``."""
    ranges = sort_into_ranges(df, order)
    window_spec = f"PARTITION BY {RANGE_COLUMN} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    offsets = range_offsets(ranges, list(weights.values()))
    totals = [
        f"{offset} + sum({weight}) OVER ({window_spec}) AS {name}"
        for (name, weight), (offset, _) in zip(weights.items(), offsets)
    ]
    return ranges.selectExpr(*df.columns, *totals)


def top_k(
    df: DataFrame, by: Sequence[Column | str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their zero-based rank in ``place``.

    Spark applies a filter of this exact form before the shuffle as well as after it, so even the
    largest group sends at most ``k`` rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn("place", rank).where(f"place <= {k}")
    return top_df.withColumn("place", F.expr("place - 1"))


def with_share(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add each row's ``value_col`` as a fraction of the column total; null if the total is 0."""
    df, metrics = materialize_with_metrics(df, whole=F.sum(value_col).cast("double"))
    return df.withColumn(name, F.try_divide(value_col, F.lit(metrics["whole"] or 0.0)))
