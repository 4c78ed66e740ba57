"""Skew-aware joins of a per-word lookup table to a much larger table with a few hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from wordloom.plans.ordering import with_row_number
from wordloom.plans.parallel import task_count
from wordloom.plans.scratch import materialize, materialize_with_metrics, store

BROADCAST_LIMIT_KEY = "spark.wordloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins.

    A table within the broadcast limit is broadcast in full. For a larger table, only the hot (most
    frequent) keys are broadcast: as many as fit in the limit, and at least one per task. The cold
    keys use a shuffle join, where no single key has more than one task's share of the rows.
    Frequent words account for nearly all tokens in natural text, so little data is shuffled.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table, self.count, self._bytes = _materialize_with_size(table)
        self._keys = keys
        self._limit = get_broadcast_limit(table.sparkSession)
        self._hot: tuple[DataFrame, DataFrame] | None = None
        self._demand: DataFrame | None = None

    @property
    def is_small(self) -> bool:
        """Whether the whole table is broadcast."""
        return self._bytes <= self._limit

    def for_columns(self, df: DataFrame, *columns: str) -> Lookup:
        """Return a lookup prepared for chained joins, one on each of the ``columns`` of ``df``.

        Hot keys are computed once across all columns, so the join chain scans ``df`` only once.
        """
        if self.is_small:
            return self
        prepared = copy(self)
        keys_df = df.select(F.explode(F.array(*columns)).alias("key"))
        prepared._hot = self._most_wanted(keys_df, ["key"])
        return prepared

    def expecting(self, key_counts: DataFrame) -> Lookup:
        """Return a lookup that uses precomputed ``key_counts``: the key columns, then a count."""
        prepared = copy(self)
        renamed_df = key_counts.toDF(*self._keys, "count")
        prepared._demand = renamed_df.select(
            self._hash_of(self._keys).alias("_hash"), "count"
        )
        return prepared

    def count_of(self, df: DataFrame) -> int:
        """Count the rows to be joined, using precomputed key counts if available to skip a scan."""
        if self._demand is None:
            return df.count()
        return self._demand.selectExpr("coalesce(sum(count), 0)").first()[0]

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if the join would scan it more than once."""
        return df if self.is_small else materialize(df)

    def left_join(self, df: DataFrame, *on: str, **columns: str) -> DataFrame:
        """Add the table's columns, given as ``new_name="column"``; null where no key matches."""
        return self._join(df, on, columns, "left")

    def inner_join(self, df: DataFrame, *on: str, **columns: str) -> DataFrame:
        """Keep the rows whose key is in the table, and add the given columns, if any."""
        return self._join(df, on, columns, "inner")

    def inner_join_each(self, df: DataFrame, column: str, **keys: str) -> DataFrame:
        """Add the table's ``column`` to an expensive ``df``, once per ``new_name="key column"``.

        A row is kept if all its keys are in the table. It is shuffled once per cold key, before
        the hot keys' values are joined, so that the shuffled rows stay narrow.
        """

        def chain_joins(
            lookup: Lookup, joined: DataFrame, names: Iterable[str]
        ) -> DataFrame:
            for name in names:
                joined = lookup.inner_join(joined, keys[name], **{name: column})
            return joined

        if self.is_small:
            return chain_joins(self, df, keys)
        df, hot_lookup = store(df), copy(self)
        hot_hashes, hot_lookup.table = self.for_columns(df, *keys.values())._hot
        hot_lookup._bytes = 0

        def join_subset(cold_names: Sequence[str]) -> DataFrame:
            joined = df
            for name, key in keys.items() if cold_names else ():
                is_hot = self._hash_of([key]) == F.col("_hash")
                join_type = "left_anti" if name in cold_names else "left_semi"
                joined = joined.join(F.broadcast(hot_hashes), is_hot, join_type)
            for name in cold_names:
                table = (
                    self.table.select(*self._keys, column)
                    .toDF("_key", name)
                    .hint("merge")
                )
                joined = joined.join(table, F.expr(f"{keys[name]} = _key")).drop("_key")
            return chain_joins(
                hot_lookup, joined, [name for name in keys if name not in cold_names]
            )

        cold_subsets = [
            subset
            for size in range(len(keys) + 1)
            for subset in combinations(keys, size)
        ]
        return reduce(DataFrame.unionByName, map(join_subset, cold_subsets))

    def _join(
        self, df: DataFrame, on: Sequence[str], columns: dict[str, str], how: str
    ) -> DataFrame:
        keys = {f"_key_{key}": key for key in self._keys}
        select_exprs = [f"{old} AS {new}" for new, old in (keys | columns).items()]
        table = self.table.selectExpr(*select_exprs)
        join_cond = F.expr(
            " AND ".join(f"{a} = {b}" for a, b in zip(on, keys, strict=True))
        )
        if self.is_small:
            return df.join(F.broadcast(table), join_cond, how).drop(*keys)

        hot_hashes, hot_table = self._hot or self._most_wanted(df, on)
        hot_hashes, hot_table = F.broadcast(hot_hashes), F.broadcast(
            hot_table.selectExpr(*select_exprs)
        )
        is_hot = self._hash_of(on) == F.col("_hash")
        if self._hot is None:
            hot_df, cold_df = (
                df.join(hot_hashes, is_hot, join_type)
                for join_type in ("left_semi", "left_anti")
            )
            hot_df = hot_df.join(hot_table, join_cond, how)
            return hot_df.unionByName(
                cold_df.join(table.hint("merge"), join_cond, how)
            ).drop(*keys)

        # Hot-key rows are resolved by the broadcast join, so salt their shuffle key to avoid skew.
        added_cols = [*keys, *columns]
        hot_joined = df.join(hot_hashes, is_hot, "left").join(
            hot_table, join_cond, "left"
        )
        hot_joined = hot_joined.withColumnsRenamed(
            {name: f"_hot_{name}" for name in added_cols}
        )
        salted_key = F.when(F.isnull("_hash"), self._hash_of(on)).otherwise(
            F.xxhash64(*df.columns)
        )
        joined = hot_joined.join(
            table.hint("merge"), join_cond & (salted_key == F.xxhash64(*keys)), "left"
        )
        merged = joined.select(
            *df.columns, *(F.coalesce(f"_hot_{n}", n).alias(n) for n in added_cols)
        )
        return (
            merged if how == "left" else merged.where(F.isnotnull(added_cols[0]))
        ).drop(*keys)

    def _hash_of(self, on: Sequence[str]) -> Column:
        """Hash the join keys, cast to the table's key types because the hash is type-sensitive."""
        key_types = (self.table.schema[key].dataType for key in self._keys)
        return F.xxhash64(
            *(F.col(name).cast(dtype) for name, dtype in zip(on, key_types))
        )

    def _most_wanted(
        self, df: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the hot key hashes, including null and unmatched keys, and their table rows."""
        table = self.table
        key_hash = F.xxhash64(*self._keys)
        key_counts = self._demand
        if key_counts is None:
            key_counts = df.groupBy(self._hash_of(on).alias("_hash")).count()
        ranked = with_row_number(key_counts, [F.desc("count"), "_hash"], "rank")
        min_keys = task_count(df.sparkSession)
        target_keys = self._limit * self.count // self._bytes // 2
        while True:
            hot_hashes = materialize(
                ranked.where(f"rank < {max(target_keys, min_keys)}").select("_hash")
            )
            matched_df = table.join(
                F.broadcast(hot_hashes), key_hash == F.col("_hash"), "left_semi"
            )
            hot_table, _, size_bytes = _materialize_with_size(matched_df)
            if size_bytes <= self._limit or target_keys <= min_keys:
                return hot_hashes, hot_table
            target_keys //= 4


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize a table of numbers, strings and numeric arrays, with its row and byte counts."""
    size_terms = [f"{32 + 8 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_terms.append(f"coalesce(8L + octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_terms.append(f"coalesce(16 + 9L * array_size({field.name}), 0)")
    size = F.expr(f"coalesce(sum({' + '.join(size_terms)}), 0)")
    materialized, metrics = materialize_with_metrics(
        table, count=F.expr("count(*)"), size=size
    )
    return materialized, metrics["count"], metrics["size"]
