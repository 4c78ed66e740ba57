"""Model initialization, validation of saved models, and comparison of runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import is_finite, keyed_uniform, nine_decimals
from wordloom.functions.vectors import (
    cosine_distance,
    is_finite_vector,
    squared_distance,
    unit_vector,
)
from wordloom.plans.lookup import Lookup
from wordloom.settings import VECTOR_SIZE, TrainingSettings


def init_model(
    dictionary: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Add a ``vector`` and ``bias``, uniform on [0, 1), that depend only on the seed and word."""
    seed = F.lit(settings.seed)
    indices = F.expr(f"sequence(1, {settings.vector_size})")
    vector = F.transform(indices, lambda index: keyed_uniform(seed, "word", index))
    return dictionary.withColumns(
        {"vector": vector, "bias": keyed_uniform(seed, "word", F.lit(0))}
    )


def warm_start(
    dictionary: DataFrame, model: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Reuse the rows of ``model``, flagged ``warm``, and randomly initialize the missing words."""
    reused = model.selectExpr("word_id", "word", "true AS warm", "vector", "bias")
    missing_words = dictionary.join(model, "word_id", "left_anti")
    initialized = init_model(
        missing_words.selectExpr("word_id", "word", "false AS warm"), settings
    )
    return reused.unionByName(initialized)


def filter_valid_records(records: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Keep records with exactly ``size`` finite components and a finite bias, if that column exists."""
    valid = records.where(is_finite_vector("vector", size))
    return valid.where(is_finite("bias")) if "bias" in records.columns else valid


def get_run_names(*tables: DataFrame) -> DataFrame:
    """Return the distinct ``run_name`` values across all tables."""
    return reduce(
        DataFrame.union, (table.select("run_name") for table in tables)
    ).distinct()


def cross_join_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Repeat each row for every ``run_name``. The number of runs does not grow with the corpus."""
    run_names = runs.select(F.collect_list("run_name")).scalar()
    return df.withColumn("run_name", F.explode(run_names))


def union_runs(models: Mapping[str, DataFrame]) -> DataFrame:
    """Union several models into one table, tagging each with its ``run_name``."""
    tagged_models = [
        model.select(F.lit(name).alias("run_name"), "word_id", "word", "vector", "bias")
        for name, model in models.items()
    ]
    return reduce(DataFrame.union, tagged_models)


def audit_records(
    dictionary: DataFrame,
    vectors: DataFrame,
    biases: DataFrame,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the stored record per run and id, with a ``status``: ``ok`` or the first failed check."""
    key_cols = ["run_name", "word_id"]
    expected = cross_join_runs(dictionary, get_run_names(vectors, biases))
    grouped = (
        expected.unionByName(vectors, True).unionByName(biases, True).groupBy(*key_cols)
    )
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in ("word", "vector", "bias")
    ]
    status = (
        F.when(F.isnull("word"), "unused_id")
        .when(F.isnull("vector"), "no_vector")
        .when(~is_finite_vector("vector", size), "bad_vector")
        .when(~is_finite("bias"), "bad_bias")
        .otherwise("ok")
    )
    return grouped.agg(*agg_exprs).select(
        *key_cols, "word", status.alias("status"), "vector", "bias"
    )


def vector_drift(
    dictionary: DataFrame, vectors: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Compute each word's Euclidean ``shift`` and cosine ``distance`` between consecutive runs."""
    sorted_runs = get_run_names(vectors).selectExpr(
        "sort_array(collect_list(run_name)) AS runs"
    )
    run_pairs_sql = "inline(transform(runs, (run, k) -> struct(run, get(runs, k + 1)))) AS (run, next)"
    next_run_lookup = Lookup(sorted_runs.selectExpr(run_pairs_sql), "run")
    records = filter_valid_records(vectors, size).withColumn(
        "unit", unit_vector("vector")
    )
    before = records.withColumnsRenamed(
        {"run_name": "from_run", "vector": "old", "unit": "old_unit"}
    )
    before = next_run_lookup.inner_join(before, "from_run", to_run="next")
    after = records.withColumnRenamed("run_name", "to_run").join(dictionary, "word_id")
    return before.join(after, ["word_id", "to_run"]).select(
        "word_id",
        "to_run",
        "from_run",
        "word",
        F.sqrt(squared_distance("old", "vector")).alias("shift"),
        nine_decimals(cosine_distance("old_unit", "unit")).alias("distance"),
    )
