"""Helpers for choosing parallelism and repartitioning small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.filesystem import get_file_size

_SPLIT_BYTES = 128 * 2**20


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table with few input files across all cores, by keys that identify a row.

    Such a table may be a single row group, which would be processed by a single task.
    A table with many files, or with a full input split for every core, is returned unchanged.
    """
    cores = core_count(df.sparkSession)
    if len(df.inputFiles()) >= cores or _input_size_bytes(df) >= cores * _SPLIT_BYTES:
        return df
    return df.repartition(cores, *keys)


def _input_size_bytes(df: DataFrame) -> int:
    return sum(get_file_size(df.sparkSession, file) for file in df.inputFiles())
