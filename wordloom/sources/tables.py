"""Read tables by name, with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.errors import StorageError
from wordloom.filesystem import exists
from wordloom.schemas import TABLE_SCHEMAS, validate_schema
from wordloom.sources.snapshots import latest_snapshot


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Return whether the table exists in the latest snapshot or as a plain Parquet dataset."""
    in_snapshot = name in latest_snapshot(spark, root).tables
    return in_snapshot or exists(spark, f"{root}/{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from the latest snapshot in ``root``, falling back to ``<name>.parquet``."""
    snapshot = latest_snapshot(spark, root)
    if name in snapshot.tables:
        return _select_schema_columns(snapshot.read(name), name, root)
    path = f"{root}/{name}.parquet"
    if not exists(spark, path):
        raise StorageError(
            f"{root} holds neither a saved table {name} nor {name}.parquet"
        )
    return read_parquet(spark, path, name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet dataset and validate it against the schema of table ``name``."""
    return _select_schema_columns(spark.read.parquet(path), name, path)


def _select_schema_columns(df: DataFrame, name: str, source_path: str) -> DataFrame:
    return validate_schema(df, name, source_path).selectExpr(*TABLE_SCHEMAS[name])
