"""Model storage. A models directory holds named runs and their shared iteration history."""

from __future__ import annotations

import re
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import StorageError
from wordloom.filesystem import list_folders, publish_record
from wordloom.settings import require
from wordloom.sources.snapshots import Snapshot, latest_snapshot
from wordloom.sources.tables import has_table, read_table

MODEL = "model"
VECTORS = "word_vectors"
BIASES = "word_biases"
HISTORY_COLUMNS = (
    "run_name string, iteration int, step double, batch_cells bigint, empty_batch boolean, "
    "cost double, seconds double"
)


class ModelRecords(NamedTuple):
    """Records of any number of runs, in the ``word_vectors`` and ``word_biases`` schemas."""

    vectors: DataFrame
    biases: DataFrame

    @classmethod
    def of_run(cls, model: DataFrame, run_name: str) -> ModelRecords:
        """Split a model into vector and bias records tagged with ``run_name``."""
        run_df = model.withColumn("run_name", F.lit(run_name))
        return cls(
            *(
                run_df.select("word_id", "run_name", column)
                for column in ("vector", "bias")
            )
        )

    def where(self, condition: Column) -> ModelRecords:
        """Filter both tables by a condition on ``run_name`` or ``word_id``."""
        return ModelRecords(*(df.where(condition) for df in self))


def open_run(spark: SparkSession, models_dir: str, run_name: str) -> Snapshot:
    """Return a run's latest committed snapshot, or an empty snapshot if there is none."""
    require(
        re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_name) is not None,
        f"a run name consists of letters, digits, '.', '_' and '-': {run_name!r}",
    )
    return latest_snapshot(spark, f"{models_dir}/runs/{run_name}")


def load_run(
    dictionary: DataFrame, models_dir: str, run_name: str, biases: bool = True
) -> DataFrame:
    """Join the dictionary with a run's ``vector`` and ``bias`` columns.

    ``models_dir`` holds either training output or the plain datasets ``word_vectors`` and
    ``word_biases``. Training output is joined on ``word``, so it also works with a dictionary
    that uses different IDs. If ``biases`` is false, only the vectors are read.
    """
    spark = dictionary.sparkSession
    words = dictionary.select("word_id", "word")
    snapshot = open_run(spark, models_dir, run_name)
    if MODEL in snapshot.tables:
        model = words.join(
            read_table(spark, snapshot.root, MODEL).drop("word_id"), "word"
        )
        return model if biases else model.drop("bias")
    if not has_table(spark, models_dir, VECTORS):
        raise StorageError(f"{models_dir} has no saved run named {run_name}")
    for table in (VECTORS, BIASES) if biases else (VECTORS,):
        records = read_table(spark, models_dir, table).where(
            F.col("run_name") == run_name
        )
        words = words.join(records.drop("run_name"), "word_id")
    return words


def load_records(dictionary: DataFrame, models_dir: str) -> ModelRecords:
    """Load all runs in ``models_dir``, from both training output and the vector and bias tables."""
    spark = dictionary.sparkSession
    run_names = list_folders(spark, f"{models_dir}/runs")
    trained_names = [
        name for name in run_names if MODEL in open_run(spark, models_dir, name).tables
    ]
    runs = [
        ModelRecords.of_run(load_run(dictionary, models_dir, name), name)
        for name in trained_names
    ]
    if has_table(spark, models_dir, VECTORS) or not trained_names:
        stored = ModelRecords(
            *(read_table(spark, models_dir, table) for table in (VECTORS, BIASES))
        )
        runs.append(stored.where(~F.col("run_name").isin(trained_names)))
    return ModelRecords(*(reduce(DataFrame.union, dfs) for dfs in zip(*runs)))


def add_records(records: ModelRecords, path: str, delivery_id: str) -> None:
    """Atomically append vectors and biases, unless ``delivery_id`` is already committed."""
    snapshot = latest_snapshot(records.vectors.sparkSession, path)
    committed_ids = snapshot.notes.get("record_deliveries", [])
    if delivery_id not in committed_ids:
        with snapshot.revise(record_deliveries=[*committed_ids, delivery_id]) as txn:
            txn.append(VECTORS, records.vectors)
            txn.append(BIASES, records.biases)


def upsert_records(records: DataFrame, path: str) -> DataFrame:
    """Upsert one run's records into the current model table and return the saved table.

    Each word keeps the record with the greatest ``run_name``, so the upsert is idempotent and
    independent of the order in which runs are merged.
    """
    snapshot = latest_snapshot(records.sparkSession, path)
    records = records.select("word_id", "word", "run_name", "vector", "bias")
    if MODEL in snapshot.tables:
        latest = F.expr(
            "max_by(struct(word, run_name, vector, bias), run_name) AS latest"
        )
        combined_df = snapshot.read(MODEL).unionByName(records)
        records = (
            combined_df.groupBy("word_id").agg(latest).select("word_id", "latest.*")
        )
    with snapshot.revise() as txn:
        saved_df = txn.replace(MODEL, records)
    return saved_df


def append_history(
    spark: SparkSession, models_dir: str, record: dict[str, Any]
) -> None:
    """Append a history record. An iteration rerun after a restart keeps its original record."""
    file_name = f"{record['run_name']}-{record['iteration']:06d}.json"
    publish_record(spark, f"{models_dir}/history/{file_name}", record)


def read_history(spark: SparkSession, models_dir: str) -> DataFrame:
    """Return one row per run and iteration. ``cost`` is null where it was not measured."""
    return spark.read.schema(HISTORY_COLUMNS).json(f"{models_dir}/history")
