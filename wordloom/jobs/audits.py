"""Validate stored datasets and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.matrix import audit_cells
from wordloom.operators.model import audit_records
from wordloom.plans.scratch import materialize
from wordloom.settings import VECTOR_SIZE
from wordloom.sources.matrices import DICTIONARY, load_matrix
from wordloom.sources.models import load_records
from wordloom.sources.snapshots import latest_snapshot
from wordloom.sources.tables import read_table

REJECTED_CELLS = "rejected_cells"
REJECTED_RECORDS = "rejected_records"


def audit_matrix(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Return every stored cell with its status, and write invalid cells to ``quarantine``."""
    cells = audit_cells(load_matrix(spark, folder))
    _quarantine_invalid_rows(cells, quarantine, REJECTED_CELLS)
    return cells


def audit_models(
    spark: SparkSession,
    folder: str,
    quarantine: str,
    vector_size: int = VECTOR_SIZE,
    models: str | None = None,
) -> DataFrame:
    """Return every run's records with their status, reading from ``models`` or else ``folder``.

    Invalid records are written to ``quarantine`` unchanged and returned with null vector and bias.
    """
    dictionary = read_table(spark, folder, DICTIONARY)
    stored_runs = load_records(dictionary, models or folder)
    records = materialize(audit_records(dictionary, *stored_runs, vector_size))
    _quarantine_invalid_rows(records, quarantine, REJECTED_RECORDS)
    masked_columns = {
        column: F.expr(f"if(status = 'ok', {column}, NULL)")
        for column in ("vector", "bias")
    }
    return records.withColumns(masked_columns)


def _quarantine_invalid_rows(df: DataFrame, quarantine: str, table: str) -> None:
    with latest_snapshot(df.sparkSession, quarantine).revise() as draft:
        draft.replace(table, df.where("status != 'ok'"))
