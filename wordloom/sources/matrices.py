"""Matrix storage. A dictionary and its cells are always committed in the same snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wordloom.schemas import Matrix, validate_schema
from wordloom.sources.folder_names import decode_folder_name, encode_folder_name
from wordloom.sources.snapshots import latest_snapshot
from wordloom.sources.tables import read_table

DICTIONARY = "word_keys"
CELLS = "cooc_cells"
GENRE_CELLS = "genre_cells"


def save_matrix(
    matrix: Matrix, path: str, lineage: dict[str, Any] | None = None
) -> Matrix:
    """Overwrite the matrix at ``path``, record its lineage, and return the saved copy."""
    snapshot = latest_snapshot(matrix.cells.sparkSession, path)
    with snapshot.revise(origin=lineage, deliveries=[]) as txn:
        dictionary = txn.replace(DICTIONARY, matrix.dictionary)
        cells = txn.replace(CELLS, matrix.cells)
    return Matrix(dictionary, cells)


def load_matrix(spark: SparkSession, path: str) -> Matrix:
    """Load the matrix saved at ``path``, falling back to plain Parquet datasets there."""
    snapshot = latest_snapshot(spark, path)
    if CELLS in snapshot.tables:
        return Matrix(
            *(
                validate_schema(snapshot.read(name), name, path)
                for name in (DICTIONARY, CELLS)
            )
        )
    return Matrix(read_table(spark, path, DICTIONARY), read_table(spark, path, CELLS))


def save_genre_matrices(matrix: Matrix, path: str) -> Matrix:
    """Save the cells partitioned by their ``genre`` column, along with the dictionary."""
    cells = matrix.cells.withColumn("genre_folder", F.expr(encode_folder_name("genre")))
    with latest_snapshot(cells.sparkSession, path).revise() as txn:
        dictionary = txn.replace(DICTIONARY, matrix.dictionary)
        cells = txn.replace(GENRE_CELLS, cells, partition_by="genre_folder")
    return Matrix(dictionary, cells.drop("genre_folder"))


def load_genres(spark: SparkSession, path: str, genres: Sequence[str | None]) -> Matrix:
    """Load one matrix with counts summed over ``genres``. Other partitions are pruned."""
    snapshot = latest_snapshot(spark, path)
    non_null_genres = [genre for genre in genres if genre is not None]
    genre = F.expr(decode_folder_name("genre_folder"))
    genre_filter = F.when(genre.isNull(), None in genres).otherwise(
        genre.isin(non_null_genres)
    )
    cells = (
        snapshot.read(GENRE_CELLS)
        .where(genre_filter)
        .groupBy("i", "j")
        .agg(F.expr("sum(x) AS x"))
    )
    return Matrix(snapshot.read(DICTIONARY), cells)
