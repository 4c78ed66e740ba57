"""Tests for tile memory usage and shuffle volume."""

import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pytest import approx

from tests.comparing import get_executed_plan, rows_of, measure_shuffle_bytes
from wordloom import TrainingSettings
from wordloom.kernels.arrays import as_list_array
from wordloom.kernels.gradients import sum_tile
from wordloom.operators.descent import GradientDescent, training_cells
from wordloom.operators.model import init_model
from wordloom.operators.search import UnitVectors, SimilaritySearch
from wordloom.operators.tiled_matrix import (
    MAX_TILE_CELLS,
    MAX_TILE_COMPONENTS,
    TiledMatrix,
)


def make_chain_matrix(spark, n_words):
    return spark.range(1, n_words).selectExpr("id AS i", "id - 1 AS j", "2L AS x")


def test_each_partition_contains_one_tile(spark):
    layout = TiledMatrix(make_chain_matrix(spark, 2000), size=(8 * MAX_TILE_CELLS, 0))
    partition_tiles = (
        layout.cells.select(F.spark_partition_id(), "tile").distinct().collect()
    )
    assert len(dict(partition_tiles)) == len(partition_tiles) == 8


def test_packed_cell_uses_under_eight_bytes(spark):
    cells_df = spark.range(600**2).selectExpr(
        "id div 600 AS i", "id % 600 AS j", "1 + id % 9 AS x"
    )
    with training_cells(TiledMatrix(cells_df)) as packed:
        payload_bytes = packed.tiles.selectExpr("sum(length(payload))").first()[0]
    assert payload_bytes < 8 * 600 * 599 / 2


def test_mini_batch_shuffles_only_vectors_of_sampled_words(spark, monkeypatch):
    settings = TrainingSettings(iterations=3, batch_fraction=0.05)
    initial_model = init_model(
        spark.range(1000).selectExpr("id AS word_id", "string(id) AS word")
    )

    def train(eval_iterations):
        descent = GradientDescent(cells, initial_model, settings)
        job_shuffle_bytes = []
        materialize = descent._scratch.materialize

        def measure_and_materialize(df):
            if "payload" in df.columns:
                job_shuffle_bytes.append(sum(measure_shuffle_bytes(df).values()))
            return materialize(df)

        monkeypatch.setattr(descent._scratch, "materialize", measure_and_materialize)
        with descent:
            for iteration in eval_iterations:
                descent.advance(iteration)
            return rows_of(descent.model), sum(job_shuffle_bytes)

    with training_cells(TiledMatrix(make_chain_matrix(spark, 1000))) as cells:
        # Each advance() call evaluates the cost, which requires shuffling all vectors.
        (actual, mini_batch_bytes), (expected, all_vectors_bytes) = train([3]), train(
            [1, 2, 3]
        )
    assert actual == expected and mini_batch_bytes < 0.85 * all_vectors_bytes


def get_tile_partition_counts(df):
    return {
        int(n)
        for n in re.findall(
            r"Exchange \w+\(\w+\(tile#\d+\), (\d+)\)", get_executed_plan(df)
        )
    }


def test_sum_tile_keeps_one_copy_of_gradient_sums_in_memory():
    ids = np.arange(4000)
    vectors = np.ones((4000, 4000))
    ones = np.ones(len(ids))
    words = pa.table({"word_id": ids, "vector": as_list_array(vectors), "bias": ones})
    cells = pa.table({"i": ids, "j": ids - 1, "weight": ones, "log_x": ones})
    tracemalloc.start()
    try:
        gradient_sums = sum_tile(cells, words)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert gradient_sums["n"].sum() == 2 * 3999 and peak_bytes < 1.6 * vectors.nbytes


def test_scores_per_tile_are_bounded_for_large_vocabulary(spark):
    words_df = spark.range(10**6).selectExpr(
        "id AS word_id", "'w' AS word", "array(1D) AS unit"
    )
    probes_df = spark.range(240).selectExpr("id", "array(1D) AS unit")
    search = SimilaritySearch.exhaustive(
        probes_df, ["id"], UnitVectors(words_df, 10**6), listing=True
    )
    n_tiles = int(search.probe_shards) * int(search.candidate_shards)
    assert 240 * 10**6 / n_tiles < 300_000
