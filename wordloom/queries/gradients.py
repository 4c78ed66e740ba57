"""Queries for each stage of a training step, using the stored matrix and the latest saved run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import gradients, model
from wordloom.operators.matrix import filter_valid_cells
from wordloom.operators.objective import score_cells
from wordloom.operators.tiled_matrix import TiledMatrix
from wordloom.plans.parallel import repartition_if_few_files
from wordloom.queries.common_sql import SCORED_CELLS
from wordloom.queries.inputs import InputTables

_GRADIENTS = f"""{SCORED_CELLS},
gradients AS (
    SELECT word_id, any_value(n) AS n, list(total ORDER BY k) AS grad, any_value(g) AS grad_bias
    FROM (SELECT word_id, k, count(*) AS n, sum(g * c) AS total, sum(g) AS g
          FROM (SELECT word_id, g, unnest(other_vector) AS c, unnest(range(50)) AS k FROM scored)
          GROUP BY 1, 2)
    GROUP BY 1)"""


def init_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly initialize a vector and bias for every dictionary word."""
    return model.init_model(
        repartition_if_few_files(InputTables(spark, sf_dir).dictionary, "word_id")
    )


def sample_minibatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample reproducible random mini-batches for one training run."""
    return gradients.sample_minibatches(
        filter_valid_cells(InputTables(spark, sf_dir).matrix)
    )


def cell_gradients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each cell's contribution to the gradients of its two words."""
    inputs = InputTables(spark, sf_dir)
    model_df = inputs.model()
    return gradients.cell_gradients(
        score_cells(TiledMatrix(inputs.cells), model_df), model_df
    )


CELL_GRADIENTS_SQL = f"""
WITH {SCORED_CELLS}
SELECT i, j, word_id, [g * c FOR c IN other_vector] AS grad, g AS grad_bias FROM scored"""


def aggregate_gradients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the per-cell gradients by word."""
    inputs = InputTables(spark, sf_dir)
    return gradients.aggregate_gradients(TiledMatrix(inputs.cells), inputs.model())


AGGREGATE_GRADIENTS_SQL = f"WITH {_GRADIENTS} FROM gradients"


def apply_gradients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model after one full-batch gradient descent step with step size 1."""
    inputs = InputTables(spark, sf_dir)
    model_df = inputs.model()
    gradient_sums = gradients.aggregate_gradients(TiledMatrix(inputs.cells), model_df)
    return gradients.apply_gradients(model_df, gradient_sums, step=1.0)


APPLY_GRADIENTS_SQL = f"""
WITH {_GRADIENTS}
SELECT word_id, word, coalesce(s.n, 0) AS n,
       [m.vector[k] - coalesce(grad[k] / s.n, 0) FOR k IN range(1, 51)] AS vector,
       m.bias - coalesce(grad_bias / s.n, 0) AS bias
FROM model m LEFT JOIN gradients s USING (word_id)"""
