"""Queries on the saved models (``word_vectors`` and ``word_biases``) and their goodness of fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.jobs.audits import audit_models
from wordloom.operators import estimates, model, objective
from wordloom.operators.tiled_matrix import TiledMatrix
from wordloom.plans.parallel import repartition_if_few_files
from wordloom.plans.scratch import new_scratch_path, materialize
from wordloom.queries.common_sql import (
    RECORDS,
    SCORED_CELLS,
    VALID_VECTORS,
    VALID_CELLS,
)
from wordloom.queries.inputs import InputTables
from wordloom.settings import VECTOR_SIZE
from wordloom.sources.models import upsert_records
from wordloom.sources.text_files import read_vectors_text, write_vectors_text


def load_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join vectors, biases and words for every run, and quarantine invalid or orphaned records."""
    return audit_models(spark, sf_dir, new_scratch_path(spark, "quarantine"))


LOAD_MODEL_SQL = """
WITH stored AS (FROM word_vectors FULL JOIN word_biases USING (run_name, word_id)),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT run_name) FROM stored)) AS run_name FROM word_keys)
SELECT run_name, word_id, word,
       CASE WHEN word IS NULL THEN 'unused_id' WHEN stored.vector IS NULL THEN 'no_vector'
            WHEN len(stored.vector) != 50 OR len([c FOR c IN stored.vector IF isfinite(c)]) != 50
                THEN 'bad_vector'
            WHEN isfinite(stored.bias) IS NOT TRUE THEN 'bad_bias' ELSE 'ok' END AS status,
       if(status = 'ok', stored.vector, NULL) AS vector,
       if(status = 'ok', stored.bias, NULL) AS bias
FROM stored FULL JOIN expected USING (run_name, word_id)"""


def save_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each run in order into a table that holds the latest valid record per word."""
    records = materialize(InputTables(spark, sf_dir).records())
    model_dir = new_scratch_path(spark, "current-model")
    current_df = None
    for [run_name] in model.get_run_names(records).sort("run_name").toLocalIterator():
        current_df = upsert_records(
            records.where(F.col("run_name") == run_name), model_dir
        )
    return upsert_records(records, model_dir) if current_df is None else current_df


SAVE_MODEL_SQL = f"""
WITH {RECORDS}
SELECT word_id, word, run_name, vector, bias FROM records
QUALIFY run_name = max(run_name) OVER (PARTITION BY word_id)"""


def export_vectors_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest run's vectors as text for other tools, and read them back losslessly."""
    output_dir = new_scratch_path(spark, "vectors")
    write_vectors_text(
        repartition_if_few_files(
            InputTables(spark, sf_dir).model(biases=False), "word_id"
        ),
        output_dir,
    )
    return read_vectors_text(spark, output_dir, VECTOR_SIZE)


EXPORT_VECTORS_TEXT_SQL = rf"""
WITH {VALID_VECTORS}
SELECT word, vector FROM sound WHERE run_name = 'run3' AND regexp_full_match(word, '[^ \r\n]+')"""


def vector_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each vector's drift between consecutive saved runs, to check for convergence."""
    inputs = InputTables(spark, sf_dir)
    return model.vector_drift(
        inputs.dictionary, repartition_if_few_files(inputs.vectors, "word_id")
    )


VECTOR_DRIFT_SQL = f"""
WITH {VALID_VECTORS},
steps AS (
    SELECT run_name AS to_run, lag(run_name) OVER (ORDER BY run_name) AS from_run
    FROM (SELECT DISTINCT run_name FROM word_vectors))
SELECT a.word_id, to_run, from_run, a.word, list_distance(a.vector, b.vector) AS shift,
       if(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector) > 0,
          round(1 - list_cosine_similarity(a.vector, b.vector), 9), NULL) AS distance
FROM steps JOIN sound a ON a.run_name = from_run
JOIN sound b ON b.run_name = to_run AND b.word_id = a.word_id"""


def score_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each cell's residual and loss for the latest run."""
    return _score_stored_cells(InputTables(spark, sf_dir)).drop("weight")


SCORE_CELLS_SQL = f"""
WITH {SCORED_CELLS} SELECT i, j, x, residual, loss FROM scored WHERE word_id = i"""


def total_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the training objective of every saved run, in total and per word."""
    inputs = InputTables(spark, sf_dir)
    run_names = model.get_run_names(inputs.vectors, inputs.biases)
    return objective.total_cost(inputs.cells, inputs.records(), run_names)


TOTAL_COST_SQL = f"""
WITH {VALID_CELLS}, {RECORDS},
losses AS (
    SELECT a.run_name,
           weight * (list_dot_product(a.vector, b.vector) + a.bias + b.bias - ln(x)) ** 2 AS loss
    FROM valid JOIN records a ON a.word_id = i
    LEFT JOIN records b ON b.word_id = j AND b.run_name = a.run_name),
costs AS (SELECT run_name, count(loss) AS cells, sum(loss) AS total FROM losses GROUP BY 1)
SELECT run_name, coalesce(words, 0) AS n_words, coalesce(cells, 0) AS n_cells,
       coalesce(total, 0) AS cost, cost / words AS cost_per_word
FROM (SELECT run_name FROM word_vectors UNION SELECT run_name FROM word_biases)
LEFT JOIN (SELECT run_name, count(*) AS words FROM records GROUP BY 1) USING (run_name)
LEFT JOIN costs USING (run_name)"""


def approx_total_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the latest run's cost and its standard error from one mini-batch."""
    inputs = InputTables(spark, sf_dir)
    return estimates.estimate_cost(inputs.cells, inputs.model())


def word_fit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each word's total loss and highest-loss context word for the latest run."""
    inputs = InputTables(spark, sf_dir)
    model_df = inputs.model()
    scored_cells = objective.score_cells(TiledMatrix(inputs.cells), model_df)
    return objective.word_fit_report(scored_cells, model_df)


WORD_FIT_REPORT_SQL = f"""
WITH {SCORED_CELLS}
SELECT word_id, word, count(x) AS n_cells, coalesce(sum(s.loss), 0) AS loss,
       first(context ORDER BY round(s.loss, 9) DESC, context_id) AS worst_context,
       first(s.loss ORDER BY round(s.loss, 9) DESC, context_id) AS worst_loss
FROM model LEFT JOIN scored s USING (word_id) GROUP BY 1, 2"""


def loss_by_count_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate loss by count bucket, to evaluate the weighting of rare and frequent pairs."""
    return objective.loss_by_count_band(_score_stored_cells(InputTables(spark, sf_dir)))


LOSS_BY_COUNT_BAND_SQL = f"""
WITH {SCORED_CELLS}
SELECT *, loss / nullif(sum(loss) OVER (), 0) AS loss_share
FROM (SELECT list_max([1::BIGINT << k FOR k IN range(63) IF x >> k > 0]) AS band,
             count(*) AS n_cells, avg(residual) AS mean_residual, sum(loss) AS loss
      FROM scored WHERE word_id = i GROUP BY 1)"""


def _score_stored_cells(inputs: InputTables) -> DataFrame:
    return objective.score_cells(TiledMatrix(inputs.cells), inputs.model())
