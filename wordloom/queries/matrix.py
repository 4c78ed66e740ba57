"""Validation and statistics queries for the stored matrix (``word_keys`` and ``cooc_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.audits import audit_matrix
from wordloom.operators import components, estimates, matrix
from wordloom.operators.matrix import filter_valid_cells
from wordloom.plans.scratch import new_scratch_path
from wordloom.queries.common_sql import VALID_CELLS
from wordloom.queries.inputs import InputTables
from wordloom.sources import matrices

PERCENTS = [25, 50, 75, 90, 95, 99]


def load_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every stored cell and quarantine those that cannot be used for training."""
    return audit_matrix(spark, sf_dir, new_scratch_path(spark, "quarantine"))


LOAD_MATRIX_SQL = """
SELECT i, j, x, a.word AS word_i, b.word AS word_j,
       CASE WHEN i <= j THEN 'bad_order' WHEN x < 1 THEN 'bad_count'
            WHEN a.word IS NULL OR b.word IS NULL THEN 'unknown_id' ELSE 'ok' END AS status
FROM cooc_cells LEFT JOIN word_keys a ON a.word_id = i LEFT JOIN word_keys b ON b.word_id = j"""


def save_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the valid cells and the dictionary with contiguous word ids, and read them back."""
    compacted_matrix = matrix.compact_word_ids(InputTables(spark, sf_dir).matrix)
    saved_matrix = matrices.save_matrix(
        compacted_matrix, new_scratch_path(spark, "matrix")
    )
    return matrix.with_words(saved_matrix).select("i", "j", "word_i", "word_j", "x")


SAVE_MATRIX_SQL = f"""
WITH {VALID_CELLS},
ids AS (SELECT *, row_number() OVER (ORDER BY word_id) - 1 AS new_id FROM word_keys)
SELECT a.new_id AS i, b.new_id AS j, a.word AS word_i, b.word AS word_j, x
FROM valid JOIN ids a ON a.word_id = valid.i JOIN ids b ON b.word_id = valid.j"""


def matrix_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report size and density statistics for the stored matrix and dictionary."""
    return matrix.matrix_stats(InputTables(spark, sf_dir).matrix)


MATRIX_STATS_SQL = f"""
WITH {VALID_CELLS}
SELECT *, n_cells / nullif(vocab_size * (vocab_size - 1) / 2, 0) AS density
FROM (SELECT (SELECT count(*) FROM cooc_cells) AS n_rows, count(*) AS n_cells,
             coalesce(sum(x), 0)::BIGINT AS total_x, (SELECT count(*) FROM word_keys) AS vocab_size,
             (SELECT max(word_id) FROM word_keys) AS max_id
      FROM valid)"""


def weight_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid cell with its training weight and regression target."""
    return matrix.weight_cells(filter_valid_cells(InputTables(spark, sf_dir).matrix))


WEIGHT_CELLS_SQL = (
    f"WITH {VALID_CELLS} SELECT i, j, x, weight, ln(x) AS log_x FROM valid"
)


def word_marginals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute marginal totals per word, to identify high-degree and untrainable words."""
    return matrix.word_marginals(InputTables(spark, sf_dir).matrix)


WORD_MARGINALS_SQL = f"""
WITH {VALID_CELLS}
SELECT word_id, word, count(x) AS n_cells, coalesce(sum(x), 0)::BIGINT AS total_x,
       coalesce(sum(weight), 0) AS total_weight
FROM word_keys LEFT JOIN sides USING (word_id) GROUP BY 1, 2"""


def top_contexts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent context words for each word."""
    return matrix.top_contexts(InputTables(spark, sf_dir).matrix)


TOP_CONTEXTS_SQL = f"""
WITH {VALID_CELLS}
SELECT a.word_id,
       (row_number() OVER (PARTITION BY a.word ORDER BY x DESC, context_id) - 1)::INTEGER AS place,
       a.word, b.word AS context, x
FROM sides JOIN word_keys a USING (word_id) JOIN word_keys b ON b.word_id = context_id
QUALIFY place < 10"""


def word_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pointwise mutual information (PMI) per pair, a baseline that needs no training."""
    return matrix.word_association(InputTables(spark, sf_dir).matrix)


WORD_ASSOCIATION_SQL = f"""
WITH {VALID_CELLS}, masses AS (SELECT word_id, sum(x)::DOUBLE AS m FROM sides GROUP BY 1)
SELECT i, j, x, round(ln(x * (SELECT sum(m) FROM masses) / (a.m * b.m)), 9) AS pmi
FROM valid JOIN masses a ON a.word_id = i JOIN masses b ON b.word_id = j"""


def word_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the word graph's connected components. Vectors are only comparable within one."""
    return components.word_components(InputTables(spark, sf_dir).matrix)


WORD_COMPONENTS_SQL = f"""
WITH RECURSIVE {VALID_CELLS},
reached(source, word_id) AS (
    SELECT word_id, word_id FROM word_keys WHERE word_id NOT IN (SELECT i FROM valid)
    UNION
    SELECT source, context_id FROM reached JOIN sides USING (word_id))
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT word_id, word, min(source) AS component
      FROM word_keys JOIN reached USING (word_id) GROUP BY 1, 2)"""


def approx_count_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the cell counts, to help choose the training weight cutoff."""
    return estimates.count_quantiles(
        filter_valid_cells(InputTables(spark, sf_dir).matrix), PERCENTS
    )
