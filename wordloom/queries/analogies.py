"""Queries that evaluate the saved models on ``analogy_questions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.evaluation import evaluate
from wordloom.operators import analogies
from wordloom.operators.model import get_run_names
from wordloom.queries.common_sql import KNOWN_WORDS
from wordloom.queries.inputs import LAST_RUN, SAVED_RUNS, InputTables

_RESOLVED = f"""{KNOWN_WORDS},
resolved AS (
    SELECT q.*, a.vector AS va, b.vector AS vb, c.vector AS vc, e.vector AS ve,
           va IS NOT NULL AND vb IS NOT NULL AND vc IS NOT NULL AS answerable,
           1 - list_cosine_similarity(va, vb) AS ab, 1 - list_cosine_similarity(vc, ve) AS ce
    FROM analogy_questions q
    LEFT JOIN known a ON a.word = word_a LEFT JOIN known b ON b.word = word_b
    LEFT JOIN known c ON c.word = word_c LEFT JOIN known e ON e.word = expected)"""

_RANKINGS = f"""{_RESOLVED},
posed AS MATERIALIZED (
    SELECT a.run_name, question_id, expected, c.vector AS vc,
           1 - list_cosine_similarity(a.vector, b.vector) AS ab
    FROM analogy_questions JOIN known_by_run a ON a.word = word_a
    LEFT JOIN known_by_run b ON b.word = word_b AND b.run_name = a.run_name
    LEFT JOIN known_by_run c ON c.word = word_c AND c.run_name = a.run_name),
scores AS MATERIALIZED (
    SELECT run_name, question_id, word_id, word, word = expected AS is_expected,
           round(abs(ab - (1 - list_cosine_similarity(vc, vector))), 9) AS score
    FROM posed JOIN known_by_run USING (run_name)),
rankings AS (
    SELECT *, row_number() OVER best - 1 AS place FROM scores WHERE score IS NOT NULL
    WINDOW best AS (PARTITION BY run_name, question_id ORDER BY score, word_id)),
ranking AS (FROM rankings WHERE run_name = 'run3')"""


def evaluate_analogies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full evaluation: each question's top ten answers and its expected answer's rank."""
    return evaluate(sf_dir, sf_dir, LAST_RUN, InputTables(spark, sf_dir).questions)


EVALUATE_ANALOGIES_SQL = f"""
WITH {_RANKINGS}
SELECT question_id, answerable, round(ab - ce, 9) AS gap,
       min(r.place) FILTER (is_expected) AS place,
       list(word ORDER BY r.place) FILTER (r.place < 10) AS top_words,
       list(score ORDER BY r.place) FILTER (r.place < 10) AS top_scores
FROM resolved LEFT JOIN ranking r USING (question_id) GROUP BY 1, 2, 3"""


def question_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the last run can answer each question, and any out-of-vocabulary words."""
    inputs = InputTables(spark, sf_dir)
    return analogies.question_coverage(inputs.questions, inputs.known_words())


QUESTION_COVERAGE_SQL = f"""
WITH {_RESOLVED}
SELECT question_id, answerable, ve IS NOT NULL AS expected_known,
       list_sort(list_distinct([if(va IS NULL, word_a, NULL), if(vb IS NULL, word_b, NULL),
                                if(vc IS NULL, word_c, NULL), if(ve IS NULL, expected, NULL)]))
           AS unknown_words
FROM resolved"""


def analogy_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the cosine distances of the given pair and the expected pair for each question."""
    inputs = InputTables(spark, sf_dir)
    return analogies.analogy_gap(inputs.questions, inputs.known_words())


ANALOGY_GAP_SQL = f"""
WITH {_RESOLVED}
SELECT question_id, round(ab, 9) AS d_ab, round(ce, 9) AS d_ce, round(ab - ce, 9) AS gap
FROM resolved"""


def analogy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every word as a candidate answer to every question."""
    inputs = InputTables(spark, sf_dir)
    return analogies.analogy_scores(inputs.questions, inputs.known_words())


ANALOGY_SCORES_SQL = (
    f"WITH {_RANKINGS} SELECT question_id, word_id, word, score FROM ranking"
)


def analogy_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rank of each question's expected word among all words."""
    inputs = InputTables(spark, sf_dir)
    return analogies.analogy_rank(inputs.questions, inputs.known_words())


ANALOGY_RANK_SQL = f"""
WITH {_RANKINGS}
SELECT question_id, expected, place, (SELECT count(*) FROM known) AS n_candidates
FROM analogy_questions LEFT JOIN (FROM ranking WHERE is_expected) USING (question_id)"""


def analogy_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten answers to each question."""
    inputs = InputTables(spark, sf_dir)
    return analogies.analogy_top_k(inputs.questions, inputs.known_words())


ANALOGY_TOP_K_SQL = f"""
WITH {_RANKINGS}
SELECT question_id, place::INTEGER AS place, word, score FROM ranking WHERE place < 10"""


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each expected answer's rank in the three successive runs, one column per run."""
    inputs = InputTables(spark, sf_dir)
    known_words = inputs.known_words_by_run(SAVED_RUNS)
    return analogies.compare_models(inputs.questions, known_words, SAVED_RUNS)


COMPARE_MODELS_SQL = f"""
WITH {_RANKINGS}
SELECT question_id, min(place) FILTER (run_name = 'run1') AS place_run1,
       min(place) FILTER (run_name = 'run2') AS place_run2,
       min(place) FILTER (run_name = 'run3') AS place_run3
FROM analogy_questions LEFT JOIN (FROM rankings WHERE is_expected) USING (question_id) GROUP BY 1"""


def analogy_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each saved run's results by question category."""
    inputs = InputTables(spark, sf_dir)
    run_names = get_run_names(inputs.vectors)
    return analogies.analogy_summary(
        inputs.questions, inputs.known_words_by_run(), run_names
    )


ANALOGY_SUMMARY_SQL = f"""
WITH {_RANKINGS}
SELECT run_name, category, count(*) AS n_questions, count(place) AS n_ranked,
       count(*) FILTER (place < 10) AS n_top10, median(place::DOUBLE) AS median_place,
       avg(1 / (place + 1)) AS mean_reciprocal
FROM (SELECT *, unnest((SELECT list(DISTINCT run_name) FROM word_vectors)) AS run_name
      FROM analogy_questions)
LEFT JOIN (FROM rankings WHERE is_expected) USING (run_name, question_id)
GROUP BY 1, 2"""


def analogy_by_offset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten answers by the vector offset method, which accounts for direction."""
    inputs = InputTables(spark, sf_dir)
    return analogies.analogy_by_offset(inputs.questions, inputs.known_words())


ANALOGY_BY_OFFSET_SQL = f"""
WITH {_RESOLVED},
targets AS MATERIALIZED (
    SELECT *, [vb[k] / sqrt(list_dot_product(vb, vb)) - va[k] / sqrt(list_dot_product(va, va))
               + vc[k] / sqrt(list_dot_product(vc, vc)) FOR k IN range(1, 51)] AS target
    FROM resolved WHERE answerable),
scores AS (
    SELECT question_id, word_id, word,
           round(list_cosine_similarity(target, vector), 9) AS similarity,
           coalesce(word = expected, false) AS is_expected
    FROM targets JOIN known ON word NOT IN (word_a, word_b, word_c)
    WHERE list_dot_product(target, target) > 0)
SELECT question_id, (row_number() OVER best - 1)::INTEGER AS place, word, similarity, is_expected
FROM scores WINDOW best AS (PARTITION BY question_id ORDER BY similarity DESC, word_id)
QUALIFY place < 10"""
