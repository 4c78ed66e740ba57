"""Queries that execute and compare full training runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.jobs import comparison, end_to_end, experiments, refresh, sections
from wordloom.jobs.meaning_shift import context_start, meaning_shift
from wordloom.jobs.training import TrainingRun, InitialModel, load_warm_start, train
from wordloom.operators.cooccurrence import build_document_matrix, build_matrix
from wordloom.operators.matrix import word_marginals
from wordloom.operators.tokens import build_corpus_from_lines
from wordloom.plans.scratch import new_scratch_path, materialize, store
from wordloom.queries.inputs import FIRST_RUN, LAST_RUN, InputTables
from wordloom.schemas import Matrix
from wordloom.settings import UNATTENDED_PACING, VECTOR_SIZE, Pacing, TrainingSettings
from wordloom.sources.matrices import load_genres, save_genre_matrices, save_matrix
from wordloom.sources.models import ModelRecords, read_history

WARM = TrainingSettings(step_size=1.0)
WARM_FULL_BATCH = replace(WARM, batch_fraction=1.0)
STEP_SIZES = [0.1, 1.0, 3.0, 10.0]
VECTOR_SIZES = [10, 25, 50]
GENRE_MIX = ["fiction", "speech"]
MAGAZINE = "genre = 'magazine'"


def train_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a randomly initialized model on the stored matrix and save it."""
    run = _train_from_random(InputTables(spark, sf_dir).matrix)
    return run.model.select("word_id", "word", "n_cells", "vector", "bias", "loss")


def resume_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warm-start training from the latest saved run and save the result as a new run."""
    inputs = InputTables(spark, sf_dir)
    models_dir = new_scratch_path(spark, "models")
    initial_model = _start(inputs, LAST_RUN)
    run = train(
        inputs.matrix, models_dir, "run4", WARM, initial_model, pacing=UNATTENDED_PACING
    )
    return run.model.selectExpr(
        "word_id",
        "word",
        "n_cells",
        "vector",
        "bias",
        "loss_before",
        "loss AS loss_after",
    )


def restart_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a run after iteration 7, then resume it from its last checkpoint."""
    inputs = InputTables(spark, sf_dir)
    models_dir = new_scratch_path(spark, "models")
    initial_model = _start(inputs, FIRST_RUN)
    train(
        inputs.matrix,
        models_dir,
        "long",
        WARM_FULL_BATCH,
        initial_model,
        pacing=Pacing(5, 5, stop_after=7),
    )
    run = train(
        inputs.matrix,
        models_dir,
        "long",
        WARM_FULL_BATCH,
        initial_model,
        pacing=Pacing(5, 5),
    )
    return run.model.select("word_id", "word", "vector", "bias")


def training_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model and return the step size, batch size and cost logged for each iteration."""
    inputs = InputTables(spark, sf_dir)
    models_dir = new_scratch_path(spark, "models")
    initial_model = _start(inputs, FIRST_RUN)
    train(inputs.matrix, models_dir, "followed", WARM_FULL_BATCH, initial_model)
    return read_history(spark, models_dir).select(
        "iteration", "step", "batch_cells", "cost"
    )


def train_until_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train from the latest run until the cost improves by 1% or less, up to 45 iterations."""
    inputs = InputTables(spark, sf_dir)
    settings = replace(WARM_FULL_BATCH, iterations=45)
    initial_model = _start(inputs, LAST_RUN)
    models_dir = new_scratch_path(spark, "models")
    run = train(
        inputs.matrix, models_dir, "converged", settings, initial_model, min_gain=0.01
    )
    metric_columns = {"iterations": F.lit(run.iteration), "cost": F.lit(run.cost)}
    return run.model.select("word_id", "word", "vector", "bias").withColumns(
        metric_columns
    )


def train_on_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train word vectors directly from the ``documents`` table."""
    document_matrix = build_document_matrix(InputTables(spark, sf_dir).documents)
    matrix = save_matrix(document_matrix, new_scratch_path(spark, "matrix"))
    run = _train_from_random(matrix)
    return run.model.select("word", "freq", "n_cells", "vector", "bias", "loss")


def text_to_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: count co-occurrences, train vectors and answer analogies."""
    inputs = InputTables(spark, sf_dir)
    input_glob = inputs.export_lines()
    work_dir = new_scratch_path(spark, "workspace")
    answers = end_to_end.text_to_answers(
        input_glob, inputs.questions, work_dir, pacing=UNATTENDED_PACING
    )
    return answers.select(
        "question_id",
        "answerable",
        "vocab_size",
        "n_cells",
        "cost",
        "place",
        "top_words",
    )


def update_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the latest saved run with new text, without retraining from scratch."""
    inputs = InputTables(spark, sf_dir)
    tokens = build_corpus_from_lines(inputs.lines).tokens
    output_dir = new_scratch_path(spark, "updated")
    initial_model = _start(inputs, LAST_RUN)
    matrix, run = refresh.update_model(
        inputs.matrix, initial_model, tokens, output_dir, pacing=UNATTENDED_PACING
    )
    model_with_totals = run.model.join(
        word_marginals(matrix).select("word_id", "total_x"), "word_id"
    )
    return model_with_totals.select(
        "word", "warm", "n_cells", "total_x", "vector", "bias", "loss"
    )


def fold_in_new_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit vectors for out-of-vocabulary words in new text, keeping the latest saved run frozen."""
    inputs = InputTables(spark, sf_dir)
    tokens = build_corpus_from_lines(inputs.lines).tokens
    return refresh.fold_in_new_words(
        inputs.dictionary, inputs.model(), tokens, WARM_FULL_BATCH
    )


def successive_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track cost and analogy ranks over three runs, each warm-started from the previous one."""
    inputs = InputTables(spark, sf_dir)
    models_dir = new_scratch_path(spark, "models")
    return experiments.successive_runs(inputs.matrix, inputs.questions, models_dir)


def compare_own_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train two more runs, store them with the saved ones, and compare all of them."""
    inputs = InputTables(spark, sf_dir)
    saved_records = ModelRecords(inputs.vectors, inputs.biases)
    work_dir = new_scratch_path(spark, "own-runs")
    records = comparison.train_further_runs(
        inputs.matrix,
        saved_records,
        LAST_RUN,
        ["run4", "run5"],
        work_dir,
        WARM_FULL_BATCH,
    )
    return comparison.compare_runs(inputs.matrix, records, inputs.questions)


def compare_corpora(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the magazine subset and on the full corpus, and compare their sizes and costs."""
    return sections.compare_sizes_and_costs(
        _train_magazine_and_full(InputTables(spark, sf_dir))
    )


def analogy_places_by_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each expected answer's rank between the magazine and full-corpus models.

    Both are initialized from word contexts: one run from random weights still ranks at chance.
    """
    inputs = InputTables(spark, sf_dir)
    trained_sections = _train_magazine_and_full(inputs, context_start)
    return sections.compare_analogy_places(trained_sections, inputs.questions)


def train_genre_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save per-genre counts once, then train on only the saved fiction and speech counts."""
    tokens = build_corpus_from_lines(
        InputTables(spark, sf_dir).lines, keep=["genre"]
    ).tokens
    genres_dir = new_scratch_path(spark, "genres")
    save_genre_matrices(build_matrix(tokens, by=["genre"]), genres_dir)
    dictionary, cells = load_genres(spark, genres_dir, GENRE_MIX)
    run = _train_from_random(Matrix(dictionary, store(cells)))
    return run.model.select("word", "n_cells", "vector", "bias", "loss")


def step_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare step sizes by divergence and cost reduction, starting from the first saved run."""
    inputs = InputTables(spark, sf_dir)
    initial_model = materialize(inputs.model(FIRST_RUN))
    return experiments.step_size_sweep(inputs.cells, initial_model, STEP_SIZES)


def vector_size_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare vector sizes by their loss on a 10% holdout set of cells."""
    is_holdout = F.expr("(i % 10 + j % 10) % 10 = 0")
    return experiments.vector_size_holdout(
        InputTables(spark, sf_dir).matrix, VECTOR_SIZES, is_holdout
    )


def genre_meaning_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank words by how much their neighbors differ between the magazine and full corpora."""
    lines = InputTables(spark, sf_dir).lines
    return meaning_shift(
        lines, F.expr(MAGAZINE), new_scratch_path(spark, "meaning-shift")
    )


def _start(inputs: InputTables, run_name: str) -> InitialModel:
    return load_warm_start(inputs.dictionary, inputs.folder, run_name, VECTOR_SIZE)


def _train_from_random(matrix: Matrix) -> TrainingRun:
    models_dir = new_scratch_path(matrix.cells.sparkSession, "models")
    return train(matrix, models_dir, "run1", pacing=UNATTENDED_PACING)


def _train_magazine_and_full(
    inputs: InputTables,
    start: Callable[[Matrix, TrainingSettings], InitialModel] | None = None,
) -> dict[str, sections.Section]:
    section_filters = {"magazine": F.expr(MAGAZINE), "full": F.lit(True)}
    output_dir = new_scratch_path(inputs.spark, "corpora")
    return sections.train_sections(
        inputs.lines, section_filters, output_dir, start=start
    )
