"""Train a model on a stored co-occurrence matrix and save it."""

from __future__ import annotations

import logging
import time
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wordloom.errors import StorageError
from wordloom.operators.descent import GradientDescent, IterationResult, training_cells
from wordloom.operators.matrix import matrix_stats
from wordloom.operators.model import init_model, filter_valid_records
from wordloom.operators.tiled_matrix import TiledMatrix
from wordloom.plans.parallel import repartition_if_few_files
from wordloom.schemas import Matrix
from wordloom.settings import Pacing, TrainingSettings
from wordloom.sources.models import MODEL, append_history, load_run, open_run
from wordloom.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InitialModel:
    """The model that training starts from, with a description of its origin."""

    model: DataFrame
    origin: str


@dataclass(frozen=True)
class TrainingRun:
    """The saved state of a training run.

    ``model`` has the columns ``word_id``, ``word``, ``vector`` and ``bias``, plus each word's
    ``n_cells`` and their total loss under the initial (``loss_before``) and saved (``loss``) model.
    """

    model: DataFrame
    iteration: int
    finished: bool
    n_cells: int
    cost_before: float
    cost: float


def load_warm_start(
    dictionary: DataFrame, models_dir: str, run_name: str, vector_size: int
) -> InitialModel:
    """Load the valid records of a saved run for a warm start."""
    model = filter_valid_records(
        load_run(dictionary, models_dir, run_name), vector_size
    )
    return InitialModel(model, f"run {run_name} in {models_dir}")


def train(
    matrix: Matrix,
    models_dir: str,
    run_name: str,
    settings: TrainingSettings = TrainingSettings(),
    initial: InitialModel | None = None,
    *,
    min_gain: float | None = None,
    pacing: Pacing = Pacing(),
) -> TrainingRun:
    """Fit a model to a matrix and save it as a named run in ``models_dir``.

    Without ``initial``, every dictionary word is randomly initialized. With ``min_gain``, training
    stops early once an iteration lowers the cost by no more than that fraction.

    The matrix statistics and settings are stored as run metadata, every iteration is appended to
    the directory's history, and the model is checkpointed during training. Calling this again
    resumes from the last complete checkpoint and produces the same model as an uninterrupted run;
    a finished run is returned unchanged.

    Raises ``DivergedError`` if the model overflows, and ``StorageError`` if a run with this name
    has different settings, a different initial model, or a matrix that differs in any cell or word.
    """
    spark = matrix.cells.sparkSession
    snapshot = open_run(spark, models_dir, run_name)
    initial = initial or InitialModel(
        init_model(repartition_if_few_files(matrix.dictionary, "word_id"), settings),
        "random",
    )
    stats = matrix_stats(matrix, with_checksum=True).first()
    run_config = {
        "matrix": stats.asDict(),
        "settings": asdict(settings),
        "start": initial.origin,
        "min_gain": min_gain,
    }
    log.info("run %s: %s", run_name, run_config)
    snapshot = _register_run(snapshot, run_config)
    if snapshot.notes["finished"]:
        return _load_run(snapshot)

    completed_iterations = snapshot.notes["iteration"]
    model = (
        snapshot.read(MODEL)
        if MODEL in snapshot.tables
        else initial.model.drop("loss_before")
    )
    if min_gain is not None:
        pacing = replace(pacing, report_every=1)
    tiled_matrix = TiledMatrix(matrix.cells, settings, (stats.n_rows, stats.vocab_size))
    with training_cells(tiled_matrix) as cells, GradientDescent(
        cells, model, settings, completed_iterations
    ) as optimizer:
        history = []
        for iteration in pacing.stops(completed_iterations, settings.iterations):
            history += _train_and_record_progress(
                optimizer, iteration, spark, models_dir, run_name
            )
            finished = iteration == settings.iterations or _has_converged(
                history, min_gain
            )
            if finished or pacing.saves_after(iteration):
                snapshot = _save_run(snapshot, optimizer.model, history, finished)
            if finished:
                break
    return _load_run(snapshot)


def _register_run(snapshot: Snapshot, run_config: dict[str, Any]) -> Snapshot:
    """Record the config of a new run, or verify that it matches that of the existing run."""
    if snapshot.version == 0:
        with snapshot.revise(setup=run_config, iteration=0, finished=False) as draft:
            return draft
    if snapshot.notes["setup"] != run_config:
        raise StorageError(
            f"{snapshot.root} was started as {snapshot.notes['setup']}, not as {run_config}; "
            "choose another run name"
        )
    return snapshot


def _train_and_record_progress(
    optimizer: GradientDescent,
    target_iteration: int,
    spark: SparkSession,
    models_dir: str,
    run_name: str,
) -> list[IterationResult]:
    start_time = time.monotonic()
    history = optimizer.advance(target_iteration)
    seconds_per_iteration = (time.monotonic() - start_time) / len(history)
    for result in history:
        result.require_finite()
        record = {
            "run_name": run_name,
            "iteration": result.iteration,
            "step": result.step,
            "batch_cells": result.batch_cells,
            "empty_batch": result.step is not None and result.batch_cells == 0,
            "cost": result.cost,
            "seconds": seconds_per_iteration,
        }
        append_history(spark, models_dir, record)
        log.info("%s", record)
    return history


def _has_converged(history: list[IterationResult], min_gain: float | None) -> bool:
    return (
        min_gain is not None and history[-1].cost >= (1 - min_gain) * history[-2].cost
    )


def _save_run(
    snapshot: Snapshot, model: DataFrame, history: list[IterationResult], finished: bool
) -> Snapshot:
    last = history[-1]
    with snapshot.revise(
        iteration=last.iteration,
        finished=finished,
        n_cells=last.n_cells,
        cost_before=snapshot.notes.get("cost_before", history[0].cost),
        cost=last.cost,
    ) as draft:
        draft.replace(MODEL, model)
    return draft


def _load_run(snapshot: Snapshot) -> TrainingRun:
    run_state = {
        name: value for name, value in snapshot.notes.items() if name != "setup"
    }
    return TrainingRun(snapshot.read(MODEL), **run_state)
