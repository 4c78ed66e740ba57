"""Tests for the training loop and job: numerics, randomness, pause/resume and failure handling."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests import by_hand
from tests.comparing import parametrize_queries, get_executed_plan, rows_of, run_sql
from wordloom import DivergedError, Pacing, StorageError, TrainingSettings
from wordloom.jobs.training import InitialModel, load_warm_start, train
from wordloom.kernels.descent import TrainingPass, work_tile
from wordloom.operators.descent import GradientDescent, training_cells
from wordloom.operators.model import init_model
from wordloom.operators.tiled_matrix import MAX_TILE_CELLS, TiledMatrix
from wordloom.queries.matrix import WEIGHT_CELLS_SQL
from wordloom.schemas import Matrix
from wordloom.sources.matrices import load_matrix
from wordloom.sources.models import open_run, read_history

SHORT_RUN_SETTINGS = TrainingSettings(vector_size=4, iterations=4)


@pytest.fixture(scope="module")
def matrix(spark, odd_tables):
    return load_matrix(spark, odd_tables)


@pytest.fixture(scope="module")
def unbroken(matrix, tmp_path_factory):
    return train(
        matrix, str(tmp_path_factory.mktemp("models")), "unbroken", SHORT_RUN_SETTINGS
    )


def test_single_step_matches_hand_computed_values(spark, tmp_path):
    rows = [(n, f"w{n}", [0.1 + n / 5, 0.2 + n / 5], 0.1 + n / 10) for n in range(4)]
    model = spark.createDataFrame(rows, ["word_id", "word", "vector", "bias"])
    cells = spark.createDataFrame([(1, 0, 1), (2, 0, 10), (2, 1, 200)], ["i", "j", "x"])
    settings = TrainingSettings(
        vector_size=2, iterations=1, step_size=1, batch_fraction=1
    )
    run = train(
        Matrix(model, cells),
        str(tmp_path),
        "run",
        settings,
        InitialModel(model, "paper"),
    )
    assert (run.cost_before, run.cost) == approx((19.972391, 16.718845))
    actual = [
        [*vector, bias]
        for _, vector, bias in rows_of(run.model, "word", "vector", "bias")
    ]
    expected = [
        [0.175081, 0.289838, 0.247568],
        [1.401431, 1.721199, 2.397676],
        [1.176653, 1.512474, 2.658210],
        [0.7, 0.8, 0.4],
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@parametrize_queries("odd_tables", "aggregate_gradients")
def test_gradient_matches_finite_difference_of_half_cost(result, odd_rows):
    model = by_hand.load_stored_model(odd_rows, "run3")
    counts = by_hand.load_stored_counts(odd_rows)
    delta = 1e-6 * np.random.default_rng(0).normal(size=51)
    for row in result.rows:
        word = dict(odd_rows["word_keys"])[row.word_id]
        cost_plus, cost_minus = (
            by_hand.cost(model | {word: model[word] + s * delta}, counts)
            for s in (1, -1)
        )
        assert np.dot([*row.grad, row.grad_bias], delta) == approx(
            (cost_plus - cost_minus) / 4, rel=1e-4
        )


@parametrize_queries("larger_tables", "init_model")
def test_initial_parameters_are_uniform_and_independent(result):
    params = np.array([[*row.vector, row.bias] for row in result.rows])
    sampling_error = len(params) ** -0.5
    assert params.shape[1] == 51 and 0 <= params.min() and params.max() < 1
    assert np.abs(params.mean(0) - 0.5).max() < 1.2 * sampling_error
    assert (
        np.abs(np.histogram(params, 10, (0, 1))[0] / params.size - 0.1).max()
        < 0.2 * sampling_error
    )
    assert np.abs(np.corrcoef(params.T) - np.eye(51)).max() < 5 * sampling_error


def test_initial_parameters_depend_on_seed_but_not_partitioning(matrix):
    initial_rows = rows_of(init_model(matrix.dictionary))
    assert rows_of(init_model(matrix.dictionary.repartition(5))) == initial_rows
    reseeded_rows = rows_of(init_model(matrix.dictionary, TrainingSettings(seed=1)))
    assert all(
        original != reseeded for original, reseeded in zip(initial_rows, reseeded_rows)
    )


@parametrize_queries("larger_tables", "sample_minibatch")
def test_minibatches_are_sampled_independently(result):
    n_cells = len(run_sql(WEIGHT_CELLS_SQL, result.folder))
    batches = {iteration: set() for iteration in range(1, 16)}
    for row in result.rows:
        batches[row.iteration].add((row.i, row.j))
    assert sum(map(len, batches.values())) == len(result.table)
    for size in (1, 2, 3):
        for subset in combinations(batches.values(), size):
            assert (
                abs(len(set.intersection(*subset)) - 0.3**size * n_cells)
                < 1.6 * n_cells**0.5
            )


def test_model_is_independent_of_tiles_shards_and_row_order(matrix, unbroken):
    tiled_matrix = TiledMatrix(
        matrix.cells.repartition(5), size=(18 * MAX_TILE_CELLS, 0)
    )
    assert tiled_matrix.n_tiles == 18
    tiled_matrix.max_tile_words = 2
    with training_cells(tiled_matrix) as cells:
        descent = GradientDescent(
            cells,
            init_model(matrix.dictionary.repartition(4), SHORT_RUN_SETTINGS),
            SHORT_RUN_SETTINGS,
        )
        assert descent.finish()[-1].cost == approx(unbroken.cost, rel=1e-12)
    actual, expected = (
        rows_of(m, "word", "vector") for m in (descent.model, unbroken.model)
    )
    assert actual == [(word, approx(vector, rel=1e-12)) for word, vector in expected]


def test_run_recovers_from_tile_cache_eviction(matrix, unbroken):
    with training_cells(TiledMatrix(matrix.cells, SHORT_RUN_SETTINGS)) as cells:
        descent = GradientDescent(
            cells, init_model(matrix.dictionary, SHORT_RUN_SETTINGS), SHORT_RUN_SETTINGS
        )
        descent.advance(2)
        cells.tiles.unpersist(blocking=True)
        descent.finish()
    assert rows_of(descent.model) == rows_of(unbroken.model)


def test_tiles_stay_cached_when_another_run_on_same_matrix_finishes(
    matrix, unbroken, tmp_path
):
    with training_cells(TiledMatrix(matrix.cells, SHORT_RUN_SETTINGS)) as cells:
        descent = GradientDescent(
            cells, init_model(matrix.dictionary, SHORT_RUN_SETTINGS), SHORT_RUN_SETTINGS
        )
        descent.advance(2)
        assert train(matrix, str(tmp_path), "other", SHORT_RUN_SETTINGS).finished
        assert "InMemoryTableScan" in get_executed_plan(cells.tiles.select("tile"))
        descent.finish()
    assert rows_of(descent.model) == rows_of(unbroken.model)


def test_concurrent_runs_match_single_run(matrix, unbroken, tmp_path):
    with ThreadPoolExecutor(4) as pool:
        runs = pool.map(
            lambda name: train(matrix, str(tmp_path), name, SHORT_RUN_SETTINGS),
            "abcdef",
        )
        assert all(rows_of(run.model) == rows_of(unbroken.model) for run in runs)


def test_missing_cells_error_includes_tile_id():
    messages = pa.table({"tile": [3], "shard": [0], "payload": [b""]})
    with pytest.raises(
        RuntimeError, match="tile 3 was sent vectors, but its cells are missing"
    ):
        work_tile(messages[:0], messages, TrainingPass(0, None, None, True))


def test_rejects_resuming_on_different_matrix_with_same_totals(spark, tmp_path):
    words = spark.sql("SELECT id AS word_id, string(id) AS word FROM range(3)")
    first_cells, second_cells = (
        spark.sql(f"SELECT 2L AS i, {j}L AS j, 4L AS x") for j in (0, 1)
    )
    settings = replace(SHORT_RUN_SETTINGS, iterations=0)
    train(Matrix(words, first_cells), str(tmp_path), "run", settings)
    with pytest.raises(StorageError, match="choose another run name"):
        train(Matrix(words, second_cells), str(tmp_path), "run", settings)


def test_resumed_run_matches_uninterrupted_run(spark, matrix, unbroken, tmp_path):
    models_dir = str(tmp_path)
    paused = train(
        matrix, models_dir, "run", SHORT_RUN_SETTINGS, pacing=Pacing(stop_after=1)
    )
    assert (paused.iteration, paused.finished) == (1, False)
    # Simulate a write that failed before it was committed.
    uncommitted_dir = tmp_path / "runs/run/model/000003-broken"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_text("not Parquet")

    finished = train(matrix, models_dir, "run", SHORT_RUN_SETTINGS)
    assert rows_of(finished.model) == rows_of(unbroken.model)
    assert replace(finished, model=None) == replace(unbroken, model=None)
    assert rows_of(read_history(spark, models_dir), "iteration") == [
        (n,) for n in range(5)
    ]
    assert (
        len(
            set(
                rows_of(
                    read_history(spark, models_dir).where("iteration > 0"), "seconds"
                )
            )
        )
        == 4
    )

    files = sorted(tmp_path.rglob("*"))
    assert train(matrix, models_dir, "run", SHORT_RUN_SETTINGS).finished
    assert sorted(tmp_path.rglob("*")) == files
    with pytest.raises(StorageError, match="choose another run name"):
        train(matrix, models_dir, "run", replace(SHORT_RUN_SETTINGS, seed=1))


def test_empty_batches_are_recorded_and_leave_model_unchanged(spark, matrix, tmp_path):
    settings = replace(SHORT_RUN_SETTINGS, iterations=2, batch_fraction=0)
    run = train(matrix, str(tmp_path), "idle", settings)
    initial_model = init_model(matrix.dictionary, settings)
    assert rows_of(run.model, *initial_model.columns) == rows_of(initial_model)
    history = rows_of(read_history(spark, str(tmp_path)), "iteration", "empty_batch")
    assert history == [(0, False), (1, True), (2, True)]
    metadata = open_run(spark, str(tmp_path), "idle").notes["setup"]
    assert (
        metadata["matrix"]["n_cells"] == run.n_cells
        and metadata["matrix"]["max_id"] == 2**40 + 3
    )

    reindexed_dictionary = matrix.dictionary.selectExpr(
        "word_id + 1 AS word_id", "word"
    )
    reloaded_model = load_warm_start(
        reindexed_dictionary, str(tmp_path), "idle", SHORT_RUN_SETTINGS.vector_size
    ).model
    assert rows_of(reloaded_model, "word", "vector") == rows_of(
        initial_model, "word", "vector"
    )


def test_diverging_run_raises_without_saving_model(spark, matrix, tmp_path):
    with pytest.raises(DivergedError, match="no longer finite after iteration"):
        train(
            matrix, str(tmp_path), "wild", replace(SHORT_RUN_SETTINGS, step_size=1e40)
        )
    assert open_run(spark, str(tmp_path), "wild").tables == {}


@pytest.mark.parametrize(
    ("pacing", "done", "iterations", "stops"),
    [
        (Pacing(), 0, 3, [1, 2, 3]),
        (Pacing(report_every=8), 0, 15, [8, 15]),
        (Pacing(), 0, 0, [0]),
        (Pacing(4, 6, stop_after=9), 0, 15, [4, 6, 8, 9]),
        (Pacing(4, 6, stop_after=9), 9, 15, [12, 15]),
    ],
)
def test_pacing_returns_expected_stop_iterations(pacing, done, iterations, stops):
    assert pacing.stops(done, iterations) == stops


@pytest.mark.parametrize(
    "fault",
    [{"vector_size": 0}, {"iterations": -1}, {"step_size": 0}, {"batch_fraction": 1.5}],
)
def test_rejects_invalid_settings(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        TrainingSettings(**fault)
