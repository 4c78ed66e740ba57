"""Tests that alternative tile layouts produce the same model with less shuffle I/O."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_table, measure_shuffle_bytes
from wordloom import TrainingSettings
from wordloom.kernels.descent import _serialize, _deserialize
from wordloom.operators import tiled_matrix
from wordloom.operators.descent import GradientDescent, training_cells
from wordloom.operators.gradients import aggregate_gradients
from wordloom.operators.model import init_model
from wordloom.operators.tiled_matrix import MAX_TILE_CELLS, TiledMatrix

N_WORDS = 9000


@pytest.fixture(scope="module")
def cells(spark):
    """Return a sparse matrix pairing each word with about ten others, skewed toward low IDs."""
    i = np.arange(1, N_WORDS).repeat(12)
    j = (i ** np.random.default_rng(0).random(len(i))).astype(int) - 1
    rows = [(i, j, 1 + i % 7) for i, j in set(zip(i.tolist(), j.tolist()))]
    return spark.createDataFrame(rows, "i bigint, j bigint, x bigint").checkpoint()


@pytest.fixture(scope="module")
def start(spark):
    return init_model(
        spark.range(N_WORDS).selectExpr("id AS word_id", "string(id) AS word")
    )


def run_gradient_descent(
    layout, initial_model, settings=TrainingSettings(iterations=1)
):
    """Train a model and return it with the training history and shuffle bytes per job."""
    with training_cells(layout) as packed, GradientDescent(
        packed, initial_model, settings
    ) as descent:
        shuffle_bytes = []
        materialize = descent._scratch.materialize

        def measure_and_materialize(df):
            if "payload" in df.columns:
                shuffle_bytes.append(sum(measure_shuffle_bytes(df).values()))
            return materialize(df)

        descent._scratch.materialize = measure_and_materialize
        history = descent.finish()
        return descent.model.toArrow().sort_by("word_id"), history, shuffle_bytes


def test_only_large_highly_replicated_models_are_split_into_waves():
    split = tiled_matrix.split_into_waves
    model_size = 2**29
    assert split(128, 16 * model_size, model_size, 12) == [
        range(n, n + 32) for n in range(0, 128, 32)
    ]
    assert split(18, 6 * model_size, model_size, 12) == [range(18)]
    assert split(128, 16_000, 1000, 12) == [range(128)]


def test_waves_produce_same_model_with_lower_peak_shuffle_size(cells, start):
    layout = TiledMatrix(cells, size=(8 * MAX_TILE_CELLS, 0))
    expected_gradients = aggregate_gradients(layout, start).toArrow()
    *expected, [single_wave_bytes] = run_gradient_descent(layout, start)
    layout.waves = [range(3), range(3, 6), range(6, 8)]
    *actual, bytes_per_wave = run_gradient_descent(layout, start)
    assert actual == expected and max(bytes_per_wave) < 0.5 * single_wave_bytes
    assert_same_table(aggregate_gradients(layout, start).toArrow(), expected_gradients)


def build_grid_layout(cells, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(tiled_matrix, "STRIP_ATTEMPTS", 0)
        return TiledMatrix(cells)


def test_strip_layout_matches_grid_with_less_shuffle_on_sparse_matrix(
    cells, start, monkeypatch
):
    full_batch_settings = TrainingSettings(iterations=1, batch_fraction=1)
    expected, _, grid_bytes = run_gradient_descent(
        build_grid_layout(cells, monkeypatch), start, full_batch_settings
    )
    actual, _, strip_bytes = run_gradient_descent(
        TiledMatrix(cells), start, full_batch_settings
    )
    assert_same_table(actual, expected)
    assert sum(strip_bytes) < 0.75 * sum(grid_bytes)


def test_strip_count_increases_until_each_strip_fits(cells):
    layout = TiledMatrix(
        cells, TrainingSettings(tiled_matrix.MAX_TILE_COMPONENTS // 2500)
    )
    tile_words_df = layout.cells.selectExpr("tile", "explode(array(i, j))").distinct()
    assert (
        layout.has_strips
        and max(dict(tile_words_df.groupBy("tile").count().collect()).values()) < 2750
    )


def test_falls_back_to_grid_when_hub_word_has_largest_id(spark):
    star_df = spark.range(N_WORDS).selectExpr(f"{N_WORDS}L AS i", "id AS j", "1L AS x")
    high_dim_settings = TrainingSettings(tiled_matrix.MAX_TILE_COMPONENTS // 2500)
    assert not TiledMatrix(star_df, high_dim_settings, (N_WORDS, N_WORDS)).has_strips


def test_shard_does_not_send_duplicate_vectors_to_own_strip(spark, start):
    star_df = spark.range(1, N_WORDS).selectExpr("id AS i", "0L AS j", "2L AS x")
    layout = TiledMatrix(star_df, size=(N_WORDS, N_WORDS))
    _, [metrics], [shuffle_bytes] = run_gradient_descent(
        layout, start, TrainingSettings(iterations=0)
    )
    # The model is shuffled to shards, to tiles and back. A separate block would be a fourth copy.
    assert metrics.n_cells == N_WORDS - 1 and shuffle_bytes < 4 * N_WORDS * 400


def test_vector_serialization_is_compact_and_lossless():
    vectors = np.random.default_rng(0).random((1000, 50))
    vectors[0, :6] = np.nan, np.inf, -np.inf, -0.0, 5e-324, -1e308
    assert len(_serialize(vectors)) < 0.9 * vectors.nbytes
    for original in (vectors, vectors[:0], vectors.T, vectors[::3, :1]):
        restored = _deserialize(pa.scalar(_serialize(original)))
        assert (
            restored.shape == original.shape
            and restored.tobytes() == original.tobytes()
        )
