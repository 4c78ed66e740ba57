"""The stages of a gradient descent step: sampling, per-cell gradients, aggregation and update.

Gradients are taken of half the cost, and each word is updated with the mean gradient of its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.vectors import vector_sum
from wordloom.kernels.draws import (
    SAMPLE_KEY_SQL,
    BatchSampler,
    is_sampled,
    create_batch_sampler,
)
from wordloom.kernels.gradients import sum_tile
from wordloom.operators.matrix import symmetrize_cells
from wordloom.operators.tiled_matrix import TiledMatrix
from wordloom.plans.lookup import Lookup
from wordloom.plans.scratch import Scratch
from wordloom.settings import VECTOR_SIZE, TrainingSettings, require


def get_batch_draw(iteration: int, settings: TrainingSettings) -> BatchSampler:
    """Return the mini-batch sampler for an iteration. Sampling is independent of cell counts."""
    return create_batch_sampler(settings.seed + iteration, settings.batch_fraction)


def in_minibatch(iteration: int, settings: TrainingSettings) -> Column:
    """Return a predicate that is true for the cells in the given iteration's mini-batch."""
    return is_sampled(F.expr(SAMPLE_KEY_SQL), get_batch_draw(iteration, settings))


def sample_minibatches(
    cells: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the cells sampled in each training ``iteration``, using a single scan."""
    require(settings.iterations >= 1, "a run without iterations has no batches")
    samplers_sql = ", ".join(
        "({}, {}L, {}L, {}D)".format(iteration, *get_batch_draw(iteration, settings))
        for iteration in range(1, settings.iterations + 1)
    )
    fields = ", ".join(["iteration", *BatchSampler._fields])
    candidates = cells.selectExpr(f"inline(array({samplers_sql})) AS ({fields})", "*")
    in_sample = is_sampled(
        F.expr(SAMPLE_KEY_SQL), BatchSampler(*map(F.col, BatchSampler._fields))
    )
    return candidates.where(in_sample).drop(*BatchSampler._fields)


def cell_gradients(scored_cells: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each scored cell's contribution to the gradients of its two words."""
    vector_lookup = Lookup(model.select("word_id", "vector"), "word_id")
    symmetric_cells = symmetrize_cells(
        vector_lookup.hold(
            scored_cells.selectExpr("i", "j", "weight * residual AS grad_bias")
        )
    )
    return vector_lookup.inner_join(
        symmetric_cells, "context_id", other="vector"
    ).selectExpr(
        "i", "j", "word_id", "transform(other, c -> grad_bias * c) AS grad", "grad_bias"
    )


def aggregate_gradients(
    batch: TiledMatrix, model: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return the cell count ``n`` and summed ``grad`` and ``grad_bias`` per word in the batch."""
    schema = "word_id bigint, n bigint, grad array<double>, grad_bias double"
    # Filter out words with no cells here; doing so within the tile would copy all its sums again.
    sums, *remaining_sums = (
        batch.part(w).apply(model, sum_tile, schema).where("n > 0") for w in batch.waves
    )
    scratch, superseded = Scratch(), []
    for wave_sums in remaining_sums:
        accumulated = scratch.store(_merge_partial_gradients(sums, size))
        scratch.discard(*superseded)
        sums = accumulated.union(wave_sums)
        superseded = [accumulated]
    return _merge_partial_gradients(sums, size)


def _merge_partial_gradients(partial_sums: DataFrame, size: int) -> DataFrame:
    return partial_sums.groupBy("word_id").agg(
        F.expr("sum(n) AS n"),
        vector_sum("grad", size).alias("grad"),
        F.expr("sum(grad_bias) AS grad_bias"),
    )


def apply_gradients(model: DataFrame, gradients: DataFrame, step: float) -> DataFrame:
    """Subtract ``step`` times each word's mean gradient. Words with no gradient are unchanged."""
    return model.join(gradients, "word_id", "left").selectExpr(
        "word_id",
        "word",
        "coalesce(n, 0) AS n",
        f"coalesce(zip_with(vector, grad, (c, g) -> c - {step}D * g / n), vector) AS vector",
        f"coalesce(bias - {step}D * grad_bias / n, bias) AS bias",
    )
