"""Distributed gradient descent training loop.

The cells are cached on the executors as tiles, and the model is partitioned into shards. In each
pass, the shards send their vectors to the tiles that need them, the tiles return per-word gradient
sums, and the shards apply the update. This takes two shuffles, neither of which moves the cells,
and only one row of totals per iteration is collected. A pass over many tiles runs in waves, each of
which releases its shuffle files before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.errors import DivergedError
from wordloom.functions.numbers import deterministic_sum
from wordloom.kernels import descent as kernels
from wordloom.kernels.draws import SAMPLE_KEY_SQL
from wordloom.operators.gradients import get_batch_draw
from wordloom.operators.tiled_matrix import TiledMatrix
from wordloom.plans.parallel import core_count
from wordloom.plans.scratch import Scratch
from wordloom.plans.tiles import (
    apply_to_groups,
    apply_to_packed_rows,
    apply_to_tiles,
    columns_to_ddl,
)
from wordloom.settings import TrainingSettings

# Passes are chained into one job, with one checkpoint, as long as their shuffle output stays small.
MAX_CHAINED_PASSES = 10
CHAIN_BYTES_PER_CORE = 2**28

_MESSAGE_SCHEMA = "tile int, shard int, payload binary"
_STATE_SCHEMA = (
    "payload binary, reports array<struct<"
    "iteration int, batch_sides bigint, sides bigint, loss double, finite boolean>>"
)
_FIT_COLUMN_TYPES = {"n_cells": "bigint", "loss_before": "double", "loss": "double"}


@dataclass(frozen=True)
class IterationResult:
    """Metrics for one iteration. ``n_cells`` and ``cost`` are None if they were not measured."""

    iteration: int
    step: float | None
    batch_cells: int
    finite: bool
    n_cells: int | None
    cost: float | None

    def require_finite(self) -> None:
        """Raise ``DivergedError`` if the model or its cost is not finite."""
        if not (self.finite and math.isfinite(self.cost or 0.0)):
            raise DivergedError(
                f"the model is no longer finite after iteration {self.iteration}; "
                "try a smaller step size"
            )


@dataclass(frozen=True)
class TrainingCells:
    """A matrix with each tile packed into one cached row. Reusable across training runs."""

    layout: TiledMatrix
    tiles: DataFrame


@contextmanager
def training_cells(layout: TiledMatrix) -> Iterator[TrainingCells]:
    """Cache a matrix on the executors for repeated passes. Lost tiles reload from a checkpoint.

    Spark shares one cache entry between identical plans. The checkpoint makes this plan unique, so
    a finishing job cannot unpersist the tiles of another job on the same matrix. It also truncates
    the lineage, so cleaning up a pass's shuffles cannot remove those that built the matrix.
    """
    keyed_cells = layout.cells.selectExpr("*", f"{SAMPLE_KEY_SQL} AS draw_key")
    schema = "tile int, word_ids array<bigint>, payload binary"
    with Scratch() as scratch:
        packed = scratch.materialize(
            apply_to_groups(keyed_cells, "tile", kernels.pack_tile, schema)
        )
        tiles = layout.partition(packed, "tile").sortWithinPartitions("tile").persist()
        try:
            tiles.write.format("noop").mode("append").save()
            yield TrainingCells(layout, tiles)
        finally:
            tiles.unpersist()


class GradientDescent:
    """A gradient descent run, starting from a model already trained for ``n_completed`` iterations.

    Words whose ``frozen`` column is true are not updated. Other model columns are preserved.
    Only the latest state is kept on disk; when used as a context manager, it is deleted on exit.
    """

    def __init__(
        self,
        cells: TrainingCells,
        model: DataFrame,
        settings: TrainingSettings,
        n_completed: int = 0,
    ):
        self._layout = cells.layout
        self._tiles = cells.tiles
        self._settings = settings
        self._start = model
        self._done = n_completed
        self._next = n_completed
        self._states: DataFrame | None = None
        self._scratch = Scratch()

    def __enter__(self) -> GradientDescent:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.__exit__(*exc_info)

    @property
    def model(self) -> DataFrame:
        """The current model, with each word's ``n_cells`` and the total ``loss`` of those cells.

        ``loss_before`` is the initial loss, unless the initial model already had that column.
        The result is valid only until the run advances again.
        """
        model_columns = [
            column for column in self._start.columns if column not in _FIT_COLUMN_TYPES
        ]
        fit_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _FIT_COLUMN_TYPES.items()
        )
        schema = f"{columns_to_ddl(self._start, model_columns)}, {fit_ddl}"
        return apply_to_packed_rows(self._states, kernels.unpack_shard, schema)

    def finish(self) -> list[IterationResult]:
        """Run all remaining iterations. Raises ``DivergedError`` if the model diverges."""
        history = self.advance(self._settings.iterations)
        for result in history:
            result.require_finite()
        return history

    def advance(self, last_iteration: int) -> list[IterationResult]:
        """Train up to and including ``last_iteration``. The first call also reports the initial state.

        The cost is measured for the initial state and at ``last_iteration``, or at every iteration
        in full-batch training.
        """
        waves = self._layout.waves
        passes = [
            self._plan(iteration, last_iteration)._replace(
                tiles=wave, is_last_wave=wave == waves[-1]
            )
            for iteration in range(self._next, last_iteration + 1)
            for wave in waves
        ]
        shuffle_budget = CHAIN_BYTES_PER_CORE * core_count(self._tiles.sparkSession)
        max_chain_length = MAX_CHAINED_PASSES if len(waves) == 1 else 1
        chain_length = (
            min(shuffle_budget // (2 * self._layout.vector_bytes + 1), max_chain_length)
            or 1
        )
        history = []
        for start in range(0, len(passes), chain_length):
            history += self._run(passes[start : start + chain_length])
        self._next = last_iteration + 1
        return history

    def _plan(self, iteration: int, last_iteration: int) -> kernels.TrainingPass:
        settings = self._settings
        needs_lookahead = (
            settings.batch_fraction < 1 and iteration + 1 < settings.iterations
        )
        return kernels.TrainingPass(
            iteration,
            settings.step(iteration) if iteration > self._done else None,
            (
                get_batch_draw(iteration + 1, settings)
                if iteration < settings.iterations
                else None
            ),
            iteration in (self._done, last_iteration) or settings.batch_fraction == 1,
            get_batch_draw(iteration + 2, settings) if needs_lookahead else None,
        )

    def _run(self, passes: list[kernels.TrainingPass]) -> list[IterationResult]:
        first_pass = passes[0]
        if self._states is None:
            previous_state = self._scratch.materialize(
                self._start.drop("n_cells", "loss")
            )
            rows = self._distribute(previous_state, first_pass)
        else:
            previous_state = self._states
            rows = apply_to_packed_rows(
                previous_state, kernels.resume_shard, _MESSAGE_SCHEMA, first=first_pass
            )
        for current_pass, next_pass in zip(passes, [*passes[1:], None]):
            rows = self._layout.partition(rows, "tile")
            rows = apply_to_tiles(
                self._tiles,
                rows,
                ["tile"],
                kernels.work_tile,
                _MESSAGE_SCHEMA,
                current=current_pass,
            )
            rows = self._layout.partition(rows, "shard")
            schema = _MESSAGE_SCHEMA if next_pass else _STATE_SCHEMA
            rows = apply_to_groups(
                rows,
                "shard",
                kernels.gather_shard,
                schema,
                current=current_pass,
                following=next_pass,
            )
        self._states = self._scratch.materialize(rows)
        self._scratch.discard(previous_state)
        return self._totals(passes) if first_pass.is_last_wave else []

    def _distribute(
        self, model: DataFrame, first_pass: kernels.TrainingPass
    ) -> DataFrame:
        n_words = model.count()
        if "frozen" not in model.columns:
            model = model.selectExpr("*", "false AS frozen")
        n_shards = self._layout.shard_count(n_words)
        shard_sql = f"int(pmod(xxhash64(word_id), {n_shards})) AS shard"
        tile_words = self._tiles.selectExpr(
            "tile", "posexplode(word_ids) AS (place, word_id)"
        )
        sharded = [
            self._layout.partition(df.selectExpr("*", shard_sql), "shard")
            for df in (model, tile_words)
        ]
        return apply_to_tiles(
            *sharded, ["shard"], kernels.pack_shard, _MESSAGE_SCHEMA, first=first_pass
        )

    def _totals(self, passes: list[kernels.TrainingPass]) -> list[IterationResult]:
        # Each cell is counted once for each of its two words, so halve the sums.
        reports = self._states.selectExpr("inline(reports)").groupBy("iteration")
        totals = reports.agg(
            F.expr("sum(batch_sides) div 2"),
            F.expr("every(finite)"),
            F.expr("sum(sides) div 2"),
            deterministic_sum("loss") / 2,
        )
        metrics_by_iteration = {
            iteration: metrics for iteration, *metrics in totals.collect()
        }
        history = []
        for plan in passes:
            # An empty model has no shards and so reports no metrics.
            batch_cells, finite, *fit_metrics = metrics_by_iteration.get(
                plan.iteration, (0, True, 0, 0.0)
            )
            n_cells, cost = fit_metrics if plan.measure_cost else (None, None)
            history.append(
                IterationResult(
                    plan.iteration, plan.step, batch_cells, finite, n_cells, cost
                )
            )
        return history
