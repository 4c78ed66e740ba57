"""Streaming inference and online training with a saved model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.cooccurrence import (
    count_pairs,
    encode_pairs,
    tokenize_independent_texts,
    word_ids,
)
from wordloom.operators.descent import GradientDescent, training_cells
from wordloom.operators.matrix import (
    symmetrize_cells,
    sum_cells,
    filter_well_formed_cells,
)
from wordloom.operators.search import UnitVectors
from wordloom.operators.similarity import cosine_distances, build_unit_vector_lookup
from wordloom.operators.tiled_matrix import TiledMatrix
from wordloom.plans.lookup import Lookup, get_broadcast_limit
from wordloom.plans.scratch import Scratch
from wordloom.settings import WINDOW_SIZE, TrainingSettings
from wordloom.sources.snapshots import SnapshotTransaction
from wordloom.streaming.cooccurrence import CELL_COUNTS
from wordloom.streaming.job import StreamJob

MICRO_BATCH_SETTINGS = TrainingSettings(iterations=2, step_size=0.5, batch_fraction=1)
WORD_CHANGES = "word_changes"

_FIT_COLUMNS = ("n_cells", "loss_before", "loss")
_CELL_BYTES = 48


class PairDistanceStream(StreamJob):
    """Computes the cosine distance for each word pair request exactly once."""

    table = "word_pairs"
    key = "pair_id"
    columns = ("asked_at", "word_a", "word_b")

    def __init__(self, unit_vectors: UnitVectors, output_dir: str):
        super().__init__(unit_vectors.words.sparkSession, output_dir)
        self._units = build_unit_vector_lookup(unit_vectors)

    def absorb(self, batch_df: DataFrame, txn: SnapshotTransaction) -> None:
        txn.append(
            "answers", cosine_distances(batch_df, self._units).drop("word_a", "word_b")
        )

    def result(self) -> DataFrame:
        return self.read("answers")


class OnlineTraining(StreamJob):
    """Trains a model incrementally, a few iterations per micro-batch of independent lines.

    Each batch trains on the cells it updates. The targets are cumulative counts, including those
    of the model's original matrix, so the model is not biased towards one batch's small counts.
    The count deltas, the updated words and a row in the ``batches`` table are saved in one commit.
    Only the first batch saves the full model, and only the rows a batch affects are shuffled.
    """

    def __init__(
        self,
        cells: DataFrame,
        model: DataFrame,
        output_dir: str,
        settings: TrainingSettings = MICRO_BATCH_SETTINGS,
        window_size: int = WINDOW_SIZE,
    ):
        super().__init__(model.sparkSession, output_dir)
        self._cells = filter_well_formed_cells(cells).select("i", "j", "x")
        self._first_model = model.selectExpr(
            "word_id",
            "word",
            "vector",
            "bias",
            "0L AS n_cells",
            "0D AS loss_before",
            "0D AS loss",
            "0 AS batch",
        )
        self._ids = word_ids(model)
        self._settings = settings
        self._window_size = window_size

    def absorb(self, batch_df: DataFrame, txn: SnapshotTransaction) -> None:
        tokens, windowing = tokenize_independent_texts(
            batch_df, "line_id", self._window_size
        )
        settings = replace(self._settings, seed=self._settings.seed + txn.version)
        records = (
            txn.read(WORD_CHANGES) if WORD_CHANGES in txn.tables else self._first_model
        )
        with Scratch() as scratch:
            delta_cells = scratch.store(
                count_pairs(encode_pairs(tokens, self._ids, windowing))
            )
            affected_words = Lookup(
                symmetrize_cells(delta_cells).select("word_id").distinct(), "word_id"
            )
            model = scratch.materialize(
                _latest(affected_words.inner_join(records, "word_id"))
            )
            tiled_matrix = TiledMatrix(
                scratch.store(self._counts_so_far(delta_cells, txn)), settings
            )
            with (
                training_cells(tiled_matrix) as cells,
                GradientDescent(
                    cells, model.drop(*_FIT_COLUMNS), settings
                ) as optimizer,
            ):
                self._train_and_save(optimizer, model, txn)
            txn.add(CELL_COUNTS, delta_cells, sum_cells)

    def result(self) -> DataFrame:
        """Return the model with each word's cumulative cell count and pre-/post-training loss."""
        return _latest(self.read(WORD_CHANGES)).drop("batch")

    def _train_and_save(
        self, optimizer: GradientDescent, model: DataFrame, txn: SnapshotTransaction
    ) -> None:
        history = optimizer.finish()
        first, last = history[0], history[-1]
        previous_metrics = model.selectExpr(
            "word_id", *(f"{name} AS earlier_{name}" for name in _FIT_COLUMNS)
        )
        totals = {name: F.expr(f"earlier_{name} + {name}") for name in _FIT_COLUMNS}
        trained_df = (
            optimizer.model.join(previous_metrics, "word_id")
            .withColumns(totals)
            .select(model.columns)
        )
        batch_metrics = self.spark.sql(
            "VALUES (:batch, bigint(:n), :old, :new) AS t(batch, n_cells, cost_before, cost)",
            {
                "batch": txn.version,
                "n": last.n_cells,
                "old": first.cost,
                "new": last.cost,
            },
        )
        trained_df = trained_df.withColumn("batch", F.lit(txn.version))
        if WORD_CHANGES not in txn.tables:
            trained_df = self._first_model.union(trained_df)
        txn.add(WORD_CHANGES, trained_df, _latest)
        txn.add("batches", batch_metrics)

    def _counts_so_far(
        self, delta_cells: DataFrame, txn: SnapshotTransaction
    ) -> DataFrame:
        stored_cells = self._cells
        if CELL_COUNTS in txn.tables:
            stored_cells = stored_cells.union(txn.read(CELL_COUNTS))
        # Each cell has only a few rows, so the join needs no skew handling.
        can_broadcast = delta_cells.count() * _CELL_BYTES <= get_broadcast_limit(
            self.spark
        )
        delta_keys = delta_cells.select("i", "j").hint(
            "broadcast" if can_broadcast else "merge"
        )
        matched_cells = stored_cells.join(delta_keys, ["i", "j"], "left_semi")
        return sum_cells(matched_cells.union(delta_cells))


def _latest(records: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*records.columns), "batch").alias("latest")
    return records.groupBy("word_id").agg(latest).select("latest.*")
