"""Cheap estimates for planning a run. None of them shuffles the word pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.kernels.frequent import summarize_frequent_keys
from wordloom.operators.cooccurrence import encode_pairs, with_cell_ids, word_ids
from wordloom.operators.gradients import in_minibatch
from wordloom.operators.matrix import as_word_pairs, filter_valid_cells
from wordloom.operators.objective import score_cells, score_in_place
from wordloom.operators.tiled_matrix import TiledMatrix
from wordloom.operators.tokens import Corpus
from wordloom.operators.vocabulary import build_dictionary
from wordloom.operators.windows import Windowing
from wordloom.plans.lookup import Lookup
from wordloom.plans.scratch import materialize, materialize_with_metrics
from wordloom.schemas import Matrix
from wordloom.settings import TrainingSettings, VocabularyRule, require

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_matrix_size(
    corpus: Corpus,
    rule: VocabularyRule = VocabularyRule(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Return one row with the exact token count and HyperLogLog distinct token and cell counts."""
    id_lookup = word_ids(build_dictionary(corpus.tokens, rule))
    pairs = with_cell_ids(encode_pairs(corpus.tokens, id_lookup, windowing))
    token_hashes = corpus.tokens.selectExpr(
        "xxhash64(token) AS token", "bigint(NULL) AS cell"
    )
    return token_hashes.union(pairs.selectExpr("NULL", "xxhash64(i, j)")).select(
        F.expr(f"{corpus.n_tokens}L AS n_tokens"),
        _approx_count_distinct("token").alias("est_distinct_tokens"),
        _approx_count_distinct("cell").alias("est_cells"),
    )


def frequent_pairs(
    tokens: DataFrame,
    min_share: float = 1 / 2000,
    error: float = 1 / 20_000,
    rule: VocabularyRule = VocabularyRule(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Find the heavy hitters: all cells with at least ``min_share`` of the total count.

    Uses ``1 / error`` counters per task. ``est_x`` never overestimates, and underestimates by less
    than ``error`` times the total count. No cell with a share below ``min_share - error`` is
    returned. These bounds are deterministic, not probabilistic.
    """
    require(0 < error < min_share, "error must lie between 0 and min_share")
    id_lookup = word_ids(build_dictionary(tokens, rule))
    pairs = with_cell_ids(encode_pairs(tokens, id_lookup, windowing))
    n_counters = math.ceil(1 / error)
    summaries = pairs.selectExpr(f"i * {id_lookup.count} + j AS key").mapInArrow(
        lambda batches: summarize_frequent_keys(batches, n_counters),
        "key bigint, count bigint",
    )
    summaries, metrics = materialize_with_metrics(
        summaries, total=F.expr("coalesce(sum(count), 0)")
    )
    counts = (
        summaries.where("key IS NOT NULL").groupBy("key").agg(F.expr("sum(count) AS x"))
    )
    heavy_hitters = counts.where(F.col("x") > metrics["total"] * (min_share - error))
    cells = heavy_hitters.selectExpr(
        f"key div {id_lookup.count} AS i", f"key % {id_lookup.count} AS j", "x"
    )
    return as_word_pairs(Matrix(id_lookup.table, cells)).withColumnRenamed("x", "est_x")


def count_quantiles(
    cells: DataFrame, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate cell count percentiles with a relative rank error of at most ``1 / accuracy``."""
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    summary = cells.selectExpr(
        "count(*) AS n_cells",
        f"percentile_approx(x, array({quantiles_sql}), {accuracy}) AS estimates",
    )
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percents))).alias("level", "percent")
    )
    return exploded.selectExpr("percent", "n_cells", "estimates[level] AS est_x")


def estimate_cost(
    cells: DataFrame, model: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Estimate the cost and its standard error from one mini-batch.

    The valid cells are counted and sampled in a single pass. If the model is small enough to
    broadcast, the sample is scored in that same pass; otherwise it is scored tile by tile.
    """
    fraction = settings.batch_fraction
    require(fraction > 0, "the cost cannot be estimated from an empty batch")
    # Training starts at iteration 1, so batch 0 is independent of the training batches.
    in_sample = in_minibatch(0, settings)
    model_lookup = Lookup(model.select("word_id", "vector", "bias"), "word_id")
    if model_lookup.is_small:
        scored = score_in_place(cells, model_lookup, settings.weighting)
        terms = scored.select(
            F.lit(1).alias("count"), F.when(in_sample, F.col("loss")).alias("loss")
        )
    else:
        sampled_cell = F.when(in_sample, F.struct("i", "j", "x")).alias("cell")
        counts = materialize(
            filter_valid_cells(Matrix(model_lookup.table, cells))
            .groupBy(sampled_cell)
            .count()
        )
        batch = TiledMatrix(counts.select("cell.*"), settings)
        terms = counts.select("count").unionByName(
            score_cells(batch, model_lookup.table), True
        )
    return terms.selectExpr(
        "coalesce(sum(count), 0) AS n_cells",
        "count(loss) AS n_drawn",
        f"coalesce(sum(loss), 0D) / {fraction}D AS est_cost",
        f"sqrt((1 - {fraction}D) * coalesce(sum(loss * loss), 0D)) / {fraction}D AS std_error",
    )


def _approx_count_distinct(hash_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(hash_column, SKETCH_BITS))
