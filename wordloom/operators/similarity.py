"""Model queries: word and text vectors, pairwise distances, and nearest neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import is_finite, nine_decimals
from wordloom.functions.text import normalize_tokens
from wordloom.functions.vectors import (
    cosine_distance,
    dot,
    is_nonzero_vector,
    unit_vector,
    vector_sum,
)
from wordloom.kernels.texts import sum_texts
from wordloom.operators.model import cross_join_runs, filter_valid_records
from wordloom.operators.search import UnitVectors, SimilaritySearch
from wordloom.operators.tokens import tokenize
from wordloom.plans.lookup import Lookup
from wordloom.plans.ordering import with_running_totals
from wordloom.plans.parallel import core_count
from wordloom.plans.scratch import materialize, store
from wordloom.plans.tiles import apply_to_tiles, columns_to_ddl
from wordloom.settings import TOP_K, VECTOR_SIZE

BLOCK_BYTES = 24 * 2**20


def lookup_vectors(
    pairs: DataFrame, dictionary: DataFrame, model: DataFrame
) -> DataFrame:
    """Return each distinct word in ``pairs`` with its id and vector, null where missing."""
    words = (
        pairs.selectExpr("explode(array(word_a, word_b)) AS word").dropna().distinct()
    )
    entries = dictionary.join(model.select("word_id", "vector"), "word_id", "left")
    return words.join(entries, "word", "left").select("word", "word_id", "vector")


def build_unit_vector_lookup(unit_vectors: UnitVectors) -> Lookup:
    """Build a lookup of unit vectors, keyed by the ``by`` columns and ``word``."""
    return Lookup(
        unit_vectors.words.select(*unit_vectors.by, "word", "unit"),
        *unit_vectors.by,
        "word",
    )


def cosine_distances(pairs: DataFrame, unit_lookup: Lookup) -> DataFrame:
    """Add the cosine ``distance`` between ``word_a`` and ``word_b``, null if either is unknown."""
    distance = nine_decimals(cosine_distance("unit_a", "unit_b"))
    return _with_unit_vectors(pairs, unit_lookup).select(
        *pairs.columns, distance.alias("distance")
    )


def nearest_words(
    words: DataFrame, unit_vectors: UnitVectors, k: int = TOP_K
) -> DataFrame:
    """Return the exact ``k`` nearest neighbors of each known ``word``, excluding itself."""
    query_words = unit_vectors.words.join(words.select("word").distinct(), "word")
    probes = query_words.selectExpr("word", "unit", "array(word_id) AS excluded")
    neighbors = SimilaritySearch.exhaustive(probes, ["word"], unit_vectors).ranked(k)
    return neighbors.selectExpr(
        "word", "place", "label AS neighbor", "score AS distance"
    )


def text_vectors(
    texts: DataFrame, key: str, model: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return each text's total and known token counts and the normalized sum of its word vectors."""
    valid_vectors = filter_valid_records(model.select("word", "vector"), size).where(
        is_nonzero_vector("vector")
    )
    words = Lookup(valid_vectors, "word")
    sum_vectors = _sum_vectors_by_text if words.is_small else _sum_vectors_by_block
    sums = sum_vectors(texts.select(key, "text"), key, words, size)
    return sums.withColumn(
        "vector", F.transform(unit_vector("total"), nine_decimals)
    ).drop("total")


def rating_agreement(
    pairs: DataFrame, unit_vectors: UnitVectors, runs: DataFrame
) -> DataFrame:
    """Compute Spearman's correlation between human ratings and model similarities for each run.

    ``pairs`` must have one row per request, and ``unit_vectors`` must be keyed by ``run_name``.
    """
    rated = cross_join_runs(pairs.where(is_finite("rating")), runs)
    similarity = nine_decimals(dot("unit_a", "unit_b")).alias("similarity")
    scored = _with_unit_vectors(
        rated, build_unit_vector_lookup(unit_vectors), unit_vectors.by
    )
    scored = materialize(scored.select("run_name", "rating", similarity))

    ranked = scored
    for column in ("rating", "similarity"):
        rank_lookup = _mean_ranks(scored.where("similarity IS NOT NULL"), column)
        ranked = rank_lookup.left_join(
            ranked, "run_name", column, **{f"{column}_rank": "rank"}
        )
    rank_cols = "similarity_rank, rating_rank"
    correlation_sql = f"try_divide(regr_sxy({rank_cols}), sqrt(regr_sxx({rank_cols}) * regr_syy({rank_cols})))"
    run_stats = ranked.groupBy("run_name").agg(
        F.expr("count(*) AS n_rated"),
        F.expr("count(similarity) AS n_used"),
        F.expr(f"{correlation_sql} AS correlation"),
    )
    return runs.join(run_stats, "run_name", "left").fillna(0, ["n_rated", "n_used"])


def _sum_vectors_by_text(
    texts: DataFrame, key: str, words: Lookup, size: int
) -> DataFrame:
    vectors = words.left_join(
        tokenize(texts, keep_empty=True), "token", vector="vector"
    )
    return vectors.groupBy(key).agg(
        F.expr("count(token) AS n_tokens"),
        F.expr("count(vector) AS n_known"),
        vector_sum("vector", size).alias("total"),
    )


def _sum_vectors_by_block(
    texts: DataFrame, key: str, words: Lookup, size: int
) -> DataFrame:
    """Sum vectors within blocks of texts, shuffling each needed vector once per block and no sums."""
    texts = store(
        texts.select(F.col(key).alias("key"), normalize_tokens("text").alias("text"))
    )
    # The size estimate for a text covers both its tokens and its vector sum.
    text_bytes_sql = f"coalesce(octet_length(text), 0) + {size}L"
    n_bytes = texts.selectExpr(f"coalesce(sum({text_bytes_sql}), 0)").first()[0]
    n_blocks = max(core_count(texts.sparkSession), n_bytes // BLOCK_BYTES + 1)
    texts = texts.selectExpr("*", f"pmod(hash(key), {n_blocks}) AS block")
    block_words = texts.selectExpr("block", "explode(split(text, ' '))").distinct()
    # Re-alias the columns to avoid ambiguous references, since they are derived from texts.
    vectors = block_words.toDF("block", "word").join(words.table.hint("merge"), "word")
    partitioned = [df.repartitionById(n_blocks, "block") for df in (texts, vectors)]
    ddl = f"{columns_to_ddl(texts, ['key'])}, n_tokens bigint, n_known bigint, total array<double>"
    sums = apply_to_tiles(*partitioned, ["block"], sum_texts, ddl, size=size)
    return sums.withColumnRenamed("key", key)


def _with_unit_vectors(
    pairs: DataFrame, unit_lookup: Lookup, by: Sequence[str] = ()
) -> DataFrame:
    with_unit_a = unit_lookup.left_join(
        unit_lookup.hold(pairs), *by, "word_a", unit_a="unit"
    )
    return unit_lookup.left_join(with_unit_a, *by, "word_b", unit_b="unit")


def _mean_ranks(df: DataFrame, value_col: str) -> Lookup:
    """Build a lookup of the mean rank of each distinct value in each run.

    Ranks do not reset between runs. This offsets each run's ranks by a constant, which does not
    affect their correlation, and lets a single distributed sort cover all runs.
    """
    counts = df.groupBy("run_name", value_col).count()
    cumulative_counts = with_running_totals(
        counts, ["run_name", value_col], last="count"
    )
    mean_ranks = cumulative_counts.selectExpr(
        "run_name", value_col, "last - count / 2 AS rank"
    )
    return Lookup(mean_ranks, "run_name", value_col)
