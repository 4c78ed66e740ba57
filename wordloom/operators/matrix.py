"""Validation, transformations and statistics for a co-occurrence matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import nine_decimals
from wordloom.plans.lookup import Lookup
from wordloom.plans.ordering import with_row_number, top_k
from wordloom.plans.tally import aggregate_pairs
from wordloom.schemas import Matrix
from wordloom.settings import TOP_K, Weighting


def build_word_lookup(dictionary: DataFrame) -> Lookup:
    """Build a lookup from ``word_id`` to ``word``."""
    return Lookup(dictionary.select("word_id", "word"), "word_id")


def filter_well_formed_cells(cells: DataFrame) -> DataFrame:
    """Return the cells that have the larger id first and a positive count."""
    return cells.where("i > j AND x >= 1")


def filter_valid_cells(matrix: Matrix) -> DataFrame:
    """Return the well-formed cells whose ids are both in the dictionary."""
    id_lookup = Lookup(matrix.dictionary.select("word_id"), "word_id").for_columns(
        matrix.cells, "i", "j"
    )
    return id_lookup.inner_join(
        id_lookup.inner_join(filter_well_formed_cells(matrix.cells), "i"), "j"
    )


def audit_cells(matrix: Matrix) -> DataFrame:
    """Add both words and a ``status`` to every cell: ``ok`` or the first failed check."""
    word_lookup = build_word_lookup(matrix.dictionary).for_columns(
        matrix.cells, "i", "j"
    )
    joined = word_lookup.left_join(
        word_lookup.left_join(matrix.cells, "i", word_i="word"), "j", word_j="word"
    )
    status_sql = """CASE
        WHEN i <= j THEN 'bad_order'
        WHEN x < 1 THEN 'bad_count'
        WHEN word_i IS NULL OR word_j IS NULL THEN 'unknown_id'
        ELSE 'ok' END"""
    return joined.withColumn("status", F.expr(status_sql))


def with_words(matrix: Matrix) -> DataFrame:
    """Add ``word_i`` and ``word_j`` to the cells, dropping those with an unknown id."""
    word_lookup = build_word_lookup(matrix.dictionary)
    return word_lookup.inner_join_each(matrix.cells, "word", word_i="i", word_j="j")


def as_word_pairs(matrix: Matrix) -> DataFrame:
    """Replace each cell's ids with words, ordered so that ``word_a`` sorts before ``word_b``."""
    other_cols = [
        column for column in matrix.cells.columns if column not in ("i", "j", "x")
    ]
    return with_words(matrix).selectExpr(
        *other_cols,
        "least(word_i, word_j) AS word_a",
        "greatest(word_i, word_j) AS word_b",
        "x",
    )


def symmetrize_cells(cells: DataFrame) -> DataFrame:
    """Emit each cell in both directions, adding ``word_id`` and ``context_id``."""
    pairs_sql = (
        "struct(i AS word_id, j AS context_id), struct(j AS word_id, i AS context_id)"
    )
    return cells.selectExpr("*", f"inline(array({pairs_sql}))")


def compact_word_ids(matrix: Matrix) -> Matrix:
    """Renumber ids contiguously from 0 and drop invalid cells. The dictionary keeps ``old_id``."""
    old_dictionary = matrix.dictionary.selectExpr("word_id AS old_id", "word")
    dictionary = with_row_number(old_dictionary, ["old_id"], "word_id")
    id_lookup = Lookup(dictionary.select("old_id", "word_id"), "old_id")
    id_lookup = id_lookup.for_columns(matrix.cells, "i", "j")
    cells = id_lookup.inner_join(
        filter_well_formed_cells(matrix.cells), "i", new_i="word_id"
    )
    cells = id_lookup.inner_join(cells, "j", new_j="word_id")
    return Matrix(dictionary, cells.selectExpr("new_i AS i", "new_j AS j", "x"))


def merge_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Sum two sets of cells into ``x``, keeping the subtotals ``x_stored`` and ``x_added``.

    Both inputs are scanned twice, so they should be materialized.
    """
    combined = stored.selectExpr("i", "j", "x", "0 AS part").union(
        added.selectExpr("i", "j", "x", "1")
    )
    sums = aggregate_pairs(
        combined,
        ("i", "j"),
        {"x_stored": [1, 0], "x_added": [0, 1]},
        "part",
        amount="x",
    )
    return sums.withColumn("x", F.expr("x_stored + x_added"))


def sum_cells(cells: DataFrame, packed: bool = False) -> DataFrame:
    """Sum the counts per cell, dropping cells that total zero.

    Use ``packed`` for whole materialized matrices: it scans the input twice, but shuffles only a
    few bytes per cell.
    """
    if packed:
        return aggregate_pairs(cells, ("i", "j"), {"x": [1]}, amount="x").where(
            "x != 0"
        )
    return cells.groupBy("i", "j").agg(F.expr("sum(x) AS x")).where("x != 0")


def weight_cells(cells: DataFrame, weighting: Weighting = Weighting()) -> DataFrame:
    """Add each cell's ``weight`` in the cost function and its training target, ``log_x``."""
    weight_sql = f"least(1D, pow(x / {weighting.x_max}D, {weighting.alpha}D))"
    return cells.selectExpr("*", f"{weight_sql} AS weight", "ln(x) AS log_x")


def matrix_stats(matrix: Matrix, with_checksum: bool = False) -> DataFrame:
    """Return one row with stored and valid cell counts, total ``x``, vocabulary size and density.

    ``with_checksum`` adds an order-independent ``checksum`` of all cells and words.
    """
    id_lookup = Lookup(matrix.dictionary.select("word_id"), "word_id").for_columns(
        matrix.cells, "i", "j"
    )
    cells = id_lookup.left_join(
        id_lookup.left_join(matrix.cells, "i", id_i="word_id"), "j", id_j="word_id"
    )
    cells = cells.selectExpr(
        "i",
        "xxhash64(i, j, x) AS digest",
        "if(id_i > id_j AND x >= 1, x, NULL) AS valid_x",
    )
    words = matrix.dictionary.selectExpr("word_id", "xxhash64(word_id, word) AS digest")
    totals = cells.unionByName(words, allowMissingColumns=True).selectExpr(
        "count(i) AS n_rows",
        "count(valid_x) AS n_cells",
        "coalesce(sum(valid_x), 0) AS total_x",
        "count(word_id) AS vocab_size",
        "max(word_id) AS max_id",
        *["bit_xor(digest) AS checksum"] * with_checksum,
    )
    density_sql = "try_divide(n_cells, vocab_size * (vocab_size - 1D) / 2)"
    return totals.withColumn("density", F.expr(density_sql))


def word_marginals(matrix: Matrix, weighting: Weighting = Weighting()) -> DataFrame:
    """Return each dictionary word's number of valid cells and their total count and weight."""
    symmetric_cells = symmetrize_cells(
        weight_cells(filter_valid_cells(matrix), weighting)
    )
    totals = symmetric_cells.groupBy("word_id").agg(
        F.expr("count(*) AS n_cells"),
        F.expr("sum(x) AS total_x"),
        F.expr("sum(weight) AS total_weight"),
    )
    return (
        matrix.dictionary.select("word_id", "word")
        .join(totals, "word_id", "left")
        .fillna(0)
    )


def top_contexts(matrix: Matrix, k: int = TOP_K) -> DataFrame:
    """Return each word's ``k`` most frequent context words, breaking ties by the smaller id."""
    top_cells = top_k(
        symmetrize_cells(filter_valid_cells(matrix)),
        ["word_id"],
        [F.desc("x"), "context_id"],
        k,
    )
    word_lookup = build_word_lookup(matrix.dictionary)
    joined = word_lookup.inner_join(word_lookup.hold(top_cells), "word_id", word="word")
    joined = word_lookup.inner_join(joined, "context_id", context="word")
    return joined.select("word_id", "place", "word", "context", "x")


def word_association(matrix: Matrix) -> DataFrame:
    """Compute the unsmoothed pointwise mutual information (PMI) of every valid cell."""
    cells = filter_valid_cells(matrix)
    marginal = F.expr("double(sum(cast(x AS decimal(20)))) AS mass")
    marginal_lookup = Lookup(
        symmetrize_cells(cells).groupBy("word_id").agg(marginal), "word_id"
    )
    total = marginal_lookup.table.selectExpr("coalesce(sum(mass), 0D)").first()[0]
    cells = marginal_lookup.inner_join(
        filter_well_formed_cells(matrix.cells), "i", mass_i="mass"
    )
    cells = marginal_lookup.inner_join(cells, "j", mass_j="mass")
    pmi = nine_decimals(F.expr(f"ln(x * {total}D / (mass_i * mass_j))"))
    return cells.select("i", "j", "x", pmi.alias("pmi"))
