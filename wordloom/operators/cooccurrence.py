"""Word co-occurrence counting.

Words are encoded as ids before windowing, so the dictionary lookup runs once per token rather than
once per pair. Out-of-vocabulary tokens get a null id and keep their positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import token_count
from wordloom.operators.matrix import as_word_pairs, with_words
from wordloom.operators.tokens import Corpus, tokenize
from wordloom.operators.vocabulary import (
    assign_word_ids,
    filter_vocabulary,
    count_words,
)
from wordloom.operators.windows import (
    Windowing,
    context_pairs,
    sliding_windows,
    explode_window_chunks,
    build_window_chunks,
)
from wordloom.plans.lookup import Lookup
from wordloom.plans.ordering import with_row_number
from wordloom.plans.scratch import Scratch, materialize
from wordloom.plans.tally import aggregate_pairs, count_chunk_pairs
from wordloom.schemas import Matrix
from wordloom.settings import WINDOW_SIZE, VocabularyRule, Weighting


def word_ids(dictionary: DataFrame) -> Lookup:
    """Build a ``word`` to ``word_id`` lookup from a dictionary."""
    return Lookup(dictionary.select("word", "word_id"), "word")


def encode_pairs(
    tokens: DataFrame,
    id_lookup: Lookup,
    windowing: Windowing = Windowing(),
    keep_columns: Sequence[str] = (),
    packed: bool = False,
) -> DataFrame:
    """Return ``anchor`` and ``context`` ids for each pair of distinct dictionary words in a window.

    With ``packed``, return chunks of ids instead of exploded pairs, at about one value per token.
    ``count_pairs`` and ``count_ordered_pairs`` accept either format, but packed is faster.
    """
    encoded = id_lookup.left_join(tokens, "token", token_id="word_id")
    n_shuffled = 0 if id_lookup.is_small else id_lookup.count_of(tokens)
    if packed:
        return build_window_chunks(
            encoded, windowing, "token_id", keep_columns, n_shuffled
        )
    return context_pairs(
        sliding_windows(encoded, windowing, "token_id", keep_columns, n_shuffled)
    )


def with_cell_ids(pairs: DataFrame) -> DataFrame:
    """Add each pair's matrix coordinates: the larger id as ``i`` and the smaller id as ``j``."""
    return pairs.selectExpr(
        "*", "greatest(anchor, context) AS i", "least(anchor, context) AS j"
    )


def count_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count pairs into cells ``i``, ``j``, ``x``. Each adds 1 regardless of distance or order."""
    if "stretch" in pairs.columns:
        exploded = with_cell_ids(
            context_pairs(explode_window_chunks(pairs, by))
        ).select(*by, "i", "j")
        return count_chunk_pairs(pairs, exploded, "x", ordered=False)
    return aggregate_pairs(with_cell_ids(pairs), ("i", "j"), {"x": [1]}, by=by)


def count_ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ordered (``anchor``, ``context``) pair."""
    if "stretch" in pairs.columns:
        exploded = context_pairs(explode_window_chunks(pairs)).select(
            "anchor", "context"
        )
        return count_chunk_pairs(pairs, exploded, "n", ordered=True)
    return aggregate_pairs(pairs, ("anchor", "context"), {"n": [1]})


def count_token_pairs(
    tokens: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Return the count ``n`` of each ordered pair of distinct tokens, with no vocabulary filter.

    Every distinct token is assigned an id, so that the aggregation runs on integers, not strings.
    """
    id_lookup = word_ids(assign_word_ids(count_words(tokens)))
    pairs = encode_pairs(tokens, id_lookup, windowing, packed=True)
    counts = count_ordered_pairs(pairs).toDF("i", "j", "n")
    decoded = with_words(Matrix(id_lookup.table, counts))
    return decoded.selectExpr("word_i AS anchor", "word_j AS context", "n")


def build_matrix(
    tokens: DataFrame,
    rule: VocabularyRule = VocabularyRule(),
    windowing: Windowing = Windowing(),
    by: Sequence[str] = (),
) -> Matrix:
    """Build the dictionary and co-occurrence counts, grouped by the anchor's ``by`` columns."""
    with Scratch() as scratch:
        # Store the counts, since a large dictionary reuses them to identify frequent tokens.
        counts = scratch.store(count_words(tokens))
        dictionary = assign_word_ids(filter_vocabulary(counts, rule))
        id_lookup = word_ids(dictionary).expecting(counts)
        pairs = encode_pairs(tokens, id_lookup, windowing, by, packed=True)
    return Matrix(dictionary, count_pairs(pairs, by))


def tokenize_independent_texts(
    texts: DataFrame, key: str, window_size: int = WINDOW_SIZE
) -> tuple[DataFrame, Windowing]:
    """Tokenize independent texts and return the tokens with their windowing configuration.

    Windows never cross text boundaries, and partial windows at the end of a text are kept.
    The windowing's ``length`` is valid only if ``key`` is unique.
    """
    with_lengths = texts.select(key, "text", token_count("text").alias("n_tokens"))
    tokens = tokenize(with_lengths).withColumnRenamed("pos", "position")
    return tokens, Windowing(
        window_size, within=(key,), keep_tail=True, length="n_tokens"
    )


def build_document_matrix(
    documents: DataFrame,
    rule: VocabularyRule = VocabularyRule(),
    window_size: int = WINDOW_SIZE,
) -> Matrix:
    """Build the co-occurrence matrix of independent documents with ``doc_id`` and ``text``."""
    tokens, windowing = tokenize_independent_texts(documents, "doc_id", window_size)
    # doc_id may have duplicates, so a row's token count cannot be used as the sequence length.
    return build_matrix(tokens, rule, replace(windowing, length=None))


def top_word_pairs(
    tokens: DataFrame,
    k: int,
    rule: VocabularyRule = VocabularyRule(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Return the ``k`` most frequent word pairs, breaking ties alphabetically."""
    # Assign ids in alphabetical order so that only the top k cells need joining to their words.
    id_lookup = word_ids(
        with_row_number(
            filter_vocabulary(count_words(tokens), rule), ["word"], "word_id"
        )
    )
    sort_keys = [F.desc("x"), "j", "i"]
    cells = count_pairs(encode_pairs(tokens, id_lookup, windowing, packed=True))
    top_cells = materialize(cells.orderBy(*sort_keys).limit(k))
    ranked = with_row_number(top_cells, sort_keys, "place").withColumn(
        "place", F.expr("int(place)")
    )
    return as_word_pairs(Matrix(id_lookup.table, ranked))


def summarize_pair_outcomes(
    tokens: DataFrame, id_lookup: Lookup, by: str, windowing: Windowing = Windowing()
) -> DataFrame:
    """Count kept pairs and dropped pairs by reason, grouped by the anchor's ``by`` column."""
    encoded = id_lookup.left_join(tokens, "token", token_id="word_id")
    windows = sliding_windows(encoded, windowing, "struct(token, token_id)", [by])
    pairs = windows.selectExpr(by, "anchor", "explode_outer(following) AS context")
    counts = pairs.groupBy(by).agg(
        F.expr("count(context) AS n_pairs"),
        F.expr("count_if(anchor.token = context.token) AS n_equal"),
        F.expr("count_if(anchor.token_id != context.token_id) AS n_kept"),
    )
    n_unknown_sql = "n_pairs - n_equal - n_kept AS n_unknown"
    return counts.selectExpr(by, "n_pairs", "n_equal", n_unknown_sql, "n_kept")


def window_size_sweep(
    corpus: Corpus,
    id_lookup: Lookup,
    sizes: Sequence[int],
    weighting: Weighting = Weighting(),
) -> DataFrame:
    """Compute the matrix's size and total count per window size, in one pass at the largest."""
    pairs = with_cell_ids(
        encode_pairs(corpus.tokens, id_lookup, Windowing(max(sizes), keep_tail=True))
    )
    # A pair counts towards each size whose window spans its gap and ends within the corpus.
    sorted_sizes = sorted(sizes)
    n_too_narrow_sql = " + ".join(f"int(gap >= {size - 1})" for size in sorted_sizes)
    n_in_bounds_sql = " + ".join(
        f"int(position <= {corpus.n_tokens - size})" for size in sorted_sizes
    )
    bucket_sql = f"({n_too_narrow_sql}) * {len(sizes) + 1} + {n_in_bounds_sql}"
    buckets = list(product(range(len(sizes)), range(len(sizes) + 1)))
    weights = {
        f"x{size}": [int(start <= index < stop) for start, stop in buckets]
        for index, size in enumerate(sorted_sizes)
    }
    summaries_sql = ", ".join(f"""struct(
            {size} AS window_size,
            count_if(x{size} > 0) AS n_cells,
            coalesce(sum(x{size}), 0) AS total_x,
            count_if(x{size} >= {weighting.x_max}D) AS n_capped)""" for size in sizes)
    cells = aggregate_pairs(pairs, ("i", "j"), weights, bucket_sql)
    return cells.selectExpr(f"array({summaries_sql}) AS sizes").selectExpr(
        "inline(sizes)"
    )
