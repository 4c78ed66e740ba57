"""Context window, word pair and co-occurrence queries over ``corpus_lines`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.counting import count_files
from wordloom.jobs.refresh import merge_delivery
from wordloom.operators import cooccurrence, estimates, matrix, windows
from wordloom.operators.cooccurrence import word_ids
from wordloom.operators.tokens import build_corpus, build_corpus_from_lines
from wordloom.operators.vocabulary import build_dictionary
from wordloom.plans.scratch import new_scratch_path
from wordloom.queries.common_sql import (
    CORPUS_PAIRS,
    DOCUMENT_TOKENS,
    ID_PAIRS,
    LINE_TOKENS,
    VALID_CELLS,
    VOCABULARY_PAIRS,
    pairs_cte,
)
from wordloom.queries.inputs import InputTables
from wordloom.schemas import Matrix
from wordloom.sources.matrices import save_genre_matrices, save_matrix

WINDOW_SIZES = [2, 5, 10, 15, 20]
TOP_PAIRS = 20


def build_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the counting job on text files, save the dictionary and matrix, and read them back."""
    input_glob = InputTables(spark, sf_dir).export_lines()
    return matrix.as_word_pairs(
        count_files(spark, input_glob, new_scratch_path(spark, "matrix"))
    )


BUILD_COOCCURRENCE_SQL = f"""
WITH {LINE_TOKENS}, {CORPUS_PAIRS}, {VOCABULARY_PAIRS}
SELECT word_a, word_b, count(*) AS x FROM vocabulary_pairs GROUP BY ALL"""


def sliding_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every window of 15 consecutive tokens, spanning line and file boundaries."""
    windows_df = windows.sliding_windows(
        build_corpus_from_lines(InputTables(spark, sf_dir).lines).tokens
    )
    return windows_df.selectExpr(
        "position", "concat(array(anchor), following) AS words"
    )


SLIDING_WINDOWS_SQL = f"""
WITH {LINE_TOKENS}
SELECT position,
       list(token) OVER (ORDER BY position ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS words
FROM tokens QUALIFY len(words) = 15"""


def context_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ordered (anchor, context) token pairs within a window, before vocabulary filtering."""
    return cooccurrence.count_token_pairs(
        build_corpus_from_lines(InputTables(spark, sf_dir).lines).tokens
    )


CONTEXT_PAIRS_SQL = f"""
WITH {LINE_TOKENS}, {CORPUS_PAIRS}
SELECT token AS anchor, context, count(*) AS n FROM pairs WHERE token != context GROUP BY ALL"""


def filter_known_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pairs kept and dropped per file when filtering by the stored dictionary."""
    inputs = InputTables(spark, sf_dir)
    tokens = build_corpus_from_lines(inputs.lines, keep=["file_name"]).tokens
    return cooccurrence.summarize_pair_outcomes(
        tokens, word_ids(inputs.dictionary), "file_name"
    )


FILTER_KNOWN_PAIRS_SQL = f"""
WITH {LINE_TOKENS}, {CORPUS_PAIRS}
SELECT file_name, count(*) AS n_pairs, count(*) FILTER (token = context) AS n_equal,
       count(*) FILTER (token != context AND (a.word IS NULL OR c.word IS NULL)) AS n_unknown,
       count(*) FILTER (a.word != c.word) AS n_kept
FROM pairs LEFT JOIN word_keys a ON a.word = token LEFT JOIN word_keys c ON c.word = context
GROUP BY 1"""


def encode_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ordered word pairs in the corpus, encoded with the stored dictionary's ids."""
    counts = cooccurrence.count_ordered_pairs(
        _encode_with_stored_dictionary(InputTables(spark, sf_dir))
    )
    return counts.toDF("anchor_id", "context_id", "n")


ENCODE_PAIRS_SQL = f"""
WITH {LINE_TOKENS}, {CORPUS_PAIRS}, {ID_PAIRS}
SELECT anchor_id, context_id, count(*) AS n FROM id_pairs GROUP BY ALL"""


def count_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the co-occurrence matrix with the stored word ids, so it matches the saved models."""
    return cooccurrence.count_pairs(
        _encode_with_stored_dictionary(InputTables(spark, sf_dir))
    )


COUNT_PAIRS_SQL = f"""
WITH {LINE_TOKENS}, {CORPUS_PAIRS}, {ID_PAIRS}
SELECT i, j, count(*) AS x FROM id_pairs GROUP BY ALL"""


def merge_matrix_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the corpus counts into a copy of the stored matrix as one incremental batch."""
    inputs = InputTables(spark, sf_dir)
    matrix_dir = new_scratch_path(spark, "matrix")
    save_matrix(
        Matrix(inputs.dictionary, matrix.filter_valid_cells(inputs.matrix)), matrix_dir
    )
    return merge_delivery(
        matrix_dir, "corpus_lines", build_corpus_from_lines(inputs.lines).tokens
    )


MERGE_MATRIX_COUNTS_SQL = f"""
WITH {VALID_CELLS}
SELECT i, j, coalesce(valid.x, 0) AS x_stored, coalesce(added.x, 0) AS x_added,
       x_stored + x_added AS x
FROM valid FULL JOIN ({COUNT_PAIRS_SQL}) added USING (i, j)"""


def document_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the co-occurrence matrix with windows that never cross document boundaries."""
    return matrix.as_word_pairs(
        cooccurrence.build_document_matrix(InputTables(spark, sf_dir).documents)
    )


DOCUMENT_COOCCURRENCE_SQL = f"""
WITH {DOCUMENT_TOKENS}, {pairs_cte("doc_id", keep_tail=True)}, {VOCABULARY_PAIRS}
SELECT word_a, word_b, count(*) AS x FROM vocabulary_pairs GROUP BY ALL"""


def genre_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save one matrix per genre with a shared vocabulary, to allow training on any genre mix."""
    tokens = build_corpus_from_lines(
        InputTables(spark, sf_dir).lines, keep=["genre"]
    ).tokens
    genre_matrix = cooccurrence.build_matrix(tokens, by=["genre"])
    return matrix.as_word_pairs(
        save_genre_matrices(genre_matrix, new_scratch_path(spark, "genres"))
    )


GENRE_MATRICES_SQL = f"""
WITH {LINE_TOKENS}, {CORPUS_PAIRS}, {VOCABULARY_PAIRS}
SELECT genre, word_a, word_b, count(*) AS x FROM vocabulary_pairs GROUP BY ALL"""


def window_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of cells and the total co-occurrence count for several window sizes."""
    corpus = build_corpus_from_lines(InputTables(spark, sf_dir).lines)
    word_id_lookup = word_ids(build_dictionary(corpus.tokens))
    return cooccurrence.window_size_sweep(corpus, word_id_lookup, WINDOW_SIZES)


WINDOW_SIZE_SWEEP_SQL = f"""
WITH {LINE_TOKENS}, {pairs_cte("0", keep_tail=True, size=max(WINDOW_SIZES))}, {VOCABULARY_PAIRS},
sizes AS (SELECT unnest({WINDOW_SIZES}) AS window_size),
cells AS (
    SELECT window_size, word_a, word_b, count(*) AS x
    FROM vocabulary_pairs JOIN sizes ON distance < window_size AND remaining >= window_size - 1
    GROUP BY ALL)
SELECT window_size, count(x) AS n_cells, coalesce(sum(x), 0)::BIGINT AS total_x,
       count(*) FILTER (x >= 100) AS n_capped
FROM sizes LEFT JOIN cells USING (window_size) GROUP BY 1"""


def top_word_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent word pairs in the documents, concatenated into one corpus."""
    corpus = build_corpus(InputTables(spark, sf_dir).table("documents"), ["doc_id"])
    return cooccurrence.top_word_pairs(corpus.tokens, TOP_PAIRS)


TOP_WORD_PAIRS_SQL = f"""
WITH {DOCUMENT_TOKENS}, {CORPUS_PAIRS}, {VOCABULARY_PAIRS}
SELECT (row_number() OVER (ORDER BY x DESC, word_a, word_b) - 1)::INTEGER AS place, *
FROM (SELECT word_a, word_b, count(*) AS x FROM vocabulary_pairs GROUP BY ALL)
QUALIFY place < {TOP_PAIRS}"""


def approx_matrix_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct tokens and cells, to size a cluster for the counting job."""
    return estimates.estimate_matrix_size(
        build_corpus_from_lines(InputTables(spark, sf_dir).lines)
    )


def approx_frequent_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs with at least 1/2000 of the total count, without counting every distinct pair."""
    return estimates.frequent_pairs(
        build_corpus_from_lines(InputTables(spark, sf_dir).lines).tokens
    )


def _encode_with_stored_dictionary(inputs: InputTables) -> DataFrame:
    tokens = build_corpus_from_lines(inputs.lines).tokens
    return cooccurrence.encode_pairs(tokens, word_ids(inputs.dictionary), packed=True)
