"""Line, token and vocabulary queries over ``corpus_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.refresh import merge_vocabulary
from wordloom.operators import vocabulary, vocabulary_reports
from wordloom.operators.tokens import build_corpus_from_lines
from wordloom.plans.scratch import new_scratch_path, materialize
from wordloom.queries.common_sql import IS_WORD, LINE_TOKENS, VOCABULARY
from wordloom.queries.inputs import InputTables
from wordloom.sources import text_files
from wordloom.sources.matrices import DICTIONARY
from wordloom.sources.snapshots import latest_snapshot

MIN_COUNTS = [1, 2, 5, 10, 50, 100]


def read_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the lines as text files and read them back, numbered in file order."""
    return text_files.read_corpus(spark, InputTables(spark, sf_dir).export_lines())


READ_CORPUS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT file_name, line_id,
           regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS parts
    FROM corpus_lines)
SELECT row_number() OVER (ORDER BY file_name, line_id, k) - 1 AS position, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_id, k) - 1 AS line_no, line
FROM (SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS k FROM texts)"""


def tokenize_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the corpus into a single ordered sequence of lowercase tokens."""
    return build_corpus_from_lines(
        InputTables(spark, sf_dir).lines, keep=["line_id"]
    ).tokens


TOKENIZE_CORPUS_SQL = (
    f"WITH {LINE_TOKENS} SELECT line_id, pos, position, token FROM tokens"
)


def word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each distinct token, including the empty token."""
    return vocabulary.count_words(InputTables(spark, sf_dir).tokens())


WORD_COUNTS_SQL = f"""
WITH {LINE_TOKENS} SELECT token AS word, count(*) AS freq FROM tokens GROUP BY 1"""


def filter_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokens that pass the vocabulary's frequency, length and pattern filters."""
    return vocabulary.filter_vocabulary(word_counts(spark, sf_dir))


FILTER_VOCABULARY_SQL = f"WITH {LINE_TOKENS}, {VOCABULARY} FROM vocabulary"


def assign_word_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive IDs to the vocabulary in descending order of frequency."""
    indexed_df = vocabulary.assign_word_ids(filter_vocabulary(spark, sf_dir))
    return indexed_df.select("word", "word_id", "freq")


ASSIGN_WORD_IDS_SQL = f"""
WITH {LINE_TOKENS}, {VOCABULARY}
SELECT word, row_number() OVER (ORDER BY freq DESC, word) - 1 AS word_id, freq FROM vocabulary"""


def extend_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new corpus words into a saved copy of the dictionary, preserving existing IDs."""
    inputs = InputTables(spark, sf_dir)
    scratch_path = new_scratch_path(spark, "dictionary")
    with latest_snapshot(spark, scratch_path).revise() as txn:
        txn.replace(DICTIONARY, inputs.dictionary)
    counts = materialize(vocabulary.count_words(inputs.tokens()))
    extended = merge_vocabulary(scratch_path, vocabulary.filter_vocabulary(counts))
    stored = inputs.dictionary.withColumnRenamed("word_id", "stored_id")
    return (
        extended.join(stored, "word", "left")
        .join(counts, "word", "left")
        .fillna(0, ["freq"])
    )


EXTEND_DICTIONARY_SQL = f"""
WITH {LINE_TOKENS}, {VOCABULARY}
SELECT word, word_id, word_id AS stored_id, count(token) AS freq
FROM word_keys LEFT JOIN tokens ON token = word GROUP BY word, word_id
UNION ALL
SELECT word, (SELECT coalesce(max(word_id), -1) FROM word_keys)
             + row_number() OVER (ORDER BY freq DESC, word), NULL, freq
FROM vocabulary ANTI JOIN word_keys USING (word)"""


def rejected_tokens_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of the corpus each vocabulary filter rejects."""
    return vocabulary_reports.rejected_tokens_report(word_counts(spark, sf_dir))


REJECTED_TOKENS_REPORT_SQL = f"""
WITH {LINE_TOKENS}
SELECT CASE WHEN length(token) < 2 THEN 'too_short' WHEN NOT {IS_WORD} THEN 'not_letters'
            WHEN freq < 5 THEN 'too_rare' ELSE 'kept' END AS outcome,
       count(*) AS n_distinct, sum(freq)::BIGINT AS n_tokens,
       sum(freq) / (SELECT count(*) FROM tokens) AS share,
       first(token ORDER BY freq DESC, token) AS top_token
FROM (SELECT token, count(*) AS freq FROM tokens GROUP BY 1) GROUP BY 1"""


def min_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report vocabulary size and token coverage at several ``min_count`` thresholds."""
    return vocabulary_reports.min_count_sweep(word_counts(spark, sf_dir), MIN_COUNTS)


MIN_COUNT_SWEEP_SQL = f"""
WITH {LINE_TOKENS}
SELECT min_count, count(freq) AS vocab_size, coalesce(sum(freq), 0)::BIGINT AS n_tokens,
       n_tokens / (SELECT nullif(count(*), 0) FROM tokens) AS coverage
FROM (SELECT unnest({MIN_COUNTS}) AS min_count)
LEFT JOIN (SELECT count(*) AS freq FROM tokens WHERE {IS_WORD} GROUP BY token) ON freq >= min_count
GROUP BY 1"""


def vocabulary_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the cumulative token count and vocabulary size after each file."""
    tokens = InputTables(spark, sf_dir).tokens("file_name", keep_empty=True)
    return vocabulary_reports.vocabulary_growth(tokens)


VOCABULARY_GROWTH_SQL = f"""
WITH {LINE_TOKENS},
so_far AS (
    SELECT f.file_name, token, coalesce(sum(n), 0) AS freq
    FROM (SELECT DISTINCT file_name FROM corpus_lines) f
    LEFT JOIN (SELECT file_name, token, count(*) AS n FROM tokens GROUP BY 1, 2) t
      ON t.file_name <= f.file_name
    GROUP BY 1, 2)
SELECT file_name, sum(freq)::BIGINT AS n_tokens, count(token) AS n_distinct,
       count(*) FILTER (freq >= 5 AND {IS_WORD}) AS vocab_size
FROM so_far GROUP BY 1"""


def dictionary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's out-of-vocabulary rate and most frequent unknown word."""
    inputs = InputTables(spark, sf_dir)
    tokens = inputs.tokens("file_name", keep_empty=True)
    return vocabulary_reports.dictionary_coverage(tokens, inputs.dictionary)


DICTIONARY_COVERAGE_SQL = f"""
WITH {LINE_TOKENS},
counts AS (
    SELECT file_name, token, count(*) AS n, token NOT IN (SELECT word FROM word_keys) AS missed
    FROM tokens WHERE {IS_WORD} GROUP BY 1, 2)
SELECT file_name, coalesce(sum(n), 0)::BIGINT AS n_words,
       coalesce(sum(n) FILTER (missed), 0)::BIGINT AS n_unknown,
       n_unknown / nullif(n_words, 0) AS unknown_share,
       first(token ORDER BY n DESC, token) FILTER (missed) AS top_unknown
FROM (SELECT DISTINCT file_name FROM corpus_lines) LEFT JOIN counts USING (file_name) GROUP BY 1"""
