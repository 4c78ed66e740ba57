"""Reports for tuning the vocabulary rule and measuring dictionary coverage of new text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import meets_min_length, is_word, matches_pattern
from wordloom.plans.lookup import Lookup
from wordloom.plans.ordering import with_running_totals, top_k, with_share
from wordloom.plans.scratch import materialize
from wordloom.settings import VocabularyRule


def rejected_tokens_report(
    counts: DataFrame, rule: VocabularyRule = VocabularyRule()
) -> DataFrame:
    """Count tokens by outcome: ``kept``, or the first check of the rule that they fail."""
    outcome = (
        F.when(~meets_min_length("word", rule), "too_short")
        .when(~matches_pattern("word", rule), "not_letters")
        .when(F.col("freq") < rule.min_count, "too_rare")
        .otherwise("kept")
    )
    outcome_stats = counts.groupBy(outcome.alias("outcome")).agg(
        F.expr("count(*) AS n_distinct"),
        F.expr("sum(freq) AS n_tokens"),
        F.expr("min(struct(-freq, word)).word AS top_token"),
    )
    report = with_share(outcome_stats, "n_tokens", "share")
    return report.select("outcome", "n_distinct", "n_tokens", "share", "top_token")


def min_count_sweep(
    counts: DataFrame,
    min_counts: Sequence[int],
    rule: VocabularyRule = VocabularyRule(),
) -> DataFrame:
    """Compute the vocabulary size and token coverage at each threshold in a single pass."""
    words = counts.withColumn("eligible", is_word("word", rule))
    thresholds_sql = ", ".join(
        f"""struct(
            {min_count} AS min_count,
            count_if(eligible AND freq >= {min_count}) AS vocab_size,
            coalesce(sum(if(eligible AND freq >= {min_count}, freq, 0)), 0) AS n_tokens)"""
        for min_count in min_counts
    )
    totals = words.selectExpr(
        "sum(freq) AS all_tokens", f"array({thresholds_sql}) AS thresholds"
    )
    return totals.selectExpr("all_tokens", "inline(thresholds)").selectExpr(
        "min_count",
        "vocab_size",
        "n_tokens",
        "try_divide(n_tokens, all_tokens) AS coverage",
    )


def vocabulary_growth(
    tokens: DataFrame, rule: VocabularyRule = VocabularyRule()
) -> DataFrame:
    """Compute cumulative token, distinct token and vocabulary counts in file name order.

    A distinct token is attributed to the file where it first occurs, and a word to the file where
    it reaches the minimum count; the results are running totals of these increments. A null token
    represents a text without tokens.
    """
    counts = materialize(_count_tokens_by_file(tokens))
    first_seen = (
        counts.where("n > 0")
        .groupBy("token")
        .agg(F.expr("min(file_name) AS file_name"))
    )
    # A word that reaches the minimum count does so within its first min_count files.
    earliest_files = top_k(
        counts.where(is_word("token", rule)), ["token"], ["file_name"], rule.min_count
    )
    reached_min_count = earliest_files.selectExpr(
        "file_name",
        "n",
        "sum(n) OVER (PARTITION BY token ORDER BY file_name) AS so_far",
    ).where(f"so_far >= {rule.min_count} AND so_far - n < {rule.min_count}")
    increments = (
        counts.selectExpr("file_name", "n AS tokens", "0 AS firsts", "0 AS words")
        .union(first_seen.selectExpr("file_name", "0", "1", "0"))
        .union(reached_min_count.selectExpr("file_name", "0", "0", "1"))
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in ("tokens", "firsts", "words")))
    )
    totals = with_running_totals(
        increments,
        ["file_name"],
        n_tokens="tokens",
        n_distinct="firsts",
        vocab_size="words",
    )
    return totals.select("file_name", "n_tokens", "n_distinct", "vocab_size")


def mark_unknown_words(
    tokens: DataFrame, dictionary: Lookup, rule: VocabularyRule = VocabularyRule()
) -> DataFrame:
    """Add ``is_word`` (passes the spelling rule) and ``is_unknown`` (a word not in the dictionary)."""
    flagged = tokens.withColumn("is_word", is_word("token", rule))
    joined = dictionary.left_join(flagged, "token", known_id="word_id")
    return joined.selectExpr(
        *flagged.columns, "is_word AND known_id IS NULL AS is_unknown"
    )


def dictionary_coverage(
    tokens: DataFrame, dictionary: DataFrame, rule: VocabularyRule = VocabularyRule()
) -> DataFrame:
    """Return each file's out-of-vocabulary rate and its most frequent unknown word."""
    word_lookup = Lookup(dictionary, "word")
    counts = mark_unknown_words(
        word_lookup.hold(_count_tokens_by_file(tokens)), word_lookup, rule
    )
    file_stats = counts.groupBy("file_name").agg(
        F.expr("sum(if(is_word, n, 0)) AS n_words"),
        F.expr("sum(if(is_unknown, n, 0)) AS n_unknown"),
        F.expr("min(if(is_unknown, struct(-n, token), NULL)).token AS top_unknown"),
    )
    share_sql = "try_divide(n_unknown, n_words) AS unknown_share"
    return file_stats.selectExpr(
        "file_name", "n_words", "n_unknown", share_sql, "top_unknown"
    )


def _count_tokens_by_file(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("file_name", "token").agg(F.expr("count(token) AS n"))
