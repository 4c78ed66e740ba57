"""Vocabulary selection and word id assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import is_word
from wordloom.plans.ordering import with_row_number
from wordloom.settings import VocabularyRule


def count_words(tokens: DataFrame) -> DataFrame:
    """Return each distinct token as ``word``, with its occurrence count as ``freq``."""
    return tokens.groupBy(F.expr("token AS word")).agg(F.expr("count(*) AS freq"))


def filter_vocabulary(
    counts: DataFrame, rule: VocabularyRule = VocabularyRule()
) -> DataFrame:
    """Keep the words that satisfy the rule. Other words are dropped, not cleaned."""
    return counts.where(is_word("word", rule)).where(f"freq >= {rule.min_count}")


def assign_word_ids(vocabulary: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``word_id``, by descending ``freq`` and then alphabetically."""
    return with_row_number(vocabulary, [F.desc("freq"), "word"], "word_id")


def build_dictionary(
    tokens: DataFrame, rule: VocabularyRule = VocabularyRule()
) -> DataFrame:
    """Build a dictionary of ``word``, ``freq`` and ``word_id`` from tokens."""
    return assign_word_ids(filter_vocabulary(count_words(tokens), rule))


def extend_dictionary(dictionary: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Append new vocabulary words to the dictionary, with ids above its current maximum."""
    next_id = dictionary.selectExpr("coalesce(max(word_id) + 1, 0)").first()[0]
    new_words = assign_word_ids(vocabulary.join(dictionary, "word", "left_anti"))
    new_entries = new_words.selectExpr(f"word_id + {next_id} AS word_id", "word")
    return dictionary.select("word_id", "word").unionByName(new_entries)
