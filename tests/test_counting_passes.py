"""Tests for how many times co-occurrence counting scans and shuffles the text."""

import re

import pytest

from tests.comparing import assert_same_table, rows_of, run_sql
from wordloom.operators.tokens import build_corpus_from_lines
from wordloom.queries import counting


def test_large_dictionary_does_not_recompute_token_counts(
    cramped_spark, odd_tables, plans
):
    result_df = counting.document_cooccurrence(cramped_spark, odd_tables)
    assert (
        sum(bool(re.search(r"FileScan parquet \[[^]]*text#", plan)) for plan in plans)
        == 2
    )
    assert_same_table(
        result_df.toArrow(), run_sql(counting.DOCUMENT_COOCCURRENCE_SQL, odd_tables)
    )


@pytest.mark.parametrize(("repeats", "shuffles"), [(3, 1), (5000, 2)])
def test_text_is_shuffled_once_unless_line_ids_are_skewed(
    spark, plans, repeats, shuffles
):
    ids = spark.range(-repeats, 50).selectExpr("greatest(id, 0) AS line_id")
    lines = ids.selectExpr(
        "*", "string(line_id % 2) AS file_name", "'w' || line_id AS text"
    )
    tokens = build_corpus_from_lines(lines).tokens
    assert "".join(plans).count("Exchange") == shuffles
    expected = [f"w{n}" for n in (*range(0, 50, 2), *range(1, 50, 2))]
    assert rows_of(tokens, "position", "token") == list(enumerate(expected))
