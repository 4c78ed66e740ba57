"""Compare each query that has a reference SQL statement with its result in DuckDB."""

import sys

import pytest

from tests.comparing import assert_same_table, parametrize_queries, run_sql
from wordloom.queries.catalog import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def assert_valid_result(result):
    assert_same_table(result.table, run_sql(SQL_STATEMENTS[result.name], result.folder))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in result.plan


@parametrize_queries("odd_tables", *SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(result):
    assert len(result.table) > 0
    assert_valid_result(result)


@parametrize_queries("sample_tables", *SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(result):
    assert_valid_result(result)


@parametrize_queries("empty_tables", *SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(result):
    assert_valid_result(result)


@pytest.mark.parametrize(
    "name", ["build_cooccurrence", "load_matrix", "line_vectors", "rating_agreement"]
)
def test_matches_sql_when_vocabulary_exceeds_broadcast_limit(
    cramped_spark, odd_tables, name
):
    table = QUERIES[name](cramped_spark, odd_tables).toArrow()
    assert_same_table(table, run_sql(SQL_STATEMENTS[name], odd_tables))
