"""Tests for pair aggregation using packed shuffle blocks."""

import re

import pytest

from tests.comparing import (
    assert_same_table,
    parametrize_queries,
    get_executed_plan,
    rows_of,
    run_sql,
    measure_shuffle_bytes,
)
from wordloom.operators.cooccurrence import (
    count_ordered_pairs,
    count_pairs,
    encode_pairs,
    word_ids,
)
from wordloom.operators.matrix import merge_counts, sum_cells
from wordloom.operators.windows import Windowing
from wordloom.plans import tally
from wordloom.queries import counting


@pytest.fixture
def packing(monkeypatch):
    monkeypatch.setattr(tally, "MAX_PLAIN_GROUPS", 0)
    monkeypatch.setattr(tally, "PAIRS_AT_ONCE", 1)


def test_count_pairs_shuffles_under_three_bytes_per_pair(spark):
    id_exprs = (
        "pmod(xxhash64(id), 5000) AS anchor",
        "pmod(xxhash64(id, 1), 5000) AS context",
    )
    cells_df = count_pairs(spark.range(600_000).selectExpr(*id_exprs))
    total_df = cells_df.selectExpr("sum(x)")
    assert sum(measure_shuffle_bytes(total_df).values()) < 3 * 600_000
    assert total_df.first()[0] == 600_000


@pytest.mark.parametrize(
    "first", ["id % 50 - 7", "id % 3 * 1099511627776", "nullif(id % 5, 0)"]
)
def test_packed_aggregation_matches_group_by(spark, packing, first):
    pairs_df = spark.range(70_000).selectExpr(
        "id",
        f"{first} AS i",
        "int(id % 31) AS j",
        "nullif(string(id div 9 % 3), '0') AS genre",
    )
    actual_df = tally.aggregate_pairs(
        pairs_df, ("i", "j"), {"n": [1, 1], "x": [-1, 2]}, "id div 7 % 2", ["genre"]
    )
    agg_exprs = "count(*) AS n, sum(id div 7 % 2 * 3 - 1) AS x"
    expected_df = spark.sql(
        f"SELECT genre, i, j, {agg_exprs} FROM {{pairs}} GROUP BY ALL", pairs=pairs_df
    )
    assert ("MapInArrow" in get_executed_plan(actual_df)) == (first == "id % 50 - 7")
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_packed_window_size_sweep_matches_sql(spark, packing, odd_tables):
    actual_df = counting.window_size_sweep(spark, odd_tables)
    assert "MapInArrow" in get_executed_plan(actual_df)
    assert_same_table(
        actual_df.toArrow(), run_sql(counting.WINDOW_SIZE_SWEEP_SQL, odd_tables)
    )


@parametrize_queries("odd_tables", "context_pairs")
def test_context_pairs_are_not_partitioned_by_token_string(result):
    assert not re.search(r"hashpartitioning\(anchor#\d+,", result.plan)


@pytest.mark.parametrize(
    "count", ["id % 7 - 3", "nullif(id % 7, 0)", "shiftleft(1L, 50)"]
)
def test_packed_sum_cells_matches_unpacked(spark, packing, count):
    cells_df = spark.range(3000).selectExpr(
        "id % 41 AS i", "id % 31 - 5 AS j", f"{count} AS x"
    )
    actual_df = sum_cells(cells_df, packed=True)
    assert ("MapInArrow" in get_executed_plan(actual_df)) == (count == "id % 7 - 3")
    assert rows_of(actual_df) == rows_of(sum_cells(cells_df))


@pytest.mark.parametrize("keep_tail", [False, True])
def test_segment_pair_counts_match_exploded_windows(spark, packing, keep_tail):
    id_lookup = word_ids(
        spark.range(30).selectExpr("int(3 * id - 10) AS word_id", "string(id) AS word")
    )
    tokens_df = spark.range(40_000).selectExpr(
        "id div 9999 AS text",
        "id % 9999 AS position",
        "string(pmod(hash(id), 35)) AS token",
        "nullif(string(id div 7 % 3), '0') AS genre",
    )
    windowing = Windowing(6, ("text",), keep_tail)
    exploded, packed = (
        encode_pairs(tokens_df, id_lookup, windowing, ["genre"], p)
        for p in (False, True)
    )
    expected_df = exploded.selectExpr(
        "genre", "greatest(anchor, context) i", "least(anchor, context) j"
    )
    expected_df = (
        expected_df.groupBy("genre", "i", "j").count().withColumnRenamed("count", "x")
    )
    assert_same_table(count_pairs(packed, ["genre"]).toArrow(), expected_df.toArrow())
    expected_ordered_df = exploded.groupBy("anchor", "context").count()
    assert rows_of(count_ordered_pairs(packed)) == rows_of(expected_ordered_df)


def assert_counted_from_segments(actual_df, plans, sql, data_dir):
    assert "posexplode(following" not in "".join([*plans, get_executed_plan(actual_df)])
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def test_document_cooccurrence_does_not_explode_pairs(
    spark, packing, plans, odd_tables
):
    actual_df = counting.document_cooccurrence(spark, odd_tables)
    assert_counted_from_segments(
        actual_df, plans, counting.DOCUMENT_COOCCURRENCE_SQL, odd_tables
    )


def test_top_word_pairs_uses_packed_counts(spark, packing, plans, odd_tables):
    actual_df = counting.top_word_pairs(spark, odd_tables)
    assert_counted_from_segments(
        actual_df, plans, counting.TOP_WORD_PAIRS_SQL, odd_tables
    )


def test_merge_counts_shuffles_under_three_bytes_per_cell(spark):
    cells_df = spark.range(600_000).selectExpr(
        "1000 + id div 1000 AS i", "id % 1000 AS j", "2L AS x"
    )
    merged_df = merge_counts(
        cells_df.where("j < 700"), cells_df.where("j >= 400").replace(2, 3, "x")
    )
    summary_df = merged_df.groupBy("x_stored", "x_added", "x").count()
    assert sum(measure_shuffle_bytes(summary_df).values()) < 3 * 600_000
    assert rows_of(summary_df) == [
        (0, 3, 3, 180_000),
        (2, 0, 2, 240_000),
        (2, 3, 5, 180_000),
    ]


def test_encode_pairs_query_does_not_explode_pairs(spark, packing, plans, paper_tables):
    actual_df = counting.encode_pairs(spark, paper_tables)
    assert_counted_from_segments(
        actual_df, plans, counting.ENCODE_PAIRS_SQL, paper_tables
    )
