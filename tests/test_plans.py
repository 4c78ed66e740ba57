"""Tests for lookup joins, global ordering and the shared scratch directory."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    parametrize_queries,
    get_executed_plan,
    rows_of,
    measure_shuffle_bytes,
)
from wordloom import StorageError
from wordloom.operators.estimates import estimate_cost
from wordloom.operators.matrix import matrix_stats, filter_valid_cells, with_words
from wordloom.operators.tiled_matrix import (
    MAX_TILE_CELLS,
    TiledMatrix,
    choose_grid_size,
)
from wordloom.plans.lookup import BROADCAST_LIMIT_KEY, Lookup
from wordloom.plans.ordering import with_row_number, with_running_totals, top_k
from wordloom.plans.scratch import Scratch, get_shared_dir
from wordloom.queries.inputs import InputTables
from wordloom.schemas import Matrix

SKEWED_KEYS = [0] * 300 + [None] * 300 + list(range(1, 300))


def make_squares_lookup(spark):
    return Lookup(spark.range(0, 300, 2).selectExpr("id", "id * id AS square"), "id")


def make_skewed_df(spark):
    return spark.createDataFrame([(key,) for key in SKEWED_KEYS], "key bigint")


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_lookup_results_are_independent_of_join_strategy(request, session):
    spark = request.getfixturevalue(session)
    lookup = make_squares_lookup(spark)
    df = make_skewed_df(spark)
    expected = [
        (key, key * key if key in range(0, 300, 2) else None) for key in SKEWED_KEYS
    ]
    assert Counter(lookup.left_join(df, "key", value="square").collect()) == Counter(
        expected
    )
    assert rows_of(lookup.inner_join(df, "key")) == [
        (k,) for k, v in expected if v is not None
    ]


def test_small_lookup_uses_broadcast_join(spark):
    plan = get_executed_plan(
        make_squares_lookup(spark).left_join(
            make_skewed_df(spark), "key", value="square"
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_does_not_shuffle_hot_keys(cramped_spark):
    df = make_skewed_df(cramped_spark).repartition(6)
    joined_df = make_squares_lookup(cramped_spark).left_join(df, "key", value="square")
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert max(Counter(key_partitions).values()) < 100


def test_large_lookup_respects_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "20000")
    # Hot keys have by far the widest rows, so the average row size underestimates the broadcast.
    lookup_df = session.range(2000).selectExpr(
        "id", "repeat('x', if(id < 50, 1000, 1)) AS text"
    )
    df = session.range(5000).selectExpr("int(if(id < 2000, id, id % 50)) AS key")
    joined_df = Lookup(lookup_df, "id").inner_join(df, "key", text="text")
    assert joined_df.selectExpr("count(*)", "sum(length(text))").first() == (
        5000,
        3050 * 1000 + 1950,
    )
    hot_keys_df = joined_df.where(F.spark_partition_id() < df.rdd.getNumPartitions())
    assert 0 < len({row.key for row in hot_keys_df.collect()}) <= 20


def test_chained_large_lookups_spread_hot_keys_across_partitions(cramped_spark):
    key_exprs = "if(id < 600, 0, id % 300) AS a", "nullif(id div 600, 0) AS b"
    df = cramped_spark.range(900).selectExpr("id", *key_exprs)
    lookup = make_squares_lookup(cramped_spark).for_columns(df, "a", "b")
    joined_df = lookup.inner_join(
        lookup.left_join(df, "b", of_b="square"), "a", of_a="square"
    )
    expected = [(n, n % 300 * (n >= 600)) for n in range(900) if n < 600 or n % 2 == 0]
    assert rows_of(joined_df, "id", "of_a", "of_b") == [
        (n, a * a, None) for n, a in expected
    ]
    assert (
        max(Counter(joined_df.select("a", F.spark_partition_id()).collect()).values())
        < 300
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda inputs: filter_valid_cells(inputs.matrix),
        lambda inputs: matrix_stats(inputs.matrix),
        lambda inputs: estimate_cost(inputs.cells, inputs.model()),
    ],
)
def test_cells_are_scanned_once_plus_once_for_hot_keys(
    spark, cramped_spark, odd_tables, plans, job
):
    results = []
    for session, expected_scans in ((spark, 1), (cramped_spark, 2)):
        plans.clear()
        result_df = job(InputTables(session, odd_tables))
        assert (
            "".join([*plans, get_executed_plan(result_df)]).count(
                "FileScan parquet [i#"
            )
            == expected_scans
        )
        results.append(rows_of(result_df))
    assert results[0] == [pytest.approx(row) for row in results[1]]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch() as scratch:
        stored_df = scratch.store(spark.range(5).distinct())
        files = [Path(uri.removeprefix("file://")) for uri in stored_df.inputFiles()]
        assert stored_df.count() == 5 and all(file.exists() for file in files)
    assert not files[0].parent.exists()


def test_row_numbers_and_running_totals_span_partitions(spark):
    df = spark.range(5000).selectExpr("id", "id % 7 AS weight").repartition(4)
    numbered_df = with_row_number(df, [F.desc("id")], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows_of(numbered_df, "number", "id") == [(n, 4999 - n) for n in range(5000)]
    totals_df = with_running_totals(df, ["id"], total="weight")
    assert "SinglePartition" not in get_executed_plan(totals_df)
    assert rows_of(totals_df, "id", "total") == list(
        enumerate(accumulate(n % 7 for n in range(5000)))
    )


def test_top_k_limits_groups_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id", "id % 2 AS side"), ["side"], [F.desc("id")], 2
    )
    assert rows_of(top_df) == [(96, 0, 1), (97, 1, 1), (98, 0, 0), (99, 1, 0)]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_executed_plan(top_df).splitlines()
    )


@pytest.mark.parametrize(
    ("n_cells", "n_words"),
    [(0, 0), (2 * 10**8, 3 * 10**5), (10**12, 10**8), (10**10, 10**9)],
)
def test_tile_size_is_bounded_at_any_scale(n_cells, n_words):
    grid_size = choose_grid_size(n_cells, n_words, max_tile_words=400_000, cores=4000)
    cells_per_tile = n_cells / (grid_size * grid_size / 2)
    assert cells_per_tile <= MAX_TILE_CELLS
    assert min(2 * n_words / grid_size, 2 * cells_per_tile) <= 400_000


def test_hub_word_cells_are_spread_across_tiles(spark):
    star_df = spark.range(1, 20_001).selectExpr("id AS i", "0L AS j", "1L AS x")
    matrix = TiledMatrix(star_df, size=(200 * MAX_TILE_CELLS, 0))
    tile_sizes = [count for _, count in matrix.cells.groupBy("tile").count().collect()]
    assert len(tile_sizes) == 20 and max(tile_sizes) < 1200


@parametrize_queries("odd_tables", "score_cells")
def test_scoring_pushes_down_run_filter_and_reuses_cell_shuffle(result):
    assert "EqualTo(run_name,run3)" in result.plan
    assert any(
        "ReusedExchange" in line and "x#" in line for line in result.plan.splitlines()
    )


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_with_words_shuffles_only_cells_with_rare_words(cramped_spark):
    dictionary_df = cramped_spark.range(100).selectExpr(
        "id AS word_id", "string(id) AS word"
    )
    cells_df = cramped_spark.range(20_000).selectExpr(
        "if(id < 110, id, 1) AS i", "0L AS j", "id AS x"
    )
    joined_df = with_words(Matrix(dictionary_df, cells_df))
    assert sum(measure_shuffle_bytes(joined_df).values()) < 50_000
    expected = [
        (n, str(n if n < 110 else 1), "0") for n in range(20_000) if not 100 <= n < 110
    ]
    assert rows_of(joined_df, "x", "word_i", "word_j") == expected


def test_cell_with_one_rare_word_is_shuffled_once_without_word_columns(cramped_spark):
    dictionary_df = cramped_spark.range(200).selectExpr(
        "id AS word_id", "repeat(id, 20) AS word"
    )
    cells_df = cramped_spark.range(20_000).selectExpr(
        "id % 201 AS i", "id % 2 AS j", "id AS x"
    )
    edge_cases_df = cramped_spark.sql(
        "VALUES (0L, 150L, -1L), (150L, 151L, -2L), (150L, NULL, -3L)"
    )
    joined_df = with_words(Matrix(dictionary_df, cells_df.union(edge_cases_df)))
    assert sum(measure_shuffle_bytes(joined_df).values()) < 40 * 20_000
    pairs = [
        (-2, 150, 151),
        (-1, 0, 150),
        *((n, n % 201, n % 2) for n in range(20_000)),
    ]
    expected = [(x, str(i) * 20, str(j) * 20) for x, i, j in pairs if i < 200]
    assert rows_of(joined_df, "x", "word_i", "word_j") == expected
