from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from wordloom.llm import queries, vector_search
from wordloom.llm.kmeans_tree import KMeansTree
from wordloom.llm.vector_search import nearest_neighbours


def make_embeddings_df(spark, rows):
    padded_rows = [(*row, "x", "y") for row in rows]
    schema = "vec_id long, embedding array<double>, leaf string, vector string"
    return spark.createDataFrame(padded_rows, schema)


def group_by_query(result):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def compute_recall(neighbours_by_query, vectors, k):
    hits = []
    for query_id, neighbours in neighbours_by_query.items():
        assert (
            neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
            and len(neighbours) == k
        )
        for vec_id, score in neighbours:
            assert score == pytest.approx(
                np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
            )
        hits += [
            vec_id in dict(neighbours)
            for vec_id, _ in brute_force.find_nearest_neighbors(vectors, query_id, k)
        ]
    return np.mean(hits)


def test_query_meets_recall_target(spark, sample_tables):
    rows = pq.read_table(f"{sample_tables}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    neighbours_by_query = group_by_query(
        queries.nearest_embeddings(spark, sample_tables)
    )
    assert set(neighbours_by_query) == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert compute_recall(neighbours_by_query, vectors, 20) >= 0.95


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 16)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 16)
    caplog.set_level("INFO", vector_search.__name__)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    points = centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 16)) / 3
    vectors = dict(enumerate(points * rng.uniform(0.5, 1.5, (3000, 1))))
    df = make_embeddings_df(
        spark, [(n, vector.tolist()) for n, vector in vectors.items()]
    )
    settings = {
        "leaf_rows": 32,
        "branching": 4,
        "sample_rows": 1500,
        "trial_queries": 100,
    }
    neighbours_by_query = group_by_query(
        nearest_neighbours(df, df.where("vec_id < 400"), 10, **settings)
    )
    assert (
        len(neighbours_by_query) == 400
        and compute_recall(neighbours_by_query, vectors, 10) >= 0.9
    )
    n_visited, n_indexed = caplog.records[-1].args
    assert n_indexed == 3000 and n_visited < 1000


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: rng.normal(size=7) / 9 if n % 3 else np.arange(7) / 3 for n in range(300)
    }
    df = make_embeddings_df(
        spark, [(n, vector.tolist()) for n, vector in vectors.items()]
    )
    neighbours_by_query = group_by_query(
        nearest_neighbours(df, df.where("vec_id IN (3, 297)"), 4)
    )
    neighbour_ids = {
        query_id: list(dict(pairs)) for query_id, pairs in neighbours_by_query.items()
    }
    assert neighbour_ids == {3: [0, 6, 9, 12], 297: [0, 3, 6, 9]}


def test_ignores_invalid_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    valid_rows = [
        (-1, [1.0, 2.0]),
        (-1, [1.0, 2.0]),
        (-1, [0.0, 9.0]),
        (-2, [-3.0]),
        (-3, [0.0, 1.0]),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [5.0, 5.0])]
    )
    assert group_by_query(nearest_neighbours(df, df)) == {
        -1: [(-3, 2.0), (-2, -3.0)],
        -2: [(-3, 0.0), (-1, -3.0)],
        -3: [(-1, 2.0), (-2, 0.0)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result = nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )


def test_traversal_visits_each_leaf_once_starting_with_query_leaf():
    points = np.random.default_rng(2).normal(size=(900, 8))
    points[:300] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, leaf_rows=20, branching=3)
    leaves = tree.leaves_of(points)
    visit_order = list(tree.best_bins(points[500]))
    assert sorted(visit_order) == sorted(set(leaves)) and visit_order[0] == leaves[500]
    assert sorted(np.bincount(leaves))[-2] <= 20
