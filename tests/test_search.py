"""Tests for exact search, approximate nearest neighbors, clustering and connected components."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.comparing import assert_same_table, parametrize_queries, rows_of, run_sql
from wordloom.operators import clusters, projection, search
from wordloom.operators.components import word_components
from wordloom.operators.search import directions
from wordloom.queries import analogies as analogy_queries
from wordloom.queries.common_sql import KNOWN_WORDS
from wordloom.schemas import Matrix

QUESTION_SCHEMA = (
    "question_id bigint, word_a string, word_b string, word_c string, expected string"
)


def known_words(spark, vectors):
    rows = [
        (n, word, [float(c) for c in v]) for n, (word, v) in enumerate(vectors.items())
    ]
    model_df = spark.createDataFrame(
        rows, "word_id bigint, word string, vector array<double>"
    )
    return directions(model_df, size=len(rows[0][2]))


def load_stored_vectors(data_dir):
    table = run_sql(f"WITH {KNOWN_WORDS} SELECT word_id, vector FROM known", data_dir)
    return dict(zip(*table.to_pydict().values()))


def normalize_rows(vectors):
    matrix = np.array(list(vectors.values()))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_pairwise_distances(vectors):
    unit_vectors = normalize_rows(vectors)
    distances = np.round(1 - unit_vectors @ unit_vectors.T, 9)
    np.fill_diagonal(distances, np.inf)
    return {word_id: index for index, word_id in enumerate(vectors)}, distances


def assert_knn_graph_quality(rows, vectors):
    index_by_id, distances = compute_pairwise_distances(vectors)
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (i, rank) for i in sorted(index_by_id) for rank in range(10)
    ]
    assert rows == sorted(
        set(rows), key=lambda row: (row.word_id, row.distance, row.neighbor_id)
    )
    exact_distances = [
        distances[index_by_id[row.word_id], index_by_id[row.neighbor_id]]
        for row in rows
    ]
    np.testing.assert_allclose(
        [row.distance for row in rows], exact_distances, atol=1.1e-9, rtol=0
    )
    kth_distances = np.sort(distances)[:, 9]
    assert (
        np.mean(
            [row.distance <= kth_distances[index_by_id[row.word_id]] for row in rows]
        )
        >= 0.88
    )


def assert_similar_pairs_quality(rows, vectors):
    index_by_id, distances = compute_pairwise_distances(vectors)
    assert all(row.i > row.j for row in rows) and len({row[:2] for row in rows}) == len(
        rows
    )
    assert all(
        approx(distances[index_by_id[r.i], index_by_id[r.j]], abs=1.1e-9)
        == r.distance
        <= 0.15
        for r in rows
    )
    assert len(rows) >= 0.95 * np.sum(distances <= 0.15) / 2 > 0


def test_analogy_results_are_independent_of_tile_size(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(search, "PROBES_PER_TILE", 16)
    monkeypatch.setattr(search, "WORDS_PER_TILE", 4)
    actual = analogy_queries.evaluate_analogies(spark, odd_tables).toArrow()
    assert_same_table(
        actual, run_sql(analogy_queries.EVALUATE_ANALOGIES_SQL, odd_tables)
    )


@parametrize_queries("larger_tables", "approx_neighbor_graph")
def test_knn_graph_quality_on_trained_model(result):
    assert_knn_graph_quality(result.rows, load_stored_vectors(result.folder))


@parametrize_queries("odd_tables", "approx_neighbor_graph")
def test_knn_graph_quality_on_edge_case_model(result):
    assert_knn_graph_quality(result.rows, load_stored_vectors(result.folder))


@parametrize_queries("larger_tables", "approx_close_words")
def test_similar_pairs_quality_on_trained_model(result):
    assert_similar_pairs_quality(result.rows, load_stored_vectors(result.folder))


@parametrize_queries("larger_tables", "word_clusters")
def test_cluster_quality_is_comparable_to_baseline_kmeans(result):
    vectors = load_stored_vectors(result.folder)
    unit_vectors = normalize_rows(
        {row.word_id: vectors[row.word_id] for row in result.rows}
    )

    def compute_sq_distances_to_centroids(labels):
        centroids = np.array(
            [unit_vectors[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((unit_vectors[:, None] - centroids) ** 2).sum(2)

    labels = np.array([row.cluster for row in result.rows])
    assert len(labels) == len(vectors) and set(labels) == set(range(20))
    sq_distances = compute_sq_distances_to_centroids(labels)
    assigned_sq_distances = sq_distances[np.arange(len(unit_vectors)), labels]
    assert [row.sq_distance for row in result.rows] == approx(assigned_sq_distances)
    assert np.mean(sq_distances.argmin(1) == labels) >= 0.98
    baseline_labels = (
        unit_vectors @ np.random.default_rng(0).permutation(unit_vectors)[:20].T
    ).argmax(1)
    for _ in range(30):
        baseline_labels = compute_sq_distances_to_centroids(baseline_labels).argmin(1)
    assert (
        assigned_sq_distances.sum()
        <= 1.1 * compute_sq_distances_to_centroids(baseline_labels).min(1).sum()
    )


@pytest.mark.parametrize("n_directions", [3, 6])
def test_clusters_are_nonempty_and_keep_parallel_vectors_together(spark, n_directions):
    vectors = {
        f"{n} x{k}": [k, k * 1e-3 * n**6]
        for n in range(n_directions)
        for k in (1, 3, 7)
    }
    rows = clusters.word_clusters(known_words(spark, vectors), k=5, size=2).collect()
    assert {row.cluster for row in rows} == set(range(min(n_directions, 5)))
    assert len({(row.word[0], row.cluster) for row in rows}) == n_directions


def test_clusters_converge_after_single_initial_iteration(spark, monkeypatch):
    monkeypatch.setattr(clusters, "FIRST_ITERATIONS", 1)
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(400, 4))))
    word_vectors = known_words(
        spark, {f"w{n}": vector for n, vector in vectors.items()}
    )
    rows = sorted(
        clusters.word_clusters(word_vectors, k=8, size=4, settled=0.98).collect()
    )
    unit_vectors = normalize_rows(vectors)
    labels = np.array([row.cluster for row in rows])
    centroids = np.array([unit_vectors[labels == label].mean(0) for label in range(8)])
    assert (
        np.mean(((unit_vectors[:, None] - centroids) ** 2).sum(2).argmin(1) == labels)
        >= 0.98
    )


@parametrize_queries(["odd_tables", "larger_tables"], "word_map")
def test_2d_projection_matches_svd(result):
    vectors = load_stored_vectors(result.folder)
    unit_vectors = normalize_rows(dict(sorted(vectors.items())))
    _, singular_values, axes = np.linalg.svd(
        unit_vectors - unit_vectors.mean(0), full_matrices=False
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    coordinates = [(row.x, row.y) for row in result.rows]
    np.testing.assert_allclose(
        coordinates, (unit_vectors - unit_vectors.mean(0)) @ axes.T, atol=1e-9, rtol=0
    )
    [explained_variance] = {row.explained for row in result.rows}
    assert explained_variance == approx(
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(), abs=1e-9
    )


def test_parallel_vectors_project_to_origin(spark):
    word_vectors = known_words(
        spark, {f"w{k}": [0.1 * k, 0.7 * k, -0.3 * k] for k in (1, 3, 7)}
    )
    assert (
        rows_of(projection.word_map(word_vectors, 3), "x", "y", "explained")
        == [(0, 0, None)] * 3
    )


@parametrize_queries(
    "empty_tables",
    "approx_neighbor_graph",
    "approx_close_words",
    "word_clusters",
    "word_map",
)
def test_empty_model_returns_no_rows(result):
    assert result.rows == []


def test_each_long_chain_is_one_connected_component(spark):
    dictionary_df = spark.range(1001).selectExpr("id AS word_id", "string(id) AS word")
    edges_df = spark.range(2, 1000).selectExpr("id AS i", "id - 2 AS j", "1L AS x")
    actual = rows_of(word_components(Matrix(dictionary_df, edges_df)).drop("word"))
    assert actual == [*((n, n % 2, 500) for n in range(1000)), (1000, 1000, 1)]
