"""Word clustering using k-means on unit-normalised vectors."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import nine_decimals
from wordloom.functions.vectors import squared_distance, vector_sum
from wordloom.operators.search import UnitVectors
from wordloom.plans.lookup import Lookup
from wordloom.plans.ordering import with_row_number
from wordloom.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from wordloom.settings import VECTOR_SIZE

FIRST_ITERATIONS = 30
POINTS_PER_TASK = 100_000
MIN_TASKS = 8


def word_clusters(
    unit_vectors: UnitVectors,
    k: int = 20,
    size: int = VECTOR_SIZE,
    seed: int = 0,
    settled: float = 0.96,
) -> DataFrame:
    """Return each word with its ``cluster`` and its ``sq_distance`` from the cluster centroid.

    Produces ``k`` non-empty clusters, or one per distinct direction if there are fewer than ``k``.
    Words with the same direction are merged into one weighted point, so they always share a
    cluster. ``settled`` is the convergence threshold: iteration stops once at least that fraction
    of the words is assigned to its nearest centroid.
    """
    direction_hash = F.xxhash64(F.transform("unit", nine_decimals))
    words = unit_vectors.words.withColumn("direction", direction_hash)
    deduplicated = words.groupBy("direction").agg(
        F.expr("min_by(unit, word_id) AS unit"), F.expr("count(*) AS weight")
    )
    points, n_points = materialize_with_count(deduplicated)
    if n_points <= k:
        assignments = with_row_number(points, ["direction"], "cluster")
    else:
        assignments = _refine_clusters(
            _run_k_means(points, n_points, k, seed), k, size, settled
        )
    cluster_lookup = Lookup(
        assignments.selectExpr("direction", "int(cluster) AS cluster"), "direction"
    )
    members = cluster_lookup.inner_join(words, "direction", cluster="cluster")
    return _with_centroid_distances(members, size).select(
        "word_id", "word", "cluster", "sq_distance"
    )


def _run_k_means(points: DataFrame, n_points: int, k: int, seed: int) -> DataFrame:
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    n_partitions = max(n_points // POINTS_PER_TASK, MIN_TASKS)
    partitioned = points.repartition(n_partitions, "direction").sortWithinPartitions(
        "direction"
    )
    features = materialize(partitioned).withColumn("features", array_to_vector("unit"))
    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=FIRST_ITERATIONS,
        weightCol="weight",
        predictionCol="cluster",
    )
    return materialize(k_means.fit(features).transform(features).drop("features"))


def _refine_clusters(points: DataFrame, k: int, size: int, settled: float) -> DataFrame:
    """Reassign points to their nearest centroid until the ``settled`` threshold is reached.

    Every reassignment reduces the total distance.
    """
    while True:
        points = _fill_empty_clusters(points, k, size)
        weighted = points.withColumn(
            "total", F.expr("transform(unit, c -> c * weight)")
        )
        sums = weighted.groupBy("cluster").agg(
            vector_sum("total", size), F.sum("weight")
        )
        centroids_json = json.dumps(
            [[c / n for c in total] for _, total, n in sorted(sums.collect())]
        )
        squared_diffs_sql = "zip_with(unit, mean, (a, b) -> (a - b) * (a - b))"
        distances_sql = f"""transform(from_json('{centroids_json}', 'array<array<double>>'),
            mean -> round(aggregate({squared_diffs_sql}, 0D, (a, b) -> a + b), 12)) AS distances"""
        scored = points.selectExpr("*", distances_sql).selectExpr(
            "direction",
            "unit",
            "weight",
            "distances[cluster] = array_min(distances) AS stays",
            "int(array_position(distances, array_min(distances)) - 1) AS nearest",
        )
        stable_fraction = F.expr("sum(if(stays, weight, 0)) / sum(weight)")
        scored, metrics = materialize_with_metrics(scored, share=stable_fraction)
        if metrics["share"] >= settled:
            return points
        points = scored.selectExpr("direction", "unit", "weight", "nearest AS cluster")


def _fill_empty_clusters(points: DataFrame, k: int, size: int) -> DataFrame:
    """Reassign the points farthest from their centroids to the empty clusters, one to each.

    One point is pinned in every non-empty cluster so that it cannot become empty.
    """
    pinned = dict(points.groupBy("cluster").min("direction").collect())
    empty_clusters = [cluster for cluster in range(k) if cluster not in pinned]
    if not empty_clusters:
        return points
    candidates = _with_centroid_distances(points, size).where(
        ~F.col("direction").isin(list(pinned.values()))
    )
    farthest = (
        candidates.orderBy(F.desc("sq_distance"), "direction")
        .select("direction")
        .take(len(empty_clusters))
    )
    reassignments_sql = ", ".join(
        f"{row.direction}L, {cluster}" for row, cluster in zip(farthest, empty_clusters)
    )
    return points.withColumn(
        "cluster", F.expr(f"coalesce(map({reassignments_sql})[direction], cluster)")
    )


def _with_centroid_distances(members: DataFrame, size: int) -> DataFrame:
    sums = members.groupBy("cluster").agg(
        vector_sum("unit", size).alias("total"), F.expr("count(*) AS n")
    )
    centroids = sums.selectExpr("cluster", "transform(total, c -> c / n) AS centre")
    centroid_lookup = Lookup(centroids, "cluster")
    joined = centroid_lookup.inner_join(members, "cluster", centre="centre")
    return joined.withColumn("sq_distance", squared_distance("unit", "centre"))
