"""Connected components of a document graph, using alternating small-star and large-star steps.

The algorithm follows Kiveris et al. (2014). Each step is a per-node minimum, aggregated map-side
before the shuffle, and a plain join, which Spark can split when a high-degree node causes skew. No
task has to hold an entire component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.plans.scratch import Scratch


def find_connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``parent``. The smallest node of a
    component has no row of its own. The result is stored in ``scratch``.
    """
    edges_df = scratch.store(edges_df.distinct())
    while not _is_star_forest(edges_df):
        small_star_df = _small_star_step(edges_df)
        # Materialize first: Spark can split a skewed join only if neither side is a pending aggregate.
        min_parents_df = scratch.store(_get_min_parents(small_star_df, "parent"))
        previous_edges_df = edges_df
        edges_df = scratch.store(
            _large_star_step(small_star_df, min_parents_df).distinct()
        )
        scratch.discard(previous_edges_df, min_parents_df)
    return edges_df


def _get_min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent")).toDF(join_key, "least")


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return edges_df.join(_get_min_parents(edges_df, "node"), "node").selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _large_star_step(edges_df: DataFrame, min_parents_df: DataFrame) -> DataFrame:
    """Repoint each edge to the smallest parent of its current parent, if there is one."""
    joined_df = edges_df.join(min_parents_df, "parent", "left")
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "posexplode(array(parent, node)) AS (is_child, node)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        F.expr("max(is_child) = 1 AND count(*) > 1 AS unsettled")
    )
    return node_status_df.where("unsettled").count() == 0
