"""Connected components of the co-occurrence graph, using randomised contraction.

In each pass, every node merges into the node with the smallest hash among itself and its neighbors.
Reseeding the hash removes a constant fraction of the nodes per pass in expectation, so even a long
chain takes a logarithmic number of passes, and the edge count never increases
(Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.matrix import symmetrize_cells, filter_valid_cells
from wordloom.plans.lookup import Lookup
from wordloom.plans.scratch import Scratch
from wordloom.schemas import Matrix


def word_components(matrix: Matrix) -> DataFrame:
    """Return each dictionary word with its component's id (the smallest word id) and size."""
    roots = _resolve_roots(_contract_edges(filter_valid_cells(matrix).select("i", "j")))
    words = matrix.dictionary.selectExpr("word_id", "word", "word_id AS parent")
    words = _apply_merges(words, roots)
    component_stats = words.groupBy("parent").agg(
        F.expr("min(word_id) AS first"), F.expr("count(*) AS n")
    )
    component_lookup = Lookup(component_stats, "parent")
    labelled = component_lookup.inner_join(
        words, "parent", component="first", component_size="n"
    )
    return labelled.drop("parent")


def _contract_edges(edges: DataFrame) -> list[Lookup]:
    """Contract edges until none remain, returning a ``word_id`` to ``parent`` lookup per pass."""
    merge_history: list[Lookup] = []
    with Scratch() as scratch:
        while not (merge_history and edges.isEmpty()):
            merges = Lookup(_choose_parents(edges, len(merge_history)), "word_id")
            merge_history.append(merges)
            relabelled = merges.inner_join(
                merges.inner_join(edges, "i", a="parent"), "j", b="parent"
            )
            remaining = relabelled.where("a != b").selectExpr(
                "greatest(a, b) AS i", "least(a, b) AS j"
            )
            edges = scratch.store(remaining.distinct())
    return merge_history


def _choose_parents(edges: DataFrame, pass_index: int) -> DataFrame:
    # Every third pass forces each node to pick a neighbor, which merges a hub's leaves in one step.
    candidates_sql = (
        "array(context_id)" if pass_index % 3 == 0 else "array(context_id, word_id)"
    )
    candidates = symmetrize_cells(edges).selectExpr(
        "word_id", f"explode({candidates_sql}) AS choice"
    )
    parent = F.expr(f"min_by(choice, xxhash64({pass_index}, choice)) AS parent")
    return candidates.groupBy("word_id").agg(parent)


def _resolve_roots(merge_history: list[Lookup]) -> Lookup:
    """Map each node to its root by composing the merges, starting from the last (smallest) pass."""
    *earlier_merges, roots = merge_history
    for merges in reversed(earlier_merges):
        roots = Lookup(_apply_merges(merges.table, roots), "word_id")
    return roots


def _apply_merges(nodes: DataFrame, merges: Lookup) -> DataFrame:
    joined = merges.left_join(nodes, "parent", onward="parent")
    return joined.withColumn("parent", F.expr("coalesce(onward, parent)")).drop(
        "onward"
    )
