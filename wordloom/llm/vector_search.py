"""Approximate maximum inner product search using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, so it is small enough to broadcast, and every vector is
assigned to a leaf. Each query traverses the tree best-bin-first and is routed to the selected
leaves. The search budget (vectors scanned per query) is calibrated by answering a sample of the
queries by brute force and choosing a budget that reaches the target recall on that sample.

Neither the full vector table nor the full query table is collected or broadcast. They are cogrouped
into bounded-size tiles, each pairing a shard of adjacent leaves with a block of its queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import integer_array_sql
from wordloom.llm.kmeans_tree import KMeansTree
from wordloom.llm.ragged import lengths_to_offsets, concat_ranges, find_run_starts
from wordloom.llm.sampling import bounded_sample
from wordloom.plans.ordering import top_k
from wordloom.plans.scratch import Scratch, store

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024

_SCORES_AT_ONCE = 2**21
_MIN_SAMPLE_PER_LEAF = 8
_FOUND = "query_id bigint, vec_id bigint, score double, leaf int"
_NO_RESULT = "query_id bigint, rank int, vec_id bigint, score double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    leaf_rows: int = 128,
    branching: int = 16,
    sample_rows: int = 32_768,
    trial_queries: int = 256,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The output has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. The score is the double-precision inner product, ranks start at 1, and
    ties are broken by the smaller id. A query never matches its own id, and matches all other
    vectors if there are fewer than ``k``. The tree is fitted on at most ``sample_rows`` vectors,
    with each leaf covering about ``leaf_rows`` vectors of the full table. At most ``trial_queries``
    queries are used to calibrate the search to the target ``recall``.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or has a null
    or non-finite component. Valid rows are deduplicated by id, keeping the lexicographically
    largest vector. Short vectors are zero-padded. Other columns are ignored, and the result is
    empty if either input has no valid rows.
    """
    if (
        min(k, leaf_rows, sample_rows, trial_queries, branching - 1) < 1
        or not 0 < recall <= 1
    ):
        raise ValueError(
            "sizes must be positive, branching at least 2, and recall in (0, 1]"
        )
    with Scratch() as scratch:
        # Among duplicate vectors, only the k + 1 with the smallest ids can appear in a result.
        vectors = top_k(
            _get_valid_vectors(vectors), ["vector"], ["vec_id"], k + 1
        ).drop("place")
        vectors, queries = scratch.store(vectors), scratch.store(
            _get_valid_vectors(queries)
        )
        shape_exprs = "count(*)", "max(size(vector))"
        shapes = [df.selectExpr(*shape_exprs).first() for df in (vectors, queries)]
        (n_vectors, n_queries), dims = zip(*shapes)
        if not (n_vectors and n_queries):
            return vectors.sparkSession.createDataFrame([], _NO_RESULT)
        pad_expr = f"vector || array_repeat(0D, {max(dims)} - size(vector)) AS vector"
        vectors = vectors.selectExpr("vec_id", pad_expr)
        queries = queries.selectExpr("vec_id AS query_id", pad_expr)

        sample = _to_matrix(bounded_sample(vectors, "vec_id", sample_rows).toArrow())
        leaf_size = max(
            leaf_rows * len(sample) / n_vectors, min(leaf_rows, _MIN_SAMPLE_PER_LEAF)
        )
        index = _Index(vectors, KMeansTree.fit(sample, leaf_size, branching), scratch)
        budget = index.calibrate(
            bounded_sample(queries, "query_id", trial_queries), k, recall
        )
        ranked = _top_k_per_query(index.search(queries, k, budget), k)
        return store(
            ranked.selectExpr("query_id", "int(place + 1) AS rank", "vec_id", "score")
        )


class _Index:
    """Vectors indexed by leaf. The size of the per-node metadata is bounded by the sample size."""

    def __init__(self, vectors: DataFrame, tree: KMeansTree, scratch: Scratch):
        broadcast_tree = vectors.sparkSession.sparkContext.broadcast(vars(tree))

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                leaves = KMeansTree(**broadcast_tree.value).leaves_of(_to_matrix(batch))
                yield batch.append_column("leaf", pa.array(leaves))

        schema = "vec_id bigint, vector array<double>, leaf int"
        self._rows = scratch.store(vectors.mapInArrow(assign_leaves, schema))
        self._tree = tree
        self._shared_tree = broadcast_tree
        self._scratch = scratch
        self._sizes = np.zeros(len(tree.reaches), np.int64)
        for leaf, size in self._rows.groupBy("leaf").count().collect():
            self._sizes[leaf] = size

    def calibrate(self, sample_queries: DataFrame, k: int, recall: float) -> int:
        """Return the number of vectors to scan per query to reach ``recall`` on the sample."""
        query_table = sample_queries.toArrow()
        query_ids = np.asarray(query_table["query_id"])
        queries = _to_matrix(query_table)

        def brute_force_search(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                all_pairs = [(np.arange(len(queries)), np.arange(len(batch)))]
                yield from _top_scores(
                    query_ids, queries, batch, all_pairs, k
                ).to_batches()

        exact = _top_k_per_query(
            self._rows.mapInArrow(brute_force_search, _FOUND), k
        ).toArrow()
        exact_query_ids = np.asarray(exact["query_id"])
        exact_leaves = np.asarray(exact["leaf"])
        min_budgets = []
        for query_id, query in zip(query_ids, queries):
            leaf_order = list(self._tree.best_bins(query))
            scan_offsets = np.zeros_like(self._sizes)
            scan_offsets[leaf_order] = lengths_to_offsets(self._sizes[leaf_order])[:-1]
            min_budgets.extend(
                scan_offsets[exact_leaves[exact_query_ids == query_id]] + 1
            )
        budget = int(
            max([k + 1, *sorted(min_budgets)[: math.ceil(recall * len(min_budgets))]])
        )
        log.info(
            "a query visits leaves with %d of %d vectors", budget, self._sizes.sum()
        )
        return budget

    def search(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        """Return the top ``k`` matches for each query in each tile that it probes."""
        shards = lengths_to_offsets(self._sizes)[:-1] // SHARD_ROWS
        probes = self._scratch.store(self._walk(queries, shards, budget))
        # To limit skew, hash a large shard's vectors into stripes and a hot shard's queries
        # into blocks.
        n_stripes = np.bincount(shards, self._sizes).astype(int) // (2 * SHARD_ROWS) + 1
        n_blocks = np.ones_like(n_stripes)
        for shard, n_queries in probes.groupBy("shard").count().collect():
            n_blocks[shard] += n_queries // BLOCK_QUERIES
        stripes_sql, blocks_sql = (
            f"{integer_array_sql(counts)}[shard]" for counts in (n_stripes, n_blocks)
        )
        rows = self._rows.selectExpr(
            "*", f"{integer_array_sql(shards)}[leaf] AS shard"
        ).selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {stripes_sql}) AS stripe",
            f"explode(sequence(0L, {blocks_sql} - 1)) AS block",
        )
        probes = probes.selectExpr(
            "*",
            f"explode(sequence(0L, {stripes_sql} - 1)) AS stripe",
            f"pmod(xxhash64(query_id), {blocks_sql}) AS block",
        )
        tile_keys = ("shard", "stripe", "block")
        tiles = probes.groupBy(*tile_keys).cogroup(rows.groupBy(*tile_keys))
        return tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, k), _FOUND
        )

    def _walk(self, queries: DataFrame, shards: np.ndarray, budget: int) -> DataFrame:
        """Route queries to shards, returning one row per query and shard with the leaves to probe."""
        tree = self._shared_tree
        sizes = self._sizes.tolist()
        leaf_to_shard = shards.tolist()

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                routes = []
                for query in _to_matrix(batch):
                    route, n_scanned = {}, 0
                    for leaf in KMeansTree(**tree.value).best_bins(query):
                        route.setdefault(leaf_to_shard[leaf], []).append(leaf)
                        if (n_scanned := n_scanned + sizes[leaf]) >= budget:
                            break
                    routes.append(list(route.items()))
                probe_type = pa.struct(
                    {"shard": pa.int64(), "leaves": pa.list_(pa.int32())}
                )
                yield batch.append_column(
                    "route", pa.array(routes, pa.list_(probe_type))
                )

        schema = "query_id bigint, vector array<double>, "
        schema += "route array<struct<shard bigint, leaves array<int>>>"
        return queries.mapInArrow(route_queries, schema).selectExpr(
            "query_id", "vector", "inline(route)"
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    valid_df = typed_df.where("""vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))""")
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)


def _search_tile(probes: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Score the vectors in each leaf of a tile against only the queries that probe that leaf."""
    if not (len(probes) and len(rows)):
        return _build_result_table(*np.zeros((4, 0)))
    probed_leaves = probes["leaves"].combine_chunks()
    leaf_probes = _group_indices_by_value(np.asarray(probed_leaves.flatten()))
    query_idx = np.repeat(
        np.arange(len(probes)), np.asarray(probed_leaves.value_lengths())
    )
    leaf_vectors = _group_indices_by_value(np.asarray(rows["leaf"]))
    groups = [
        (query_idx[leaf_probes[leaf]], leaf_vectors[leaf])
        for leaf in leaf_probes
        if leaf in leaf_vectors
    ]
    return _top_scores(
        np.asarray(probes["query_id"]), _to_matrix(probes), rows, groups, k
    )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values)
    run_starts = find_run_starts(values[order])
    return dict(
        zip(values[order][run_starts].tolist(), np.split(order, run_starts[1:]))
    )


def _top_scores(
    query_ids: np.ndarray,
    queries: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
    groups: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` matches across ``groups`` of (query indices, row indices).

    Rounding in a matrix product varies with position, so it is only used to select candidates,
    with a tolerance for that error. Candidates are then rescored with a fixed summation order, so
    that identical vectors get identical scores.
    """
    vec_ids = np.asarray(rows["vec_id"])
    vectors = _to_matrix(rows)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    best_scores = np.full((len(queries), k + 1), -np.inf)
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for group_queries, group_rows in groups:
        for chunk in np.array_split(
            group_queries, len(group_queries) * len(group_rows) // _SCORES_AT_ONCE + 1
        ):
            approx_scores = queries[chunk] @ vectors[group_rows].T
            best_scores[chunk] = np.partition(
                np.hstack([best_scores[chunk], approx_scores]), -k - 1
            )[:, -k - 1 :]
            i, j = np.nonzero(
                approx_scores >= (best_scores[chunk, 0] - tolerance[chunk])[:, None]
            )
            candidates.append((chunk[i], group_rows[j], approx_scores[i, j]))
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
    mask = (approx_scores >= (best_scores[:, 0] - tolerance)[query_idx]) & (
        query_ids[query_idx] != vec_ids[row_idx]
    )
    query_idx, row_idx = query_idx[mask], row_idx[mask]
    scores = sum(q[query_idx] * v[row_idx] for q, v in zip(queries.T, vectors.T))
    order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
    order = order[concat_ranges(0, np.bincount(query_idx)) < k]
    query_idx, row_idx = query_idx[order], row_idx[order]
    leaves = np.asarray(rows["leaf"])
    return _build_result_table(
        query_ids[query_idx], vec_ids[row_idx], scores[order], leaves[row_idx]
    )


def _build_result_table(*columns: np.ndarray) -> pa.Table:
    dtypes = {
        "query_id": np.int64,
        "vec_id": np.int64,
        "score": np.float64,
        "leaf": np.int32,
    }
    return pa.table(
        {name: column.astype(dtypes[name]) for name, column in zip(dtypes, columns)}
    )
