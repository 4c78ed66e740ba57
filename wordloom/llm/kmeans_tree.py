"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wordloom.llm.ragged import find_run_starts

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree that clusters vectors by direction.

    Node 0 is the root, and the children of node ``n`` are ``children[n]:children[n + 1]``.

    ``directions`` holds each node's unit centroid and ``reaches`` the maximum norm of its vectors.
    Their product is used to estimate the maximum inner product within the node.
    """

    directions: np.ndarray
    reaches: np.ndarray
    children: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_rows: float, branching: int) -> KMeansTree:
        """Split the sample until each leaf has at most ``leaf_rows`` vectors or one direction."""
        scaled = sample / np.abs(sample).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        norms = np.einsum("ij,ij->i", sample, unit_vectors)
        rng = np.random.default_rng(0)
        node_rows = [np.arange(len(sample))]
        directions = [unit_vectors[0]]
        children = []
        for rows in node_rows:
            children.append(len(node_rows))
            n_clusters = min(math.ceil(len(rows) / leaf_rows), branching)
            centroids, labels = _spherical_kmeans(unit_vectors[rows], n_clusters, rng)
            if len(unique_labels := np.unique(labels)) > 1:
                node_rows.extend(rows[labels == label] for label in unique_labels)
                directions.extend(centroids[unique_labels])
        max_norms = np.array([norms[rows].max() for rows in node_rows])
        return cls(np.array(directions), max_norms, [*children, len(node_rows)])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, stop = self.children[node : node + 2]
            if start == stop:
                leaves[rows] = node
                continue
            nearest = start + (vectors[rows] @ self.directions[start:stop].T).argmax(
                axis=1
            )
            order = np.argsort(nearest)
            run_starts = find_run_starts(nearest[order])
            stack.extend(
                zip(nearest[order][run_starts], np.split(rows[order], run_starts[1:]))
            )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Descend to the highest-scoring child and push its siblings onto a priority queue. After each
        leaf, resume from the highest-scoring branch in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while (start := self.children[node]) < (stop := self.children[node + 1]):
                scores = self.directions[start:stop] @ query * self.reaches[start:stop]
                (_, node), *siblings = sorted(
                    zip((-scores).tolist(), range(start, stop))
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _spherical_kmeans(
    unit_vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    candidates = np.unique(
        unit_vectors[rng.permutation(len(unit_vectors))[: 16 * n_clusters]], axis=0
    )
    centroids = candidates[rng.permutation(len(candidates))[:n_clusters]]
    for _ in range(_LLOYD_ITERATIONS if len(centroids) > 1 else 0):
        labels = (unit_vectors @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(len(centroids))[:, None]) @ unit_vectors
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-300
        )
    return centroids, (unit_vectors @ centroids.T).argmax(axis=1)
