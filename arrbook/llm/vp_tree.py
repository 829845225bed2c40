"""A vantage-point tree for batched maximum inner product search.

Based on Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces" (1993).
The inner product is not a metric, so vectors are lifted onto a sphere by adding one coordinate (Bachrach et al.,
2014). In that space, a smaller distance to a query is equivalent to a larger inner product.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256

# Floating-point tolerances for distances on the unit sphere, and for inner products relative to the norms.
_DISTANCE_SLACK, _SCORE_SLACK = 1e-6, 1e-11


class _Node(NamedTuple):
    """A subtree whose points lie between ``nearest`` and ``farthest`` from the parent's vantage point."""

    nearest: float
    farthest: float
    points: np.ndarray
    children: tuple["_Node", ...]


class TopKNeighbours:
    """The running top ``k`` candidates for each query, ordered by descending ``scores``, then ascending ``ids``."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score the queries at ``query_idx`` against ``vectors`` and update their top k, excluding self-matches.

        A matrix product shortlists the candidates. Its rounding error depends on their position, so they are
        rescored with a left-to-right sum, which gives identical vectors identical scores.
        """
        k = self.ids.shape[1]
        queries = self.queries[query_idx]
        approx_scores = np.where(
            self.query_ids[query_idx, None] == ids, -np.inf, queries @ vectors.T
        )
        threshold = np.partition(
            np.hstack([self.scores[query_idx], approx_scores]), -k, axis=1
        )[:, -k]
        threshold -= (
            _SCORE_SLACK * self.norms[query_idx] * np.linalg.norm(vectors, axis=1).max()
        )
        rows, columns = np.nonzero(
            (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
        )
        exact_scores = np.zeros(len(rows))
        for query_coords, vector_coords in zip(queries.T, vectors.T):
            exact_scores += query_coords[rows] * vector_coords[columns]

        updated_idx = np.unique(query_idx[rows])
        merged_query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx[rows]])
        merged_scores = np.concatenate([self.scores[updated_idx].ravel(), exact_scores])
        merged_ids = np.concatenate([self.ids[updated_idx].ravel(), ids[columns]])
        order = np.lexsort((merged_ids, -merged_scores, merged_query_idx))
        top_idx = order[
            np.searchsorted(merged_query_idx[order], updated_idx)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            merged_scores[top_idx],
            merged_ids[top_idx],
        )


class VantagePointTree:
    """An index of non-zero vectors, recursively partitioned at the median distance from a vantage point."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        self.ids = ids
        self.vectors = vectors
        self._radius = norms.max()
        self._leaf_size = leaf_size
        self._lifted = np.column_stack(
            [vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        self._root = self._grow(np.arange(len(ids)), np.zeros(1))
        self.comparisons = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> TopKNeighbours:
        """Return the top ``k`` neighbours found for each query.

        The triangle inequality gives a lower bound on the distance to a subtree. The subtree is pruned if that
        bound times ``relaxation`` exceeds the current k-th best distance. A factor of 1 makes the search exact.
        """
        top_k = TopKNeighbours(query_ids, queries, k)
        all_query_idx = np.arange(len(queries))
        initial_leaves = np.empty(len(queries), np.int64)

        def scan_leaf(node: _Node, query_idx: np.ndarray) -> None:
            self.comparisons += len(query_idx) * len(node.points)
            top_k.offer(query_idx, self.ids[node.points], self.vectors[node.points])

        def scores_to_distances(
            scores: np.ndarray, query_idx: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                np.maximum(2 - 2 * scores / (top_k.norms[query_idx] * self._radius), 0)
            )

        def compute_lower_bounds(
            node: _Node, query_idx: np.ndarray
        ) -> list[np.ndarray]:
            distances = scores_to_distances(
                queries[query_idx] @ self.vectors[node.points[-1]], query_idx
            )
            return [
                np.maximum(child.nearest - distances, distances - child.farthest)
                for child in node.children
            ]

        def descend_to_leaf(node: _Node, query_idx: np.ndarray) -> None:
            if not node.children:
                initial_leaves[query_idx] = node.points[0]
                scan_leaf(node, query_idx)
            elif len(query_idx):
                nearest_child = np.argmin(compute_lower_bounds(node, query_idx), axis=0)
                for child_idx, child in enumerate(node.children):
                    descend_to_leaf(child, query_idx[nearest_child == child_idx])

        def backtrack(node: _Node, query_idx: np.ndarray) -> None:
            if not node.children:
                scan_leaf(node, query_idx[initial_leaves[query_idx] != node.points[0]])
            elif len(query_idx):
                for child, lower_bound in zip(
                    node.children, compute_lower_bounds(node, query_idx)
                ):
                    search_radius = scores_to_distances(
                        top_k.scores[query_idx, -1], query_idx
                    )
                    backtrack(
                        child,
                        query_idx[
                            relaxation * (lower_bound - _DISTANCE_SLACK)
                            <= search_radius
                        ],
                    )

        descend_to_leaf(self._root, all_query_idx)
        backtrack(self._root, all_query_idx)
        return top_k

    def _grow(self, points: np.ndarray, parent_distances: np.ndarray) -> _Node:
        """Build a subtree. Its vantage point is its last point, the farthest from the parent's vantage point."""
        children = ()
        if len(points) > self._leaf_size:
            distances = np.linalg.norm(
                self._lifted[points] - self._lifted[points[-1]], axis=1
            )
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            children = tuple(
                self._grow(points[half], distances[half]) for half in halves
            )
        return _Node(parent_distances[0], parent_distances[-1], points, children)
