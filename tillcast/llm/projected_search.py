"""Nearest-neighbour search within one shard, using a kd-tree on Gaussian projections.

Under a Gaussian projection to ``m`` dimensions, a squared distance is multiplied by a chi-square
variable with ``m`` degrees of freedom. Candidates are retrieved from the tree in order of projected
distance and rescored on the original vectors. The search stops once a point as close as the k-th
best would already have been retrieved with the requested confidence (Sun et al., "SRS", 2014).
"""

import math
from collections.abc import Iterator

import numpy as np

from tillcast.llm.batches import ranges

_POINTS_PER_LEAF = 128
_INITIAL_LEAVES = 4
_INITIAL_CANDIDATES = 128
# Prevents rounding error in the projections from excluding a point that ties with the k-th best.
_TOLERANCE = 1e-6


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection. The closed-form CDF requires even degrees of freedom."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        half_mid = (low + high) / 4
        tail = math.exp(-half_mid) * sum(
            half_mid**i / math.factorial(i) for i in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


def stopping_radius(score, scale, quantile: float):
    """Return the squared projected distance beyond which the search can stop, given the k-th best inner product.

    Vectors and queries are mapped onto the unit sphere, where ``score / scale`` is their cosine similarity.
    """
    return quantile * (2 - 2 * score / scale) + _TOLERANCE


class KdTree:
    """A balanced kd-tree with ``2 ** depth`` leaves. Nodes split at the median of the highest-variance dimension."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.order = np.arange(len(points))
        self.offsets = np.arange(2**depth + 1) * len(points) >> depth
        self._dimensions = np.zeros(2**depth, np.int64)
        self._cuts = np.zeros(2**depth)
        low, high = (
            np.full((2 ** (depth + 1), points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        for node in range(1, 2**depth):
            level = node.bit_length() - 1
            start, middle, end = (2 * (node - 2**level) + np.arange(3)) * len(
                points
            ) >> level + 1
            indices = self.order[start:end]
            dimension = points[indices].var(axis=0).argmax()
            indices[:] = indices[
                np.argpartition(points[indices, dimension], middle - start)
            ]
            self._dimensions[node], self._cuts[node] = (
                dimension,
                points[self.order[middle], dimension],
            )
            low[2 * node : 2 * node + 2], high[2 * node : 2 * node + 2] = (
                low[node],
                high[node],
            )
            high[2 * node, dimension] = low[2 * node + 1, dimension] = self._cuts[node]
        self._low = low[2**depth :].copy()
        self._high = high[2**depth :].copy()

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self._dimensions[node]]
                >= self._cuts[node]
            )
        return node - 2**self.depth

    def distances_to_leaves(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        deltas = np.minimum(np.maximum(point, self._low), self._high) - point
        return np.einsum("ij,ij->i", deltas, deltas)


class Shard:
    """An in-memory index of vectors with their ids and projections, stored in leaf order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray):
        self._tree = KdTree(points, (len(ids) // _POINTS_PER_LEAF).bit_length())
        self._ids, self._vectors, self._points = (
            values[self._tree.order] for values in (ids, vectors, points)
        )
        self._squares = np.einsum("ij,ij->i", self._points, self._points)
        self._leaf_sizes = np.diff(self._tree.offsets)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield batches of rows by ascending squared projected distance, with a lower bound for all later rows.

        Leaves are visited nearest first. A row is yielded once no unvisited leaf can contain a closer one.
        """
        bounds = self._tree.distances_to_leaves(point)
        leaves = np.argsort(bounds)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited = 0
        while n_visited < len(leaves):
            leaf_batch = leaves[n_visited : 4 * n_visited or _INITIAL_LEAVES]
            n_visited += len(leaf_batch)
            new_rows = ranges(
                self._tree.offsets[leaf_batch], self._leaf_sizes[leaf_batch]
            )
            new_distances = (
                self._squares[new_rows]
                - 2 * (self._points.take(new_rows, axis=0) @ point)
                + point @ point
            )
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate([distances, new_distances])
            bound = bounds[leaves[n_visited]] if n_visited < len(leaves) else np.inf
            ready = np.flatnonzero(distances <= bound)
            ready = ready[np.argsort(distances[ready])]
            yield rows[ready], distances[ready], bound
            rows = np.delete(rows, ready)
            distances = np.delete(distances, ready)

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        point: np.ndarray,
        scale: float,
        min_score: float,
        k: int,
        quantile: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``k`` matches found.

        Excludes ``query_id`` itself and any row scoring below ``min_score``.
        """
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_CANDIDATES
        for rows, distances, bound in self.nearest_first(point):
            start = 0
            while start < (
                end := np.searchsorted(
                    distances, stopping_radius(min_score, scale, quantile), "right"
                )
            ):
                candidates = rows[start : min(start + batch_size, end)]
                start = start + len(candidates)
                batch_size = 2 * batch_size
                products = np.einsum(
                    "ij,j->i", self._vectors.take(candidates, axis=0), vector
                )
                is_match = (products >= min_score) & (self._ids[candidates] != query_id)
                ids = np.append(ids, self._ids[candidates[is_match]])
                scores = np.append(scores, products[is_match])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    min_score = scores[-1]
            if bound > stopping_radius(min_score, scale, quantile):
                break
        return ids, scores
