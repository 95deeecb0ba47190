"""Approximate nearest neighbour search using a kd-tree over a few Gaussian random projections (Sun et al., 2014).

Gaussian projections are 2-stable: with m projections, the ratio of projected to true squared distance follows a
chi-square distribution with m degrees of freedom. The search visits points in order of projected distance and
rescores each using the original vectors. It stops at a threshold chosen so that a point as close as the current
k-th best would have a smaller projected distance with the requested confidence.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from herdpool.llm.vector_search import (
    SHARD_VALUES,
    TopKSearch,
    select_finite_vectors,
    search_tree,
)

PROJECTIONS = 16
CONFIDENCE = 0.95
LEAF_POINTS = 256


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    projections: int = PROJECTIONS,
    confidence: float = CONFIDENCE,
    seed: int = 0,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return the approximate top k by inner product for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every vector is indexed, and each true neighbour is found
    with probability at least ``confidence``. Scores are exact, in double precision; ties go to the smaller id. A
    query never matches its own id, and returns all candidates if there are at most k.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Duplicate rows count once; see :func:`~herdpool.llm.vector_search.search_tree` for duplicate ids and mismatched
    dimensions. The result is empty if either input is empty.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    points, queries = (
        select_finite_vectors(df).filter(exists("vector", lambda x: x != 0))
        for df in (vectors, queries)
    )
    limit = chi_square_quantile(confidence, projections)
    return search_tree(
        points,
        queries,
        k,
        partial(_KdRouter, n_axes=projections, limit=limit, seed=seed),
        shard_values,
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom by bisection."""

    def cdf(x: float) -> float:
        shapes = (dof / 2 + n for n in range(int(x) + 64))
        return sum(
            math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class KdTree:
    """A balanced kd-tree for incremental nearest neighbour search."""

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS):
        leaves = [np.arange(len(points))]
        while len(leaves[0]) > leaf_points:
            leaves = [
                half for rows in leaves for half in _split_at_median(points, rows)[1:]
            ]
        self._low = np.array([points[rows].min(axis=0) for rows in leaves])
        self._high = np.array([points[rows].max(axis=0) for rows in leaves])
        # Leaf sizes differ by at most one. Pad the smaller leaves with a point at infinite distance.
        self._rows = np.array([np.resize(rows, len(leaves[0])) for rows in leaves])
        self._points = points[self._rows]
        self._squares = np.square(self._points).sum(axis=2)
        self._squares[[len(rows) < len(leaves[0]) for rows in leaves], -1] = np.inf

    def nearest_first(
        self, point: np.ndarray, initial_batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and squared distances, nearest first. Batches double in size; leaves are scanned lazily."""
        lower_bounds = _box_distances(point, self._low, self._high)
        order = np.argsort(lower_bounds)
        rows, distances = np.empty(0, int), np.empty(0)
        n_visited, batch_size = 0, initial_batch_size
        while n_visited < len(order):
            leaves = order[n_visited : 4 * n_visited + 2]
            n_visited += len(leaves)
            new_distances = (
                self._squares[leaves]
                - 2 * (self._points[leaves] @ point)
                + point @ point
            )
            rows = np.append(rows, self._rows[leaves])
            distances = np.append(distances, new_distances)
            # No point in an unvisited leaf can be closer than that leaf's bounding box.
            is_ready = distances < (
                lower_bounds[order[n_visited]] if n_visited < len(order) else np.inf
            )
            ready_idx = np.flatnonzero(is_ready)
            ready_idx = ready_idx[np.argsort(distances[ready_idx])]
            while len(ready_idx):
                yield rows[ready_idx[:batch_size]], distances[ready_idx[:batch_size]]
                ready_idx = ready_idx[batch_size:]
                batch_size = 2 * batch_size
            rows = rows[~is_ready]
            distances = distances[~is_ready]


class _KdRouter:
    """Projects vectors and routes them to cells via the top kd-tree levels, a complete binary tree in heap order."""

    # Tolerance so that rounding cannot prune a duplicate of the query (projected distance and search radius both 0).
    _SLACK = 1e-9

    def __init__(
        self, sample: np.ndarray, n_cells: int, n_axes: int, limit: float, seed: int
    ):
        self._directions = np.random.default_rng(seed).standard_normal(
            (sample.shape[1], n_axes)
        )
        self._limit = limit
        self._depth = min(round(math.log2(n_cells)), len(sample).bit_length() - 1)
        self.n_cells = 1 << self._depth
        projected = sample @ self._directions
        node_rows = [np.arange(len(sample))]
        self._axes, self._cuts = np.zeros(self.n_cells, int), np.zeros(self.n_cells)
        for node in range(self.n_cells - 1):
            axis, lower, upper = _split_at_median(projected, node_rows[node])
            self._axes[node], self._cuts[node] = axis, projected[lower[-1], axis]
            node_rows += [lower, upper]

    def place(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = lifted @ self._directions
        node = np.zeros(len(lifted), int)
        for _ in range(self._depth):
            node = (
                2 * node
                + 1
                + (
                    projected[np.arange(len(lifted)), self._axes[node]]
                    > self._cuts[node]
                )
            )
        return node - (self.n_cells - 1), projected

    def reachable(
        self, lifted: np.ndarray, radius: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return (
            _box_distances((lifted @ self._directions)[:, None], low, high)
            <= self._stop_at(radius)[:, None]
        )

    def subtree(
        self, ids: np.ndarray, vectors: np.ndarray, lifted: np.ndarray
    ) -> Callable[[TopKSearch], None]:
        tree = KdTree(lifted @ self._directions)

        def search_subtree(search: TopKSearch) -> None:
            for rows, distances in tree.nearest_first(
                search.lifted @ self._directions, 8 * search.k
            ):
                candidates = rows[
                    : np.searchsorted(distances, self._stop_at(search.reach))
                ]
                search.verify(ids[candidates], vectors.take(candidates, axis=0))
                if len(candidates) < len(rows):
                    return

        return search_subtree

    def _stop_at(self, radius: float | np.ndarray) -> float | np.ndarray:
        """Return the projected squared distance at which the chi-square stopping condition is met."""
        return self._limit * radius**2 + self._SLACK


def _split_at_median(
    points: np.ndarray, rows: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Split rows at the median of the axis with the highest variance."""
    axis = int(points[rows].var(axis=0).argmax())
    return axis, *np.array_split(rows[np.argsort(points[rows, axis], kind="stable")], 2)


def _box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.square(np.maximum(0, np.maximum(low - point, point - high))).sum(axis=-1)
