"""Exact top-k search using an M-tree (Ciaccia, Patella and Zezula, 1997).

Each node holds a bounded number of entries. Every entry stores its distance to the node's routing object, and
inner node entries also store the covering radius of their subtree. Nodes are visited best-first. The stored
distances let the search prune entries by the triangle inequality before computing their distance to the query.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, transform

from herdpool.llm.vector_search import (
    SHARD_VALUES,
    TopKSearch,
    select_finite_vectors,
    search_tree,
    squared_norm,
)

LEAF_ENTRIES = 256
INNER_ENTRIES = 32

# Distances on the unit sphere are accurate to about 1e-8. Bounds use a larger tolerance so ties are never pruned.
_SLACK = 1e-6
# If both squared norms are below this, the inner product fits in a 64-bit integer, even after flooring.
_MAX_SQUARED_NORM = 9e18


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int | None = None,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return the k largest inner products for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. If ``scale`` is set, each component x is quantised to
    ``floor(scale * x)`` and scores are exact integers; otherwise they are doubles. Ties go to the smaller id. A query
    never matches its own id, and returns all candidates if there are at most k. Zero and empty vectors score 0.

    Rows are dropped if the id is null, or the vector is null, has a null or non-finite component, or has a norm so
    large that its scores could overflow. Duplicate rows count once; see :func:`~herdpool.llm.vector_search.search_tree`
    for duplicate ids and mismatched dimensions. The result is empty if either input is empty.
    """
    input_dfs = [select_finite_vectors(df) for df in (vectors, queries)]
    if scale is not None:
        input_dfs = [_quantise_vectors(df, scale) for df in input_dfs]
    return search_tree(*input_dfs, k, _RootPage, shard_values)


@dataclass(frozen=True)
class _Leaf:
    parent_distances: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class _Inner:
    parent_distances: np.ndarray
    routing_objects: np.ndarray
    radii: np.ndarray
    children: list["_Inner | _Leaf"]


class MTree:
    """An M-tree, bulk-loaded top-down by assigning each vector to the nearest of a few sampled routing objects."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        lifted: np.ndarray,
        leaf_entries: int = LEAF_ENTRIES,
    ):
        self._ids = ids
        self._vectors = vectors
        self._lifted = lifted
        self._leaf_entries = leaf_entries
        self._random = np.random.default_rng(0)
        self._root = self._load(np.arange(len(ids)), _distances(lifted, lifted[0]))

    def search(self, search: TopKSearch) -> None:
        """Visit nodes in order of their distance lower bound, stopping once it exceeds the search radius."""
        tiebreaker = count()
        queue = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                float(_distances(self._lifted[0], search.lifted)),
            )
        ]
        while queue and queue[0][0] <= search.reach + _SLACK:
            _, _, node, query_dist = heapq.heappop(queue)
            radius = search.reach + _SLACK
            if isinstance(node, _Leaf):
                # Entries are sorted by parent distance, so the candidates left after pruning are contiguous.
                start, end = node.parent_distances.searchsorted(
                    (query_dist - radius, query_dist + radius)
                ).tolist()
                search.verify(node.ids[start:end], node.vectors[start:end])
                continue
            entries = np.flatnonzero(
                np.abs(node.parent_distances - query_dist) - node.radii <= radius
            )
            distances = _distances(node.routing_objects[entries], search.lifted)
            lower_bounds = distances - node.radii[entries]
            for entry, distance, lower_bound in zip(
                entries.tolist(), distances.tolist(), lower_bounds.tolist()
            ):
                if lower_bound <= radius:
                    heapq.heappush(
                        queue,
                        (lower_bound, next(tiebreaker), node.children[entry], distance),
                    )

    def _load(self, rows: np.ndarray, parent_dists: np.ndarray) -> _Inner | _Leaf:
        order = np.argsort(parent_dists, kind="stable")
        rows, parent_dists = rows[order], parent_dists[order]
        if len(rows) <= self._leaf_entries:
            return _Leaf(parent_dists, self._ids[rows], self._vectors[rows])

        n_entries = min(
            INNER_ENTRIES, len(rows), math.ceil(1.5 * len(rows) / self._leaf_entries)
        )
        lifted, pivots = self._lifted[rows], self._random.choice(
            len(rows), n_entries, replace=False
        )
        assignments = _distances(lifted, lifted[pivots]).argmin(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(rows):
            # Duplicates all map to one routing object. Split evenly by parent distance to keep the tree shallow.
            assignments = np.arange(len(rows)) * n_entries // len(rows)
            pivots = np.searchsorted(assignments, np.arange(n_entries))
        entries = np.unique(assignments)
        masks, pivots = [assignments == entry for entry in entries], pivots[entries]
        pivot_dists = [
            _distances(lifted[mask], lifted[pivot])
            for mask, pivot in zip(masks, pivots)
        ]
        children = [
            self._load(rows[mask], dists) for mask, dists in zip(masks, pivot_dists)
        ]
        return _Inner(
            parent_dists[pivots],
            lifted[pivots],
            np.array([dists.max() for dists in pivot_dists]),
            children,
        )


class _RootPage:
    """Root node with one routing object per cell. A cell's covering radius is the distance to its farthest vector."""

    def __init__(self, sample: np.ndarray, n_cells: int):
        self._routing_objects = np.unique(sample[:n_cells], axis=0)
        self.n_cells = len(self._routing_objects)

    def place(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _distances(lifted, self._routing_objects)
        return distances.argmin(axis=1), distances.min(axis=1, keepdims=True)

    def reachable(
        self, lifted: np.ndarray, radius: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return (
            _distances(lifted, self._routing_objects) - high[:, 0]
            <= radius[:, None] + _SLACK
        )

    def subtree(
        self, ids: np.ndarray, vectors: np.ndarray, lifted: np.ndarray
    ) -> Callable[[TopKSearch], None]:
        return MTree(ids, vectors, lifted).search


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return Euclidean distances between unit vectors. A zero query is treated as orthogonal to every vector."""
    return np.sqrt(np.maximum(0, 2 - 2 * (left @ right.T)))


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    in_range_df = vectors.filter(
        squared_norm(col("vector")) * scale * scale < _MAX_SQUARED_NORM
    )
    return in_range_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )
