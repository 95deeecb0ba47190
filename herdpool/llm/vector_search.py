"""Maximum inner product search over a tree index with top levels fitted on a sample and subtrees built per task.

The top levels partition the vectors into cells. Oversized cells, such as those caused by duplicate vectors, are
sharded by id. Each query first searches one shard of its own cell. The k-th score found there is its score
threshold, and it then probes only the shards that the index cannot prune at that threshold. A task holds one shard
and one block of queries, both of bounded size.

The indexes are distance-based. An extra coordinate lifts all vectors onto a sphere, where a query's nearest
neighbour is the vector with the largest inner product (Bachrach et al., 2014).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from herdpool.functions.planning import typed_literal
from herdpool.llm.expressions import indices
from herdpool.llm.ragged import group_into_lists, list_offsets
from herdpool.operators.skew import hash_sample
from herdpool.storage.scratch import Workspace

# Vector components per shard or query block: 16,384 vectors of 64 dimensions.
SHARD_VALUES = 1 << 20
# The cell router is fitted on at most MAX_CELLS * SAMPLE_PER_CELL vectors, capped at four times the shard size.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 64

# The target cell size is below the shard size, so that few cells need splitting.
_CELL_FILL_FACTOR = 0.75
_ROUTING_BATCH_SIZE = 128
_TASKS_PER_GROUP, _MAX_TASKS = 3, 50_000


@dataclass(frozen=True)
class SphereTransform:
    """Maps queries, and vectors with norm at most ``radius``, onto the unit sphere with one extra dimension."""

    radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.column_stack(
            [queries / np.where(norms > 0, norms, 1), np.zeros(len(queries))]
        )


class TopKSearch:
    """Tracks the top k results for one query. Vectors farther away than ``reach`` cannot improve them."""

    def __init__(
        self,
        query_id: int,
        vector: np.ndarray,
        lifted: np.ndarray,
        sphere: SphereTransform,
        k: int,
        min_score=None,
    ):
        self.query_id = query_id
        self.vector = vector
        self.lifted = lifted
        self.k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, vector.dtype)
        self._best_possible = sphere.radius * float(np.linalg.norm(vector)) or 1.0
        self._raise_floor(-math.inf if min_score is None else min_score)

    def verify(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates exactly and keep the top k, breaking ties by smallest id."""
        # Unlike a matrix product, this sums every row in the same order, so duplicates get identical scores.
        scores = np.einsum("ij,j->i", vectors, self.vector)
        eligible = scores >= self._floor
        if eligible.any():
            eligible &= ids != self.query_id
            ids = np.concatenate([self.ids, ids[eligible]])
            scores = np.concatenate([self.scores, scores[eligible]])
            top_k = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_k], scores[top_k]
            if len(top_k) == self.k:
                self._raise_floor(self.scores[-1].item())

    def _raise_floor(self, score: float) -> None:
        self._floor, self.reach = score, math.sqrt(
            max(0.0, 2 - 2 * score / self._best_possible)
        )


class CellRouter(Protocol):
    """The index levels above the shards. Methods take lifted vectors, one per row."""

    n_cells: int

    def place(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and the coordinates used to compute that cell's bounds."""

    def reachable(
        self, lifted: np.ndarray, radii: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-cell mask of the cells to search, given their coordinate bounds."""

    def subtree(
        self, ids: np.ndarray, vectors: np.ndarray, lifted: np.ndarray
    ) -> Callable[[TopKSearch], None]:
        """Index a shard and return a function that searches it."""


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as a double ``vector``, dropping rows with null or non-finite values."""
    vectors = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return vectors.filter(
        col("vec_id").isNotNull() & (squared_norm(col("vector")) < math.inf)
    )


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm as a double, or null if any component is null."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def search_tree(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    fit_router: Callable[[np.ndarray, int], CellRouter],
    shard_values: int,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top k points, excluding its own id.

    Both inputs have ``vec_id`` and ``vector`` and are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded. ``fit_router`` receives a lifted sample and the target number of cells.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    element_type = _vector_element_type(points)
    with Workspace(spark) as workspace:
        points, n_points = workspace.keep_counting(_deduplicate_by_id(points))
        if not n_points:
            return spark.createDataFrame(
                [], f"query_id bigint, rank int, vec_id bigint, score {element_type}"
            )
        tree = _fit_tree(points, n_points, fit_router, shard_values)
        points = workspace.keep(tree.placed(points))
        cell_stats = _compute_cell_stats(points, tree)
        points = cell_stats.sharded(points)

        first_pass = cell_stats.sharded(
            tree.placed(_deduplicate_by_id(queries))
        ).withColumn("floor", lit(None).cast(element_type))
        first_pass = workspace.keep(
            _search_shards(points, workspace.keep(first_pass), tree, cell_stats, k)
        )
        candidates = first_pass.select("query_id", "found")
        if sum(cell_stats.n_shards) > 1:
            second_pass = _search_shards(
                points,
                workspace.keep(_route_to_other_shards(first_pass, tree, cell_stats, k)),
                tree,
                cell_stats,
                k,
            )
            candidates = candidates.union(second_pass.select(*candidates.columns))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = candidates.select("query_id", inline("found")).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return workspace.result(ranked.filter(col("rank") <= k))


@dataclass(frozen=True)
class _Tree:
    top: CellRouter
    sphere: SphereTransform
    width: int
    shard_rows: int

    def placed(self, df: DataFrame) -> DataFrame:
        """Add each vector's assigned ``cell`` and its ``coordinates`` in that cell."""

        @arrow_udf("struct<cell: int, coordinates: array<double>>")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            cells, coordinates = self.top.place(
                self.sphere.lift(_to_matrix(vectors, self.width))
            )
            offsets = np.arange(len(cells) + 1, dtype=np.int32) * coordinates.shape[1]
            fields = [
                cells.astype(np.int32),
                pa.ListArray.from_arrays(offsets, coordinates.ravel()),
            ]
            return pa.StructArray.from_arrays(fields, ["cell", "coordinates"])

        return df.select("*", assign_cells("vector").alias("place")).select(
            *df.columns, "place.*"
        )


@dataclass(frozen=True)
class _CellStats:
    n_shards: list[int]
    low: np.ndarray
    high: np.ndarray

    def sharded(self, assigned: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("vec_id"), _lookup_by_cell(self.n_shards)).cast("int")
        return assigned.select("vec_id", "vector", "cell", shard.alias("shard"))


def _vector_element_type(df: DataFrame) -> str:
    return df.schema["vector"].dataType.elementType.simpleString()


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _lookup_by_cell(values: list[int]) -> Column:
    return get(typed_literal(values, "array<int>"), col("cell"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Query components past ``n_dims`` only multiply zeros and are truncated."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :n_dims]


def _fit_tree(
    points: DataFrame, n_points: int, fit_router: Callable, shard_values: int
) -> _Tree:
    n_dims, max_squared_norm = points.agg(
        F.max(size("vector")), F.max(squared_norm(col("vector")))
    ).first()
    sphere = SphereTransform(math.sqrt(max_squared_norm) or 1.0)
    shard_rows = max(1, shard_values // max(n_dims, 1))
    n_cells = min(MAX_CELLS, math.ceil(n_points / (shard_rows * _CELL_FILL_FACTOR)))
    sample_size = min(n_cells * SAMPLE_PER_CELL, 4 * shard_rows)
    sample = hash_sample(points, sample_size, ["vec_id"]).toArrow()["vector"]
    return _Tree(
        fit_router(sphere.lift(_to_matrix(sample, n_dims)), n_cells),
        sphere,
        n_dims,
        shard_rows,
    )


def _compute_cell_stats(points: DataFrame, tree: _Tree) -> _CellStats:
    """Compute each cell's shard count and bounds over all points. Empty cells are at infinite distance."""
    bounds = (
        points.select("cell", posexplode("coordinates").alias("axis", "value"))
        .groupBy("cell", "axis")
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    cell, axis, count, min_value, max_value = (
        column.to_numpy() for column in bounds.toArrow().columns
    )
    shape = tree.top.n_cells, axis.max() + 1
    n_shards = np.ones(tree.top.n_cells, int)
    low = np.full(shape, np.inf)
    high = np.full(shape, -np.inf)
    n_shards[cell], low[cell, axis], high[cell, axis] = (
        -(-count // tree.shard_rows),
        min_value,
        max_value,
    )
    return _CellStats(n_shards.tolist(), low, high)


def _route_to_other_shards(
    first_pass: DataFrame, tree: _Tree, cell_stats: _CellStats, k: int
) -> DataFrame:
    """Replicate each query, with its score threshold, to every other shard within its search radius."""

    @arrow_udf("array<int>")
    def find_candidate_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        lifted, radii = (
            tree.sphere.lift_queries(_to_matrix(vectors, tree.width)),
            radii.to_numpy(),
        )
        batches = [
            slice(start, start + _ROUTING_BATCH_SIZE)
            for start in range(0, len(lifted), _ROUTING_BATCH_SIZE)
        ]
        masks = [
            tree.top.reachable(
                lifted[batch], radii[batch], cell_stats.low, cell_stats.high
            )
            for batch in batches
        ]
        query, cell = np.nonzero(np.concatenate(masks))
        return group_into_lists(query, cell.astype(np.int32), len(lifted))

    return (
        first_pass.select(
            col("query_id").alias("vec_id"),
            "vector",
            get("found", k - 1)["score"].alias("floor"),
            struct("cell", "shard").alias("home"),
            find_candidate_cells("vector", "reach").alias("cells"),
        )
        .withColumn("cell", explode_outer("cells"))
        .withColumn("shard", explode(indices(_lookup_by_cell(cell_stats.n_shards))))
        .filter(struct("cell", "shard") != col("home"))
        .drop("home", "cells")
    )


def _search_shards(
    points: DataFrame, probes: DataFrame, tree: _Tree, cell_stats: _CellStats, k: int
) -> DataFrame:
    """Run each query probe against its target shard. Each shard is replicated once per query block."""
    n_probes = dict(probes.groupBy("cell").count().collect())
    n_blocks = [
        -(-n_probes.get(cell, 1) // (n * tree.shard_rows))
        for cell, n in enumerate(cell_stats.n_shards)
    ]
    keys = ["cell", "shard", "block"]
    points = points.withColumn("block", explode(indices(_lookup_by_cell(n_blocks))))
    probes = probes.withColumn(
        "block", pmod(F.hash("vec_id"), _lookup_by_cell(n_blocks))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        # Sort so that the subtree does not depend on input row order.
        shard = shard.sort_by("vec_id")
        vectors = _to_matrix(shard["vector"], tree.width)
        queries = _to_matrix(block["vector"], tree.width)
        query_ids = block["vec_id"].to_pylist()
        min_scores = block["floor"].to_pylist()
        search_args = zip(
            query_ids, queries, tree.sphere.lift_queries(queries), min_scores
        )
        searches = [
            TopKSearch(query_id, query, lifted, tree.sphere, k, min_score)
            for query_id, query, lifted, min_score in search_args
        ]
        if searches and len(shard):
            search_subtree = tree.top.subtree(
                shard["vec_id"].to_numpy(), vectors, tree.sphere.lift(vectors)
            )
            for search in searches:
                search_subtree(search)
        neighbour_type = pa.struct({"vec_id": pa.int64(), "score": block["floor"].type})
        neighbours = [
            list(zip(search.ids.tolist(), search.scores.tolist()))
            for search in searches
        ]
        return pa.table(
            {
                "query_id": block["vec_id"],
                **{name: block[name] for name in ("vector", "cell", "shard")},
                "reach": pa.array([search.reach for search in searches], pa.float64()),
                "found": pa.array(neighbours, pa.list_(neighbour_type)),
            }
        )

    element_type = _vector_element_type(points)
    schema = (
        f"query_id bigint, vector array<{element_type}>, cell int, shard int, reach double, "
        f"found array<struct<vec_id: bigint, score: {element_type}>>"
    )
    # The search is CPU-heavy relative to its input size, so Spark must not coalesce these partitions by size.
    n_groups = sum(
        shards * blocks for shards, blocks in zip(cell_stats.n_shards, n_blocks)
    )
    n_tasks = min(_TASKS_PER_GROUP * n_groups, _MAX_TASKS)
    shards, blocks = (
        df.repartition(n_tasks, *keys).groupBy(*keys) for df in (points, probes)
    )
    return shards.cogroup(blocks).applyInArrow(search_shard, schema)
