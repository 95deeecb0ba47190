"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from herdpool.operators.skew import lookup_join
from herdpool.storage.scratch import Workspace

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative node of its ``component``.

    Nodes that only have self-loops are omitted. Each iteration repartitions to about ``task_edges`` edges per task,
    merges the nodes connected within each task and rewrites the edges between the merged nodes. Representatives are
    chosen by new random priorities each time, so every iteration is expected to remove a constant fraction of the
    nodes, even in a long path graph (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    with Workspace(edges.sparkSession) as workspace:
        edges, n_edges = workspace.keep_counting(_normalise_edges(edges.toDF("a", "b")))
        mappings = []
        while n_edges > task_edges:
            candidates = _propose_labels(
                edges.repartition(-(-n_edges // task_edges)), seed=len(mappings)
            )
            mapping = workspace.keep(
                candidates.groupBy("node").agg(
                    min_by("component", "priority").alias("component")
                )
            )
            mappings.append(mapping)
            contracted, n_edges = workspace.keep_counting(
                _normalise_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
            )
            workspace.drop(edges)
            edges = contracted

        # Later mappings are smaller, so composing them in reverse joins the large first mapping only once.
        labels = _propose_labels(edges.coalesce(1), seed=len(mappings)).drop("priority")
        while mappings:
            labels = relabel(mappings.pop(), "component", workspace.keep(labels))
        return workspace.result(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component labels. Unlabelled nodes are left unchanged."""
    mapping = labels.select(col("node").alias(column), col("component").alias("label"))
    return (
        lookup_join(df, mapping, [column])
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _propose_labels(edges: DataFrame, seed: int) -> DataFrame:
    priorities = (
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_priority") for endpoint in "ab"
    )
    return edges.select("a", "b", *priorities).mapInArrow(
        _label_local_components, "node bigint, component bigint, priority bigint"
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-priority node of its connected component within the partition."""
    batches = list(batches)
    if not batches:
        return
    a, b, a_priority, b_priority = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, inverse_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    priorities = np.concatenate([a_priority, b_priority])[first_indices]
    order = np.argsort(priorities, kind="stable")
    nodes = nodes[order]
    priorities = priorities[order]
    left, right = np.argsort(order)[inverse_indices].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": nodes, "component": nodes[root], "priority": priorities[root]}
    )
