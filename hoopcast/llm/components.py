"""Distributed connected components, computed without loading the whole graph into a single task.

Each iteration runs the large-star step of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
followed by a union-find over the edges in each partition, which subsumes their small-star step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from hoopcast.session import materialize, release

EDGES_PER_TASK = 1_000_000


def label_connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Give each non-isolated node in `nodes(node, first_id)` a `component_id`: its component's minimum `first_id`."""
    star_edges = find_component_roots(edges, links_per_task)
    roots = star_edges.select(col("other").alias("node"), "other").distinct()
    members = materialize(
        star_edges.union(roots).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = materialize(
        members.groupBy("other").agg(F.min("first_id").alias("component_id"))
    )
    return members.join(component_ids, "other").select("node", "component_id")


def find_component_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce `edges(node, other)` to one edge from each non-root node to its root, the component's smallest node."""
    input_edges = materialize(edges.select("node", "other"))
    n_partitions = max(1, math.ceil(input_edges.count() / links_per_task))
    # Contraction leaves a node at most one edge per partition to a smaller node, so partitioning by node is not skewed.
    star_edges = _contract_edges(input_edges.repartition(n_partitions))
    release(input_edges)
    while not _is_star_forest(star_edges):
        min_neighbors = materialize(
            star_edges.groupBy(col("node").alias("other")).agg(
                F.min("other").alias("lowest")
            )
        )
        rewired = star_edges.join(min_neighbors, "other", "left").select(
            "node", coalesce("lowest", "other").alias("other")
        )
        previous_edges = star_edges
        star_edges = _contract_edges(rewired.repartition(n_partitions, "node"))
        release(previous_edges, min_neighbors)
    return star_edges


def union_find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over zero-indexed nodes and return the smallest node in each node's component."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInArrow(_link_to_local_roots, "node long, other long"))


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, local_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[union_find_roots(len(nodes), *local_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").isEmpty()
