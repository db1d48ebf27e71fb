"""Distributed connected components for graphs of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsift.operators.skew import salted_join

# Writes a DataFrame to storage and reads it back to truncate its lineage.
Materializer = Callable[[DataFrame], DataFrame]

# Contracting more edges per task reduces the number of iterations. This limit bounds task memory.
EDGES_PER_TASK = 1 << 20


def find_local_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list, and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Given materialized (``node``, ``root``) edges, map each ``node`` to its component's smallest node as ``root``.

    Root nodes themselves are omitted. Large-star and small-star (Kiveris et al., 2014) alternate until every component
    is a star. Each iteration first contracts the edges within each partition, and no step increases the edge count.
    """
    while True:
        num_partitions = edges.count() // EDGES_PER_TASK + 1
        edges = store(
            edges.select("node", "root")
            .coalesce(num_partitions)
            .mapInArrow(_contract_partition, "node long, root long")
        )
        neighbour_bounds = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
        )
        children = store(neighbour_bounds.where("least < node"))
        if children.where("least != greatest").count() == 0:
            return children.selectExpr("node", "least AS root")
        edges = store(_small_star(store(_large_star(edges, children))))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _large_star(edges: DataFrame, children: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour (``least``), if that is smaller than the node."""
    joined = salted_join(
        edges.selectExpr("root AS node", "node AS larger"), children, "node"
    )
    return joined.selectExpr("larger AS node", "coalesce(least, node) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = find_local_roots(
            *map(np.asarray, pa.Table.from_batches(buffer).columns)
        )
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield contract_to_stars(buffer)
