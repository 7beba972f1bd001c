"""Distributed connected components for graphs that are too large for one machine.

Each task first contracts its partition's edges into stars. Components that span partitions are then merged by
the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
which shorten paths geometrically and never increase the edge count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.skew import look_up
from assayline.sources.folders import IterationCheckpointer

# Pickle the task function by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 250_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` and its ``root``, given ``(node, neighbour)`` edges with string or numeric ids.

    The root is the smallest node of the component. Self-loops are ignored.
    """
    oriented_edges = input_edges.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    checkpointer = IterationCheckpointer(input_edges.sparkSession, "edges")
    edges = checkpointer.advance(oriented_edges.distinct())

    # Connected nodes tend to sort close together, so range partitioning keeps most components in one partition.
    partitioned_edges = edges.repartitionByRange(
        edges.count() // edges_per_task + 1, "neighbour", "node"
    )
    edges = checkpointer.advance(
        partitioned_edges.mapInArrow(_contract_partition_edges, edges.schema)
    )
    while not _are_disjoint_stars(edges):
        edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(edges)))
        )

    roots = edges.selectExpr("neighbour AS node", "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "root")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes ``0..n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each non-root node to the smallest node in its local component."""
    partition_batches = list(batches)
    if not partition_batches:
        return
    edges = pa.Table.from_batches(partition_batches)
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["neighbour"].chunks)
    ).sort()
    left, right = (
        pc.index_in(edges[column], node_ids).to_numpy()
        for column in ("node", "neighbour")
    )
    parent = local_connected_components(len(node_ids), left, right)
    non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
    yield pa.record_batch(
        {
            "node": node_ids.take(non_roots),
            "neighbour": node_ids.take(parent[non_roots]),
        }
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("smallest")
    )
    return look_up(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.unionByName(
        edges.selectExpr("neighbour AS node", "node AS neighbour")
    )
    larger_neighbours = _with_smallest_neighbour(symmetric_edges).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr(
        "neighbour AS node", "smallest AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = _with_smallest_neighbour(edges)
    return smaller_neighbours.selectExpr(
        "IF(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    ).distinct()


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in that edge only."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (name, points)"
    )
    node_flags = endpoints.groupBy("name").agg(
        F.expr("bool_or(points) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
