"""Connected components by recursive graph contraction.

Each task contracts a bounded partition of the edges into star graphs rooted at their minimum node IDs. Nodes shared by
several stars link them, and those links form the next, smaller graph. Edges are range-partitioned, so when adjacent
nodes have similar IDs even a very long chain converges in two or three levels.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.execution import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the bigint edge list (``a``, ``b``) to its ``component``, the minimum reachable node ID."""
    oriented_edges = materialize(
        edges.select(
            F.least("a", "b").alias("component"), F.greatest("a", "b").alias("node")
        )
    )
    num_partitions = math.ceil(oriented_edges.count() / edges_per_task)
    if num_partitions == 0:
        return oriented_edges
    partitioned_edges = (
        oriented_edges.repartitionByRange(num_partitions, "component", "node")
        if num_partitions > 1
        else oriented_edges.repartition(1)
    )
    local_labels = materialize(
        partitioned_edges.mapInPandas(_contract_edges, "node bigint, component bigint")
    )
    if num_partitions == 1:
        return local_labels

    min_labels = local_labels.groupBy("node").agg(F.min("component").alias("component"))
    contracted_edges = (
        local_labels.toDF("node", "a")
        .join(min_labels.toDF("node", "b"), "node")
        .where(F.col("a") != F.col("b"))
    )
    merged_labels = connected_components(
        contracted_edges.select("a", "b").distinct(), edges_per_task
    )
    return materialize(relabel(min_labels, "component", merged_labels))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs. Isolated nodes keep their own ID."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("_component", column))
        .drop("_component")
    )


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
    )
    yield pd.DataFrame(find_local_components(edges), columns=["node", "component"])


def find_local_components(edges: np.ndarray) -> np.ndarray:
    """Return (node, minimum reachable node) pairs for one partition's edges, sorted by node.

    Each iteration hooks roots onto smaller roots, then compresses paths by pointer jumping.
    """
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.column_stack([nodes, nodes[parent]])
