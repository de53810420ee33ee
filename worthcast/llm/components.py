"""Connected components of a graph with numeric node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from worthcast.llm.corpus import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each edge connects a node `high` to a smaller node `low`. Uses the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond". These need only each node's minimum neighbour, which is
    partially aggregated before the shuffle, so no task has to hold an entire component.
    """
    edges = store(edges.select("high", "low").distinct())
    previous = None
    # A step can only merge edges or decrease their endpoints, so an unchanged count and sum imply convergence.
    while (
        checksum := edges.selectExpr(
            "count(*)", "sum(cast(high AS decimal(20)) + low)"
        ).first()
    ) != previous:
        edges = store(_small_star(_large_star(edges)))
        previous = checksum
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(parent != (grandparent := parent[parent])):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = edges.join(_min_neighbours(edges, "high"), "high")
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()
