"""Connected components of a graph with integer nodes.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) flatten a chain of any length in a logarithmic number of iterations. Between
steps each task also flattens its local edges, similar to a partial aggregation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from salestrata.operators.skew import SkewProfile
from salestrata.sources.folders import IterationCheckpointer

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_SCHEMA = "node long, peer long"


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the minimum node of its connected component within the batch."""
    for batch in batches:
        endpoints = np.concatenate([batch["node"].to_numpy(), batch["peer"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        edges = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (edges[0] != edges[1]).any():
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            edges = root[edges]
        is_non_root = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "peer": nodes[root][is_non_root]}
        )


def _flatten_edges(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_flatten_batches, _EDGE_SCHEMA).distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("peer"), col("node")).alias("least")
    )
    # Checkpointed edges can look small enough to broadcast, gradually exhausting driver memory.
    return SkewProfile.measure(edges, ["node"], "peer").join(
        edges, min_neighbours.hint("merge"), "node", "inner"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrise_edges(edges))
    return (
        neighbours.filter(col("peer") > col("node"))
        .select("peer", "least")
        .toDF("node", "peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    return _with_min_neighbour(edges).select(source_node, "least").toDF("node", "peer")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    nodes = _symmetrise_edges(edges).groupBy("node")
    degrees = nodes.agg(count("*").alias("degree"), F.min("peer").alias("least"))
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the minimum node of its component.

    The result has ``node`` and ``component`` columns. The minimum node has no row of its own.
    """
    endpoints = [col(column).cast("long") for column in edges.columns]
    checkpoint = IterationCheckpointer()
    edges = checkpoint(
        _flatten_edges(edges.select(*endpoints).toDF("node", "peer").dropna())
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = checkpoint(_flatten_edges(step(edges)))
    return edges.withColumnRenamed("peer", "component")
