"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration shrinks the graph by a constant fraction, so even a chain of n nodes
takes about log(n) iterations, whereas label propagation would take n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from weighbridge.operators.joins import join_skewed
from weighbridge.schema import struct_of
from weighbridge.shipping import ship_package
from weighbridge.storage import materialize, release, temporary_steps

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for each node with an edge (`a`, `b`) to another node.

    Each component is identified by one of its nodes. The graph is contracted across the cluster
    until at most `max_edges_per_task` edges remain, and a single task then labels that graph.
    """
    ship_package(edges.sparkSession)
    edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while edges.count() > max_edges_per_task:
        with temporary_steps() as keep:
            leaders = keep(_select_leaders(edges, seed=len(leader_mappings)))
            partly_relabeled = materialize(_relabel_edges(edges, leaders, "a"))
            contracted = keep(
                _normalize_edges(_relabel_edges(partly_relabeled, leaders, "b"))
            )
        release(edges)
        edges = contracted
        leader_mappings.append(leaders)

    node_type = edges.schema["a"].dataType
    labels = edges.coalesce(1).mapInArrow(
        _label_components, struct_of(node=node_type, component=node_type)
    )
    for leaders in reversed(leader_mappings):
        with temporary_steps() as keep:
            leader_labels = labels.withColumnRenamed("node", "leader")
            joined = join_skewed(leaders, leader_labels, ["leader"], "left")
            component = coalesce("component", "leader").alias("component")
            expanded_labels = keep(joined.select("node", component))
        release(edges, leaders, labels)
        labels = expanded_labels
    return labels


def union_find(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the edges (`src`, `dst`) and return each node's root.

    Each iteration links roots to their smallest adjacent root, then applies path compression.
    """
    root = root.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""

    def priority(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("lot"), F.col(column).alias("leader")
        )

    neighbours = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    return neighbours.groupBy("node").agg(
        F.min(least(priority("node"), priority("neighbour")))["leader"].alias("leader")
    )


def _relabel_edges(
    edges: DataFrame, leaders: DataFrame, endpoint_col: str
) -> DataFrame:
    joined = join_skewed(
        edges, leaders.withColumnRenamed("node", endpoint_col), [endpoint_col]
    )
    return joined.drop(endpoint_col).withColumnRenamed("leader", endpoint_col)


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = list(batches)
    if not edges:
        return
    endpoints = pa.concat_arrays(
        [batch[col] for col in "ab" for batch in edges]
    ).dictionary_encode()
    nodes, (src, dst) = endpoints.dictionary, np.split(endpoints.indices.to_numpy(), 2)
    root = union_find(np.arange(len(nodes)), src, dst)
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
