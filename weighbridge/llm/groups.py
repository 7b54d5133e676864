"""Merge sets of exact duplicates into near-duplicate groups using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from weighbridge.operators.components import connected_components
from weighbridge.operators.joins import shuffle_join, broadcast_join_if_small
from weighbridge.storage import materialize


def with_group_representatives(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the nodes in groups of two or more items, with the group representative as `keeper`.

    Each node is a set of exact duplicates with a unique `node` id, a `copies` count and its `first`
    item. Edges (`a`, `b`) connect nodes. `keeper` is the minimum `first` in a connected component.
    """
    components_df = shuffle_join(
        nodes_df, connected_components(edges_df), ["node"], "left"
    )
    duplicates_df = components_df.filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    members_df = materialize(
        duplicates_df.withColumn("component", coalesce("component", "node"))
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    return broadcast_join_if_small(members_df, representatives_df, ["component"]).drop(
        "component"
    )
