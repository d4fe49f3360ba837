"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.frames import materialize_lookup_table
from caseline.session import materialize


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Given (``node``, ``peer``) edges, map each node to the minimum node of its component.

    The minimum node itself has no output row. In each iteration, a node keeps its minimum neighbour
    as its parent and reconnects its other neighbours to it, then every edge is shortcut to its
    peer's parent (Liu and Tarjan, 2019). The edge count never grows and long paths are halved. Each
    iteration is materialized, so losing an executor does not recompute earlier ones.
    """
    edges_df = graph_df.filter("node <> peer").selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    edges_df = materialize(edges_df.distinct(), "links")
    while True:
        parents_df = materialize_lookup_table(
            edges_df.groupBy("node").agg(F.min("peer").alias("parent")), "parents"
        )
        reparented_df = edges_df.join(parents_df, "node").selectExpr(
            "if(peer = parent, node, peer) AS node",
            "parent AS peer",
            "peer <> parent AS moved",
        )
        shortcut_df = reparented_df.join(
            parents_df.toDF("peer", "parent"), "peer", "left"
        ).selectExpr(
            "node",
            "coalesce(parent, peer) AS peer",
            "moved OR parent IS NOT NULL AS moved",
        )
        deduplicated_df = shortcut_df.groupBy("node", "peer").agg(
            F.max("moved").alias("moved")
        )
        edges_df = materialize(deduplicated_df, "links")
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")
