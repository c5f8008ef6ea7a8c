"""Distributed connected components for graphs too large to fit in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from groundtime.llm.frames import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges in columns ``a`` and ``b``, return each ``node`` with ``root``, the smallest node in its component.

    Root nodes get no row of their own. In each iteration, every node takes its smallest neighbour as its
    parent and shortcuts to its grandparent, and all other edges are rewired to the parents of their endpoints
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path lengths halve,
    the edge count never grows, and a node's neighbours are reduced by partial aggregation rather than collected.
    """
    canonical_edge_cols = [
        greatest("a", "b").alias("node"),
        least("a", "b").alias("root"),
    ]
    edges = materialise(
        input_edges.filter("a != b").select(canonical_edge_cols).distinct()
    )
    while True:
        parents = materialise(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "onward"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        rewired_edges = edges_with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
            coalesce("onward", "root").alias("b"),
            (~is_parent_edge | isnotnull("onward")).alias("moved"),
        )
        edges = materialise(
            rewired_edges.filter("a != b")
            .groupBy(canonical_edge_cols)
            .agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root")
