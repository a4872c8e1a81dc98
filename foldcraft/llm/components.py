"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.runtime import checkpoint_to_shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. A component's root is its smallest id.

    Edges point from the larger id to the smaller, and a node's parent is its smallest neighbour. Each iteration links
    every node to its grandparent and replaces the endpoints of all other edges with their parents, until only star
    graphs remain (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The edge
    count never increases. Both sides of every join are checkpointed, which lets adaptive query execution split the
    skewed partition of a high-degree root.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = checkpoint_to_shared_dir(directed_edges.filter("node != root").distinct())
    while True:
        parents = checkpoint_to_shared_dir(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "root")
        updated_edges = checkpoint_to_shared_dir(
            edges_with_parents.groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
            ).agg(F.bool_and(is_parent_edge & F.col("above").isNull()).alias("settled"))
        )
        edges = updated_edges.filter("node != root").drop("settled")
        if updated_edges.agg(F.count_if(~F.col("settled"))).first()[0] == 0:
            return edges
