"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import Materializer


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate (``a``, ``b``) edges, drop self-loops and orient each from larger ``node`` to smaller ``other``."""
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    return (
        edges.filter("a != b")
        .groupBy(*endpoints)
        .agg(F.bool_or("moved").alias("moved"))
    )


def connected_components(input_edges: DataFrame, store: Materializer) -> DataFrame:
    """Label each ``node`` of the (``a``, ``b``) edges with its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted from the result.

    In each iteration, every node picks its smallest neighbour as its parent and shortcuts to its grandparent, and all
    other edges are rewired to their endpoints' parents (Liu and Tarjan, 2019). This converges to one star per
    component. The edge count never grows, and a high-degree node's edges are never collected in a single task.
    """
    edges = store(
        _canonicalize_edges(input_edges.select("a", "b", F.lit(True).alias("moved")))
    )
    while not edges.filter("moved").isEmpty():
        parents = store(edges.groupBy("node").agg(F.min("other").alias("parent")))
        with_parents = skew_aware_join(edges, parents, ["node"], "inner", ["other"])
        with_parents = skew_aware_join(
            with_parents,
            parents.toDF("other", "others_parent"),
            ["other"],
            "left",
            ["node"],
        )
        rewired_edges = with_parents.selectExpr(
            "if(other = parent, node, parent) AS a",
            "coalesce(others_parent, other) AS b",
            "other != parent OR others_parent IS NOT NULL AS moved",
        )
        edges = store(_canonicalize_edges(rewired_edges))
    return edges.select("node", F.col("other").alias("component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. Assumes few rows per node, as the join does not handle skew."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
