"""Connected components of a table of links, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes of ``links``.

    ``links`` has two columns of the same type, one link per row, in any order and
    direction.  A link with a NULL or of a node with itself is left out.

    Alternating star steps: each node links its larger neighbours, then its
    smaller ones, to the smallest it knows.  Chains shorten by half each time, and
    the links never grow in number by more than the nodes.  Smallest neighbours are found
    with partial aggregation, so a node with very many links burdens no single task.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter(f"`{a}` <> `{b}`").distinct().checkpoint()
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _to_smallest(both, both.filter("root > node")).checkpoint()
        edges = _to_smallest(edges, edges).checkpoint()
    return edges.union(edges.select("root", "root")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has a single root, which has none itself.  Then nothing is left to do."""
    ends = edges.select("node", F.lit(1).alias("roots"), F.lit(0).alias("is_root")).union(edges.select("root", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("roots").alias("roots"), F.max("is_root").alias("is_root")).filter("roots + is_root > 1").isEmpty()


def _to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Links from each node's ``moved`` neighbours, and the node itself, to its smallest neighbour or itself."""
    smallest = (neighbours.groupBy("node").agg(F.min("root").alias("smallest"))
                .select("node", F.least("node", "smallest").alias("smallest")))
    # Dealt out afresh, both sides of the join have an exchange, so a hot node can be split.
    passed_on = moved.join(smallest.hint("rebalance"), "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
    return passed_on.union(smallest).filter("node <> root").distinct()
