"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has two bigint columns, ``a`` and ``b``; order, repeats and links of a node
    to itself don't matter, and nodes without a link to another are left out. Every round
    ties the larger neighbours of each node, then the node itself, to the smallest node
    among them, so the number of rounds grows with the logarithm of a chain's length and
    the table of links never grows. Each round is stored in the shared folder.
    """
    links = stored(_ordered(links.select(F.col("a").alias("high"), F.col("b").alias("low"))))
    while not _are_stars(links):
        links = _tie_smaller(_tie_larger(links))
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high > low").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour or only larger ones, so that no round would change a link."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller > 1 OR smaller = 1 AND larger = 1").isEmpty()


def _tie_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    # Stored first, so that the join reads two plain shuffles and a hub's links can be split.
    smallest = stored(both.groupBy("node").agg(F.min("other").alias("smallest")))
    tied = links.select(F.col("low").alias("node"), "high").join(smallest, "node")
    return _ordered(tied.select("high", F.least("node", "smallest").alias("low")))


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    links = stored(links)
    smallest = stored(links.groupBy("high").agg(F.min("low").alias("smallest")))
    moved = links.join(smallest, "high").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return stored(_ordered(moved.unionByName(smallest.select("high", F.col("smallest").alias("low")))))
