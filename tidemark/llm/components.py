"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node with a link, as (node, component).

    ``links`` has two columns of numbers; direction, repeats and links of a node
    to itself don't matter. The component is its smallest node.

    Each step hangs every node's larger neighbours below its smallest one, then
    every node and its smaller neighbours below the smallest of those. That keeps
    the components, and ends with a star around each smallest node after a
    number of steps that grows with the logarithm of the longest path. Only the
    count of the links and a checksum reach the driver.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    both = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current = both.where("high != low").distinct().checkpoint()
    before = None
    while (now := _state(current)) != before:
        before = now
        each_way = current.union(current.select("low", "high")).toDF("node", "other")
        smallest = each_way.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = each_way.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), "low")
        hung = larger.where("high != low").distinct()
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        smaller = hung.join(lowest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        current = smaller.where("high != low").distinct().checkpoint()
    nodes = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(current.select("low", "low").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.hash("high", "low"))).first())
