"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: every node of ``links`` but the smallest of each component, with that smallest node.

    Links are contracted towards stars around the smallest node: in turn, the
    larger neighbours of each node and then the node itself with its smaller
    neighbours are attached to the smallest of them. That takes a number of
    steps that grows with the logarithm of the graph. Each step is written to
    the checkpoint folder, so a lost executor repeats one step at most.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct().checkpoint()
    state = None
    while True:
        # larger neighbours of every node go to its smallest neighbour (or itself)
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # each node and its smaller neighbours go to the smallest of them
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = small.filter("u > v").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
