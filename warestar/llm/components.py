"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.llm.stored import Workspace


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For each node ``u``, the smallest of itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of node ids, in any order and repeated at will.
    Returns ``node`` and ``component`` for the nodes that have a link to
    another.  Links are moved, alternately, from each node's larger and smaller
    neighbours to its smallest one until every component is a star; this takes
    a number of rounds that grows with the logarithm of a component's size.
    Each step is an aggregate and a join, so a node with very many links is
    never gathered in one place.
    """
    a, b = links.columns
    edges = work.store(links.where(F.col(a) != F.col(b))
                       .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = (both.join(_least_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")))
        large = work.store(large.where("u != v").distinct())
        least = _least_neighbour(large)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(least.select("u", "least")))
        edges = work.store(small.where("u != v").distinct())
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
