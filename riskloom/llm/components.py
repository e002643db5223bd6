"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for every node of ``edges(a, b)``.

    Alternates two joins that hang each node's neighbours under the least of
    them until every component is a star around its least node. The number of
    steps grows with the logarithm of the longest path. Each step is written
    to the shared checkpoint folder, so lost executors cost no earlier step.
    Edges from a node to itself and repeated edges are allowed; edges with a
    null end are left out.
    """
    loops = edges.where("a = b").select("a", "b")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before, now = None, _print(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("top"))
        moved = hung.join(least, "a").where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        links = moved.union(least).distinct().checkpoint()
        before, now = now, _print(links)
    tops = links.select(F.col("b").alias("a"), "b").union(loops)
    return links.union(tops).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _print(links: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("a", "b"))).first())
