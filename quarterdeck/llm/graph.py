"""Connected components of a graph of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes. *Large star* ties a node's larger neighbours to
    its smallest one; *small star* does the same with the smaller neighbours. Trees flatten in a
    logarithmic number of rounds, links never multiply, and each round is a written table.
    """

    def smallest_neighbour(edges: DataFrame) -> DataFrame:
        low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return edges.join(low, "a")

    def checksum(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = checksum(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        large = smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = smallest_neighbour(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        after = written(small, "links")
        now = checksum(after)
        if now == before:
            break
        edges, before = after, now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
