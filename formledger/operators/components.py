"""Connected components of a graph given as links, with joins and sums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of ``links`` (``a``, ``b``, of one orderable type, not null).

    Returns one row per linked node: ``id`` and ``component``, the smallest node it reaches.  A link
    of a node to itself makes the node a component of its own.

    Each round links every larger neighbour of a node to the node's smallest neighbour, then every
    smaller one; both keep the components, and the number of rounds grows with the logarithm of the
    longest path.  Nodes with very many links only meet in sums and joins, never in one list.
    """
    shared_dir(links.sparkSession)

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = both.join(low, "a")
        if larger:
            out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))
        return out.filter("a <> b").distinct()

    nodes = links.select("a").union(links.select("b")).distinct()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        edges = star(star(edges, True), False).checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                              F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return nodes.withColumnRenamed("a", "id").join(edges.withColumnRenamed("a", "id"), "id", "left").select(
        "id", F.coalesce("b", "id").alias("component"))
