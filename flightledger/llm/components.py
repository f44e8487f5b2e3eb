"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightledger.session import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's greater
    neighbours link to its smallest neighbour, then its smaller neighbours do.
    Long chains shrink by half each time, and a node with very many links is
    summed up by one minimum.
    """
    edges = scratch.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), f"{name}-0")
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        large = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("of")).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        turn += 1
        edges = scratch.keep(small.unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b"))).distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
