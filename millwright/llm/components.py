"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.corpus import staged


def _hung_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or its other) neighbours on the smallest node next to it."""
    ends = links.select("a", "b")
    if larger:
        ends = ends.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = ends.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (longs ``a``, ``b``).

    Alternates two steps that shorten every path to the smallest node, until
    nothing changes: about the logarithm of the longest path in passes. A node
    with many links is only ever aggregated and joined, never gathered.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = staged(_hung_on_smallest(_hung_on_smallest(links, larger=True), larger=False), "links")
        state = links.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
