"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Each ``b`` and its ``a`` linked to the smallest ``b`` that ``a`` is linked to."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(lowest, "a")


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that occurs in ``links(a, b)``; the root is the smallest node reachable.

    Each step replaces links by links to smaller nodes: first those to larger neighbours,
    then those to smaller ones, until every node is linked to its root alone. The number of
    steps grows with the logarithm of the longest chain, a node's links are reduced to a
    minimum before they are shuffled, and the links never outnumber those given.
    Nulls link nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        small = _to_lowest(large)
        small = small.select("a", F.col("low").alias("b")).unionByName(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        links, before = stored(small.distinct(), "links"), now
