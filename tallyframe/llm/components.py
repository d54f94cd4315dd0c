"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import saved


def _smallest(pairs: DataFrame) -> DataFrame:
    return saved(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "components")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches over
    ``links`` (columns ``a`` and ``b``). Nodes that are their own component
    may be missing.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of all, until every node hangs on its component's smallest node.
    Neighbours are never gathered, so a node may have any number of links."""
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = saved(pairs, "components"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = pairs.union(pairs.select("b", "a").toDF("a", "b"))
        pairs = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = saved(pairs.distinct(), "components")
        least = _smallest(pairs)
        small = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = saved(small.filter("a <> b").union(least.toDF("a", "b")).distinct(), "components")
