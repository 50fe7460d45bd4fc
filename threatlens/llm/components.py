"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.common import kept_once


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the least node it knows."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.select("b", "least").union(moved.select("a", "least")).toDF("a", "b").where("a > b")


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: ``node``, ``least``.

    ``links`` has two columns of integers. Links are replaced by links to smaller
    nodes until every component is a star around its least node; that takes about
    as many rounds as the logarithm of the longest path. Each round starts from a
    checkpoint, and no node's links are gathered in one place.
    """
    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = kept_once(links.distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "least")
        before = now
        both = links.union(links.select("b", "a"))
        stars = _towards_least(both, larger_only=True).distinct()
        links = kept_once(_towards_least(stars, larger_only=False).distinct())
