"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns a, b) to the smallest node it reaches.

    Returns (node, component). Alternates two steps until neither changes a
    link: every node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones. The links end as stars around each component's
    smallest node. Each step is a grouped minimum and a join, so a node with
    very many links is split like any other hot key. Links with a NULL end or
    from a node to itself are ignored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(low, "a")
        smaller = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionAll(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and a sum of their hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
