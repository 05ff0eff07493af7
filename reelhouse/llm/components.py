"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_folder


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``.  Alternating large-star and small-star
    steps hang each node under ever smaller neighbours until every component
    is one star; the number of steps grows with the logarithm of its size.
    Each step is a minimum per node and a join, so a node with many links is
    pre-aggregated and its rows can be split.  Steps are checkpointed in the
    shared folder, and only a count and a checksum reach the driver.
    """
    shared_folder(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both, "b > a")
        links = _star(links, "true").checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _star(links: DataFrame, moved: str) -> DataFrame:
    """Link each node's neighbours that meet ``moved``, and the node itself, to its smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    hung = links.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
