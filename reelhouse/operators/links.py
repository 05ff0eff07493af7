"""Entities that belong together because they share messages.

An erasure or an export of one person has to cover everything that is linked
to them: their orders, devices and payments, directly or through others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_folder
from reelhouse.tables import RAW_MESSAGE_KEY


def least_reachable(links: DataFrame) -> DataFrame:
    """For each ``node`` of the links ``a``, ``b`` the smallest node that it reaches, as ``least``.

    Nodes are values of any type with an order.  Each step hangs the neighbours
    of every node under its smallest one: first those greater than the node,
    then all of them, until only stars are left.  A node's smallest neighbour
    is found by a partial aggregation and joined back to its links, so a node
    with very many links is spread over tasks.  Steps are written to the shared
    folder; two numbers for each of them reach the driver.
    """
    shared_folder(links.sparkSession)

    def hang(edges: DataFrame, moved: str) -> DataFrame:
        top = edges.groupBy("a").agg(F.min("b").alias("top")).select("a", F.least("a", "top").alias("top"))
        below = edges.where(moved).join(top, "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        return below.unionByName(top.withColumnRenamed("top", "b")).where("a <> b").distinct()

    def greater_first(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    stars, seen = greater_first(links.where("a <> b")).distinct().checkpoint(), None
    while True:
        around = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = hang(greater_first(hang(around, "b > a")), "true").checkpoint()
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("least")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("least")).unionByName(roots)


def linked_entities(entity_records: DataFrame) -> DataFrame:
    """One row for each entity with its group: all entities that shared messages connect it to.

    ``group_type`` and ``group_id`` name the group's smallest member,
    ``group_size`` counts its entities and ``group_messages`` the distinct
    messages of them all.  Each entity of a message is linked to the message's
    smallest one, so a message of very many entities gives no more links than
    it has entities.
    """
    rows = entity_records.select(F.struct("entity_type", "entity_id").alias("node"), *RAW_MESSAGE_KEY).distinct()
    shared_folder(rows.sparkSession)
    rows = rows.checkpoint()
    leads = rows.groupBy(*RAW_MESSAGE_KEY).agg(F.min("node").alias("lead"), F.count("*").alias("n"))
    links = rows.join(leads.where("n > 1"), RAW_MESSAGE_KEY).select(F.col("node").alias("a"), F.col("lead").alias("b"))
    found = least_reachable(links)
    entities = rows.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("least", "node").alias("least"))
    # All entities of a message are in one group, so its smallest one says which.
    messages = leads.groupBy("lead").agg(F.count("*").alias("n")).join(entities, F.col("lead") == F.col("node")).groupBy("least").agg(
        F.sum("n").alias("group_messages"))
    groups = entities.groupBy("least").agg(F.count("*").alias("group_size")).join(messages, "least")
    return entities.join(groups, "least").select(
        "node.*", F.col("least.entity_type").alias("group_type"), F.col("least.entity_id").alias("group_id"), "group_size", "group_messages")
