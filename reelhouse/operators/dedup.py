"""Read-time deduplication of at-least-once deliveries.

The recorder may store one source message several times (re-deliveries get a
later ``recorded_at``).  Reads keep one copy per message key: the newest (or,
for audits of the first recording, the oldest) copy.  Copies tied on
``recorded_at`` are identical, so any of them may be kept.

The window form shuffles on the message key, which is fine-grained (a handful
of copies per key), so no key can be hot; Catalyst adds a partial group limit
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.tables import ENTITY_MESSAGE_KEY, RAW_MESSAGE_KEY


def keep_one_copy(df: DataFrame, keys: list[str], order_col: str = "recorded_at", newest: bool = True) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest (or least) ``order_col``."""
    order = F.col(order_col).desc() if newest else F.col(order_col).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_copy_rank", F.row_number().over(w)).where("_copy_rank = 1").drop("_copy_rank")


def latest_raw(df: DataFrame) -> DataFrame:
    """Offset dedup of raw rows: newest copy per (topic, partition, offset)."""
    return keep_one_copy(df, RAW_MESSAGE_KEY)


def latest_entity(df: DataFrame) -> DataFrame:
    """Offset dedup of entity rows: newest copy per (type, id, topic, partition, offset)."""
    return keep_one_copy(df, ENTITY_MESSAGE_KEY)


def distinct_payloads(df: DataFrame, group_keys: list[str] | None = None) -> DataFrame:
    """Value dedup: one row per distinct payload (per ``group_keys``).

    Keeps the newest copy, ties broken by the greatest (partition, offset).
    Payloads are grouped through a SHA-256 digest plus their length so wide
    payloads do not become wide shuffle keys; all null payloads form a group.
    """
    keys = list(group_keys or [])
    digest = F.coalesce(F.sha2(F.col("kafka_value"), 256), F.lit("null"))
    w = Window.partitionBy(*keys, digest, F.length("kafka_value")).orderBy(
        F.col("recorded_at").desc(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc())
    return df.withColumn("_copy_rank", F.row_number().over(w)).where("_copy_rank = 1").drop("_copy_rank")
