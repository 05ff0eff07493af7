"""Entity registry and archive statistics.

All of these are grouped aggregations: Spark combines partial aggregates on the
map side, so a hot entity costs one small partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.dedup import latest_entity
from reelhouse.tables import ENTITY_ORDER, REGISTRY_COLUMNS

ENTITY = ["entity_type", "entity_id"]


def _order_struct(cols: list[str]):
    return F.struct(*[F.col(c) for c in cols])


def entity_stats(entity_records: DataFrame, known_entities: DataFrame) -> DataFrame:
    """Per entity: deduplicated count, first/last message time, count per topic, registry times."""
    kept = latest_entity(entity_records.select(*ENTITY, "topic", "kafka_partition", "kafka_offset",
                                               "kafka_timestamp", "recorded_at"))
    per_topic = kept.groupBy(*ENTITY, "topic").agg(
        F.count(F.lit(1)).alias("n"), F.min("kafka_timestamp").alias("lo"), F.max("kafka_timestamp").alias("hi"))
    stats = per_topic.groupBy(*ENTITY).agg(
        F.sum("n").alias("messages"),
        F.min("lo").alias("first_message"),
        F.max("hi").alias("last_message"),
        F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias("per_topic"))
    registry = known_entities.select(*ENTITY, F.col("first_seen").alias("registry_first_seen"),
                                     F.col("last_seen").alias("registry_last_seen")).dropDuplicates(ENTITY)
    return stats.join(registry, on=ENTITY, how="left").select(
        *ENTITY, "messages", "first_message", "last_message", "per_topic",
        "registry_first_seen", "registry_last_seen")


def rebuild_registry(entity_records: DataFrame, known_entities: DataFrame) -> DataFrame:
    """Recompute the registry from the entity table; stored first/last seen only widen.

    Registry rows without entity rows are kept unchanged.
    """
    kept = latest_entity(entity_records.select(*ENTITY, "topic", "kafka_partition", "kafka_offset",
                                               "kafka_timestamp", "recorded_at", "message_type"))
    rebuilt = kept.groupBy(*ENTITY).agg(
        F.min("recorded_at").alias("lo"), F.max("recorded_at").alias("hi"),
        F.count(F.lit(1)).alias("message_count"),
        F.array_sort(F.collect_set("topic")).alias("source_topics"),
        F.max_by("message_type", _order_struct(ENTITY_ORDER)).alias("last_message_type"))
    stored = known_entities.select(*ENTITY, F.col("first_seen").alias("s_first"), F.col("last_seen").alias("s_last"))
    merged = rebuilt.join(stored, on=ENTITY, how="left").select(
        *ENTITY,
        F.least("lo", "s_first").alias("first_seen"),
        F.greatest("hi", "s_last").alias("last_seen"),
        "message_count", "source_topics", "last_message_type")
    untouched = known_entities.join(rebuilt.select(*ENTITY), on=ENTITY, how="left_anti")
    return merged.unionByName(untouched.select(*REGISTRY_COLUMNS))


def upsert_registry(known_entities: DataFrame, routes: DataFrame) -> DataFrame:
    """Merge entity routes (entity_type, entity_id, topic, partition, offset, timestamp, message_type).

    Keeps the earliest first seen, advances last seen, adds route counts, unions
    topics; the last message type is the one of the last route by
    (timestamp, topic, partition, offset).  Stored rows without routes are unchanged.
    """
    batch = routes.groupBy(*ENTITY).agg(
        F.min("kafka_timestamp").alias("b_first"), F.max("kafka_timestamp").alias("b_last"),
        F.count(F.lit(1)).alias("b_count"),
        F.collect_set("topic").alias("b_topics"),
        F.max_by("message_type", _order_struct(["kafka_timestamp", "topic", "kafka_partition", "kafka_offset"]))
        .alias("b_type"))
    stored = known_entities.select(*REGISTRY_COLUMNS)
    merged = batch.join(stored, on=ENTITY, how="left").select(
        *ENTITY,
        F.least("first_seen", "b_first").alias("first_seen"),
        F.greatest("last_seen", "b_last").alias("last_seen"),
        (F.coalesce("message_count", F.lit(0)) + F.col("b_count")).alias("message_count"),
        F.array_sort(F.array_union(F.coalesce("source_topics", F.array().cast("array<string>")), "b_topics"))
        .alias("source_topics"),
        F.col("b_type").alias("last_message_type"))
    untouched = stored.join(batch.select(*ENTITY), on=ENTITY, how="left_anti")
    return merged.unionByName(untouched)


def topic_stats(topic_records: DataFrame) -> DataFrame:
    """Per topic: stored rows, distinct messages, payload bytes, partitions, time range."""
    per_offset = topic_records.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.coalesce(F.length("kafka_value"), F.lit(0))).alias("bytes"),
        F.min("kafka_timestamp").alias("lo"), F.max("kafka_timestamp").alias("hi"))
    return per_offset.groupBy("topic").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("bytes").cast("bigint").alias("payload_bytes"),
        F.count_distinct("kafka_partition").alias("partitions"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def bucket_stats(entity_records: DataFrame) -> DataFrame:
    """Rows and entities per (entity_type, bucket), share of the type and the top entity."""
    per_entity = entity_records.groupBy("entity_type", "bucket", "entity_id").agg(F.count(F.lit(1)).alias("n"))
    per_bucket = per_entity.groupBy("entity_type", "bucket").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("entities"),
        # most rows first, ties to the smallest id
        F.min_by("entity_id", F.struct((-F.col("n")).alias("neg_n"), F.col("entity_id"))).alias("top_entity"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("entity_type"))
    return per_bucket.select("entity_type", "bucket", "rows", "entities", share.alias("share"), "top_entity")


def duplicate_delivery_report(topic_records: DataFrame) -> DataFrame:
    """Per (topic, partition): re-delivered offsets, extra copies and payload repeats under new offsets."""
    per_offset = topic_records.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.coalesce(F.sha2("kafka_value", 256), F.lit("null"))).alias("digest"),
        F.first(F.coalesce(F.length("kafka_value"), F.lit(-1))).alias("size"))
    return per_offset.groupBy("topic", "kafka_partition").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("offsets"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("redelivered_offsets"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        (F.count(F.lit(1)) - F.count_distinct("digest", "size")).cast("bigint").alias("payload_repeats"))


def clock_skew_report(topic_records: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per topic and UTC recording day: messages, late ones, ones from the future, max lag."""
    from reelhouse.operators.dedup import keep_one_copy

    first = keep_one_copy(topic_records.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
                                               "recorded_at"),
                          ["topic", "kafka_partition", "kafka_offset"], newest=False)
    lag_us = F.unix_micros("recorded_at") - F.unix_micros("kafka_timestamp")
    lag_ms = F.when(lag_us >= 0, F.floor(lag_us / 1000)).otherwise(-F.floor(-lag_us / 1000)).cast("bigint")
    return first.groupBy("topic", F.to_date("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag_us > late_after_ms * 1000).cast("bigint").alias("late"),
        F.count_if(F.col("kafka_timestamp") > F.col("recorded_at")).cast("bigint").alias("ahead"),
        F.max(lag_ms).alias("max_lag_ms"))


def entity_activity_daily(entity_records: DataFrame) -> DataFrame:
    """Per entity type and UTC day: deduplicated messages, active entities and the busiest entity."""
    kept = latest_entity(entity_records.select(*ENTITY, "topic", "kafka_partition", "kafka_offset",
                                               "kafka_timestamp", "recorded_at"))
    per_entity = kept.groupBy("entity_type", F.to_date("kafka_timestamp").alias("day"), "entity_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_entity.groupBy("entity_type", "day").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("entities"),
        F.min_by("entity_id", F.struct((-F.col("n")).alias("neg_n"), F.col("entity_id"))).alias("busiest"),
        F.max("n").alias("busiest_messages"))


REGISTRY_SORTS = {
    "id": [("entity_id", False)],
    "last_activity": [("last_seen", True), ("entity_id", False)],
    "message_count": [("message_count", True), ("entity_id", False)],
}


def registry_page(known_entities: DataFrame, entity_type: str, sort_by: str = "id", limit: int = 100,
                  cursor: tuple | None = None) -> DataFrame:
    """One page of an entity type's registry, sorted by id, by latest activity or by message count
    (ties by id), after ``cursor`` (the sort values of the previous page's last row)."""
    from reelhouse.operators.reads import page

    rows = known_entities.where(F.col("entity_type") == entity_type)
    return page(rows, REGISTRY_SORTS[sort_by], limit, cursor, pos_col="rank")
