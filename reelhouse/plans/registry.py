"""Registry and statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.operators import links
from reelhouse.operators import registry as reg
from reelhouse.tables import read_table


def entity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: deduplicated count, first/last message time, per-topic counts and registry times."""
    session.configure(spark)
    return reg.entity_stats(read_table(spark, root, "entity_records"), read_table(spark, root, "known_entities"))


ENTITY_STATS_SQL = """
WITH kept AS (
  SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                             ORDER BY recorded_at DESC) = 1
), per_topic AS (
  SELECT entity_type, entity_id, topic, count(*) AS n, min(kafka_timestamp) AS lo, max(kafka_timestamp) AS hi
  FROM kept GROUP BY ALL
), stats AS (
  SELECT entity_type, entity_id, sum(n)::BIGINT AS messages, min(lo) AS first_message, max(hi) AS last_message,
         map_from_entries(list({'k': topic, 'v': n::BIGINT})) AS per_topic
  FROM per_topic GROUP BY ALL
), reg AS (
  SELECT DISTINCT ON (entity_type, entity_id) entity_type, entity_id, first_seen, last_seen FROM known_entities
)
SELECT s.entity_type, s.entity_id, messages, first_message, last_message, per_topic,
       r.first_seen AS registry_first_seen, r.last_seen AS registry_last_seen
FROM stats s LEFT JOIN reg r USING (entity_type, entity_id)
"""


def _raw(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "topic_records")


def _entity(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "entity_records")


def topic_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: stored rows, distinct messages, payload bytes, partitions and time range."""
    return reg.topic_stats(_raw(spark, root))


TOPIC_STATS_SQL = """
SELECT topic, count(*)::BIGINT AS rows, count(DISTINCT (kafka_partition, kafka_offset))::BIGINT AS messages,
       sum(coalesce(octet_length(kafka_value), 0))::BIGINT AS payload_bytes,
       count(DISTINCT kafka_partition)::BIGINT AS partitions,
       min(kafka_timestamp) AS first_ts, max(kafka_timestamp) AS last_ts
FROM topic_records GROUP BY topic
"""


def bucket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Storage skew of the entity table: rows, entities, share and top entity per bucket."""
    return reg.bucket_stats(_entity(spark, root))


BUCKET_STATS_SQL = """
WITH e AS (SELECT entity_type, bucket, entity_id, count(*) AS n FROM entity_records GROUP BY ALL),
b AS (
  SELECT entity_type, bucket, sum(n)::BIGINT AS rows, count(*)::BIGINT AS entities,
         arg_min(entity_id, (-n, entity_id)) AS top_entity
  FROM e GROUP BY ALL
)
SELECT entity_type, bucket, rows, entities, rows / sum(rows) OVER (PARTITION BY entity_type) AS share, top_entity
FROM b
"""


def list_entities(spark: SparkSession, root: str) -> DataFrame:
    """First registry page of users by latest activity, ties by id, with has-more."""
    session.configure(spark)
    users = read_table(spark, root, "known_entities").where(F.col("entity_type") == "user")
    order = [F.col("last_seen").desc(), F.col("entity_id").asc()]
    top = users.orderBy(*order).limit(101)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    more = F.max("rank").over(Window.partitionBy(F.lit(1))) > 100
    return numbered.withColumn("has_more", more).where(F.col("rank") <= 100).select(
        "rank", "entity_id", "last_seen", "message_count", "has_more")


LIST_ENTITIES_SQL = """
WITH u AS (SELECT * FROM known_entities WHERE entity_type = 'user'),
r AS (SELECT row_number() OVER (ORDER BY last_seen DESC, entity_id) AS rank, * FROM u)
SELECT rank::INTEGER AS rank, entity_id, last_seen, message_count, (SELECT count(*) FROM u) > 100 AS has_more
FROM r WHERE rank <= 100
"""


def search_entities(spark: SparkSession, root: str) -> DataFrame:
    """Registered customers whose id contains a text, ignoring case, wildcards taken literally."""
    session.configure(spark)
    needle = "c00000000"
    reg_df = read_table(spark, root, "known_entities").where(F.col("entity_type") == "customer")
    hits = reg_df.where(F.lower("entity_id").contains(needle.lower()))
    return hits.select("entity_id", "first_seen", "last_seen").orderBy("entity_id")


SEARCH_ENTITIES_SQL = """
SELECT entity_id, first_seen, last_seen FROM known_entities
WHERE entity_type = 'customer' AND contains(lower(entity_id), 'c00000000') ORDER BY entity_id
"""


def rebuild_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry recomputed from the entity table, stored first/last seen only widening."""
    session.configure(spark)
    return reg.rebuild_registry(_entity(spark, root), read_table(spark, root, "known_entities"))


REBUILD_REGISTRY_SQL = """
WITH kept AS (
  SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                             ORDER BY recorded_at DESC) = 1
), agg AS (
  SELECT entity_type, entity_id, min(recorded_at) AS lo, max(recorded_at) AS hi, count(*)::BIGINT AS message_count,
         list_sort(list(DISTINCT topic)) AS source_topics,
         arg_max(message_type, (kafka_timestamp, recorded_at, topic, kafka_partition, kafka_offset)) AS last_message_type
  FROM kept GROUP BY ALL
), reg AS (SELECT DISTINCT ON (entity_type, entity_id) * FROM known_entities)
SELECT a.entity_type, a.entity_id, least(a.lo, r.first_seen) AS first_seen, greatest(a.hi, r.last_seen) AS last_seen,
       a.message_count, a.source_topics, a.last_message_type
FROM agg a LEFT JOIN reg r USING (entity_type, entity_id)
UNION ALL
SELECT * FROM known_entities k
WHERE NOT EXISTS (SELECT 1 FROM agg a WHERE a.entity_type = k.entity_type AND a.entity_id = k.entity_id)
"""


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: re-delivered offsets, extra copies and payload repeats."""
    return reg.duplicate_delivery_report(_raw(spark, root))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH o AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS copies, any_value(kafka_value) AS v
  FROM topic_records GROUP BY ALL
)
SELECT topic, kafka_partition, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS offsets,
       count(*) FILTER (WHERE copies > 1)::BIGINT AS redelivered_offsets,
       (sum(copies) - count(*))::BIGINT AS extra_copies,
       (count(*) - count(DISTINCT coalesce(hex(v), 'null')))::BIGINT AS payload_repeats
FROM o GROUP BY ALL
"""


def clock_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and recording day: late and future-stamped messages and the largest lag."""
    return reg.clock_skew_report(_raw(spark, root))


CLOCK_SKEW_REPORT_SQL = """
WITH f AS (
  SELECT * FROM topic_records
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at) = 1
), l AS (SELECT *, epoch_us(recorded_at) - epoch_us(kafka_timestamp) AS lag_us FROM f)
SELECT topic, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE lag_us > 3600000000)::BIGINT AS late,
       count(*) FILTER (WHERE kafka_timestamp > recorded_at)::BIGINT AS ahead,
       max(CASE WHEN lag_us >= 0 THEN lag_us // 1000 ELSE -((-lag_us) // 1000) END)::BIGINT AS max_lag_ms
FROM l GROUP BY ALL
"""


def entity_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per entity type and day: deduplicated messages, active entities and the busiest entity."""
    return reg.entity_activity_daily(_entity(spark, root))


ENTITY_ACTIVITY_DAILY_SQL = """
WITH kept AS (
  SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                             ORDER BY recorded_at DESC) = 1
), e AS (
  SELECT entity_type, CAST(kafka_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, entity_id, count(*) AS n
  FROM kept GROUP BY ALL
)
SELECT entity_type, day, sum(n)::BIGINT AS messages, count(*)::BIGINT AS entities,
       arg_min(entity_id, (-n, entity_id)) AS busiest, max(n)::BIGINT AS busiest_messages
FROM e GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: ranges of offsets missing between stored offsets, to find lost deliveries.

    Distinct stored offsets are ranked per (topic, partition) and each is
    joined to the next one; a difference above one is a gap.
    """
    from reelhouse.operators.sequencing import neighbour, positions

    session.configure(spark)
    offsets = _raw(spark, root).select("topic", "kafka_partition", "kafka_offset").distinct()
    ranked = positions(offsets, ["topic", "kafka_partition"], ["kafka_offset"], "_p")
    nxt = neighbour(ranked, ["topic", "kafka_partition"], "_p", ["kafka_offset"], 1, "next_")
    gaps = nxt.where(F.col("next_kafka_offset") - F.col("kafka_offset") > 1)
    return gaps.select("topic", "kafka_partition", (F.col("kafka_offset") + 1).alias("gap_from"),
                       F.col("next_kafka_offset").alias("gap_to"),
                       (F.col("next_kafka_offset") - F.col("kafka_offset") - 1).alias("missing"))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM topic_records),
n AS (
  SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt FROM o
)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_from, nxt AS gap_to, nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt - kafka_offset > 1
"""


def registry_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: the registry's count and times against the deduplicated entity table.

    status is 'not_registered' (rows but no registry entry), 'no_records'
    (registry entry but no rows), 'count_differs' or 'ok'.  One aggregation of
    the entity table and one full outer join with the registry.
    """
    from reelhouse.operators.dedup import latest_entity

    session.configure(spark)
    kept = latest_entity(_entity(spark, root).select("entity_type", "entity_id", "topic", "kafka_partition",
                                                     "kafka_offset", "recorded_at"))
    actual = kept.groupBy("entity_type", "entity_id").agg(
        F.count(F.lit(1)).alias("actual_count"), F.max("recorded_at").alias("actual_last_recorded"))
    reg_df = read_table(spark, root, "known_entities").dropDuplicates(["entity_type", "entity_id"]).select(
        "entity_type", "entity_id", F.col("message_count").alias("registry_count"),
        F.col("last_seen").alias("registry_last_seen"))
    both = actual.join(reg_df, on=["entity_type", "entity_id"], how="full")
    status = (F.when(F.col("registry_count").isNull(), F.lit("not_registered"))
              .when(F.col("actual_count").isNull(), F.lit("no_records"))
              .when(F.col("registry_count") != F.col("actual_count"), F.lit("count_differs"))
              .otherwise(F.lit("ok")))
    return both.select("entity_type", "entity_id", "registry_count", "actual_count", "registry_last_seen",
                       "actual_last_recorded", status.alias("status"))


REGISTRY_DRIFT_SQL = """
WITH kept AS (
  SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                             ORDER BY recorded_at DESC) = 1
), a AS (
  SELECT entity_type, entity_id, count(*)::BIGINT AS actual_count, max(recorded_at) AS actual_last_recorded
  FROM kept GROUP BY ALL
), r AS (
  SELECT DISTINCT ON (entity_type, entity_id) entity_type, entity_id, message_count AS registry_count,
         last_seen AS registry_last_seen FROM known_entities
)
SELECT coalesce(a.entity_type, r.entity_type) AS entity_type, coalesce(a.entity_id, r.entity_id) AS entity_id,
       r.registry_count, a.actual_count, r.registry_last_seen, a.actual_last_recorded,
       CASE WHEN r.registry_count IS NULL THEN 'not_registered' WHEN a.actual_count IS NULL THEN 'no_records'
            WHEN r.registry_count <> a.actual_count THEN 'count_differs' ELSE 'ok' END AS status
FROM a FULL OUTER JOIN r ON a.entity_type = r.entity_type AND a.entity_id = r.entity_id
"""


def linked_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every entity with the group of all entities that shared messages connect it to, for complete erasures and exports."""
    session.configure(spark)
    return links.linked_entities(read_table(spark, root, "entity_records"))
