"""Replay reads over the raw and entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.functions import payload as P
from reelhouse.functions import predicates as PR
from reelhouse.operators import reads
from reelhouse.operators.dedup import distinct_payloads, latest_entity, latest_raw
from reelhouse.operators.sequencing import positions
from reelhouse.tables import ENTITY_ORDER, RAW_ORDER, read_table

_DEDUP_RAW = """
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1"""
_DEDUP_ENTITY = """
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                             ORDER BY recorded_at DESC) = 1"""


def _raw(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "topic_records")


def _entity(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "entity_records")


def replay_topic(spark: SparkSession, root: str) -> DataFrame:
    """Orders topic between 2026-02-10 and 2026-02-20, deduplicated, in replay order with a sequence number."""
    df = reads.time_range(reads.envelope_filter(_raw(spark, root), topic="shop.orders"),
                          "2026-02-10T00:00:00Z", "2026-02-20T00:00:00Z")
    kept = latest_raw(df)
    ranked = positions(kept, ["topic"], RAW_ORDER, "seq", start=1)
    return ranked.select("seq", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at",
                         "kafka_key", "kafka_value", "headers", "message_type")


REPLAY_TOPIC_SQL = f"""
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'shop.orders'
    AND kafka_timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-20 00:00:00+00'
  {_DEDUP_RAW}
)
SELECT row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset)::BIGINT AS seq,
       kafka_partition, kafka_offset, kafka_timestamp, recorded_at, kafka_key, kafka_value, headers, message_type
FROM kept
"""


def replay_topic_page(spark: SparkSession, root: str) -> DataFrame:
    """Newest-first page of 100 clickstream messages before a cursor, with has-more and next cursor."""
    kept = latest_raw(reads.envelope_filter(_raw(spark, root), topic="web.clickstream"))
    page = reads.keyset_page(kept, RAW_ORDER, 100, ("2026-02-20T12:00:00Z", 0, 0), descending=True)
    w = Window.partitionBy(F.lit(1))
    tail = F.max_by(F.struct(*[F.col(c) for c in RAW_ORDER]), F.col("page_pos")).over(w)
    return page.select(
        F.col("page_pos").cast("int").alias("page_pos"), "kafka_partition", "kafka_offset", "kafka_timestamp",
        "message_type", "has_more",
        tail["kafka_timestamp"].alias("next_ts"), tail["kafka_partition"].alias("next_partition"),
        tail["kafka_offset"].alias("next_offset"))


REPLAY_TOPIC_PAGE_SQL = f"""
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'web.clickstream' {_DEDUP_RAW}
), q AS (
  SELECT * FROM kept
  WHERE (kafka_timestamp, kafka_partition, kafka_offset) < (TIMESTAMPTZ '2026-02-20 12:00:00+00', 0, 0)
), numbered AS (
  SELECT row_number() OVER (ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS page_pos, *
  FROM q
), page AS (SELECT * FROM numbered WHERE page_pos <= 100)
SELECT page_pos::INTEGER AS page_pos, kafka_partition, kafka_offset, kafka_timestamp, message_type,
       (SELECT count(*) FROM q) > 100 AS has_more,
       (SELECT kafka_timestamp FROM page ORDER BY page_pos DESC LIMIT 1) AS next_ts,
       (SELECT kafka_partition FROM page ORDER BY page_pos DESC LIMIT 1) AS next_partition,
       (SELECT kafka_offset FROM page ORDER BY page_pos DESC LIMIT 1) AS next_offset
FROM page
"""


def replay_entity(spark: SparkSession, root: str) -> DataFrame:
    """Every order's deduplicated history across topics, in entity order with positions."""
    kept = latest_entity(_entity(spark, root).where(F.col("entity_type") == "order"))
    ranked = positions(kept, ["entity_type", "entity_id"], ENTITY_ORDER, "pos", start=1)
    return ranked.select("entity_id", "pos", "topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
                         "recorded_at", "message_type", "kafka_value")


REPLAY_ENTITY_SQL = f"""
WITH kept AS (SELECT * FROM entity_records WHERE entity_type = 'order' {_DEDUP_ENTITY})
SELECT entity_id,
       row_number() OVER (PARTITION BY entity_id ORDER BY kafka_timestamp, recorded_at, topic, kafka_partition,
                          kafka_offset)::BIGINT AS pos,
       topic, kafka_partition, kafka_offset, kafka_timestamp, recorded_at, message_type, kafka_value
FROM kept
"""


def replay_entity_page(spark: SparkSession, root: str) -> DataFrame:
    """Newest-first page of 50 alerts and reboots of the hot device before a cursor."""
    df = _entity(spark, root).where((F.col("entity_type") == "device") & (F.col("entity_id") == "dev-7f3a9c21"))
    kept = latest_entity(reads.envelope_filter(df, message_types=["alert", "reboot"]))
    cursor = ("2026-02-25T00:00:00Z", "2026-02-25T00:00:00Z", "", 0, 0)
    page = reads.keyset_page(kept, ENTITY_ORDER, 50, cursor, descending=True)
    return page.select(F.col("page_pos").cast("int").alias("page_pos"), "topic", "kafka_partition", "kafka_offset",
                       "kafka_timestamp", "recorded_at", "message_type", "has_more")


REPLAY_ENTITY_PAGE_SQL = f"""
WITH kept AS (
  SELECT * FROM entity_records
  WHERE entity_type = 'device' AND entity_id = 'dev-7f3a9c21' AND message_type IN ('alert', 'reboot')
  {_DEDUP_ENTITY}
), q AS (
  SELECT * FROM kept WHERE (kafka_timestamp, recorded_at, topic, kafka_partition, kafka_offset)
      < (TIMESTAMPTZ '2026-02-25 00:00:00+00', TIMESTAMPTZ '2026-02-25 00:00:00+00', '', 0, 0)
), numbered AS (
  SELECT row_number() OVER (ORDER BY kafka_timestamp DESC, recorded_at DESC, topic DESC, kafka_partition DESC,
                            kafka_offset DESC) AS page_pos, * FROM q
)
SELECT page_pos::INTEGER AS page_pos, topic, kafka_partition, kafka_offset, kafka_timestamp, recorded_at,
       message_type, (SELECT count(*) FROM q) > 50 AS has_more
FROM numbered WHERE page_pos <= 50
"""


def replay_dedup_value(spark: SparkSession, root: str) -> DataFrame:
    """Payments replay keeping one copy per distinct payload, hiding producer retries."""
    df = reads.envelope_filter(_raw(spark, root), topic="shop.payments")
    kept = distinct_payloads(df)
    ranked = positions(kept, ["topic"], RAW_ORDER, "seq", start=1)
    return ranked.select("seq", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at", "kafka_value")


REPLAY_DEDUP_VALUE_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'shop.payments'
  QUALIFY row_number() OVER (PARTITION BY kafka_value
                             ORDER BY recorded_at DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset)::BIGINT AS seq,
       kafka_partition, kafka_offset, kafka_timestamp, recorded_at, kafka_value
FROM kept
"""


def replay_ingestion_order(spark: SparkSession, root: str) -> DataFrame:
    """Every stored copy of each order's events in ingestion order (no dedup), for audits."""
    df = _entity(spark, root).where(F.col("entity_type") == "order")
    order = ["recorded_at", "kafka_timestamp", "topic", "kafka_partition", "kafka_offset"]
    ranked = positions(df, ["entity_type", "entity_id"], order, "pos", start=1)
    return ranked.select("entity_id", "pos", "recorded_at", "kafka_timestamp", "topic", "kafka_partition",
                         "kafka_offset")


REPLAY_INGESTION_ORDER_SQL = """
SELECT entity_id,
       row_number() OVER (PARTITION BY entity_id ORDER BY recorded_at, kafka_timestamp, topic, kafka_partition,
                          kafka_offset)::BIGINT AS pos,
       recorded_at, kafka_timestamp, topic, kafka_partition, kafka_offset
FROM entity_records WHERE entity_type = 'order'
"""


def last_n(spark: SparkSession, root: str) -> DataFrame:
    """Last five events of every device, oldest first."""
    kept = latest_entity(_entity(spark, root).where(F.col("entity_type") == "device")
                         .select("entity_type", "entity_id", "topic", "kafka_partition", "kafka_offset",
                                 "kafka_timestamp", "recorded_at", "message_type"))
    tail = reads.last_n(kept, ["entity_type", "entity_id"], ENTITY_ORDER, 5)
    return tail.select("entity_id", "pos", "topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
                       "message_type")


LAST_N_SQL = f"""
WITH kept AS (SELECT * FROM entity_records WHERE entity_type = 'device' {_DEDUP_ENTITY}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY kafka_timestamp DESC, recorded_at DESC, topic DESC,
                               kafka_partition DESC, kafka_offset DESC) AS back
  FROM kept
)
SELECT entity_id, (count(*) OVER (PARTITION BY entity_id) - back + 1)::INTEGER AS pos,
       topic, kafka_partition, kafka_offset, kafka_timestamp, message_type
FROM r WHERE back <= 5
"""


def batch_replay(spark: SparkSession, root: str) -> DataFrame:
    """Full deduplicated histories of every order that received a chargeback."""
    orders = _entity(spark, root).where(F.col("entity_type") == "order")
    ids = orders.where(F.col("message_type") == "chargeback").select("entity_type", "entity_id").distinct()
    chosen = orders.join(ids, on=["entity_type", "entity_id"], how="left_semi")
    kept = latest_entity(chosen.select("entity_type", "entity_id", "topic", "kafka_partition", "kafka_offset",
                                       "kafka_timestamp", "recorded_at", "message_type"))
    ranked = positions(kept, ["entity_type", "entity_id"], ENTITY_ORDER, "pos", start=1)
    return ranked.select("entity_id", "pos", "topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
                         "message_type")


BATCH_REPLAY_SQL = f"""
WITH ids AS (SELECT DISTINCT entity_id FROM entity_records WHERE entity_type = 'order' AND message_type = 'chargeback'),
kept AS (
  SELECT * FROM entity_records WHERE entity_type = 'order' AND entity_id IN (SELECT entity_id FROM ids)
  {_DEDUP_ENTITY}
)
SELECT entity_id,
       row_number() OVER (PARTITION BY entity_id ORDER BY kafka_timestamp, recorded_at, topic, kafka_partition,
                          kafka_offset)::BIGINT AS pos,
       topic, kafka_partition, kafka_offset, kafka_timestamp, message_type
FROM kept
"""


def tail_peek(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest telemetry messages, a few from the end of each partition, payload as text."""
    n = 20
    kept = latest_raw(reads.envelope_filter(_raw(spark, root), topic="iot.telemetry")
                      .select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at",
                              "kafka_key", "kafka_value"))
    partitions = kept.select(F.count_distinct("kafka_partition")).first()[0]
    cands = reads.tail_candidates(kept, n, partitions)
    order = [F.col("kafka_timestamp").desc(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc()]
    top = cands.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "kafka_partition", "kafka_offset", "kafka_timestamp", "kafka_key",
                         P.value_text("kafka_value").alias("value_text"),
                         P.value_encoding("kafka_value").alias("value_encoding"))


TAIL_PEEK_SQL = f"""
WITH kept AS (SELECT * FROM topic_records WHERE topic = 'iot.telemetry' {_DEDUP_RAW}),
p AS (SELECT count(DISTINCT kafka_partition) AS n FROM kept),
c AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset DESC) <= (SELECT ceil(20 / n) FROM p)
), r AS (
  SELECT row_number() OVER (ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS rank, * FROM c
)
SELECT rank::INTEGER AS rank, kafka_partition, kafka_offset, kafka_timestamp, kafka_key,
  CASE WHEN kafka_value IS NULL THEN NULL WHEN try(decode(kafka_value)) IS NOT NULL THEN decode(kafka_value)
       ELSE to_base64(kafka_value) END AS value_text,
  CASE WHEN kafka_value IS NULL THEN NULL WHEN try(decode(kafka_value)) IS NOT NULL THEN 'utf8'
       ELSE 'base64' END AS value_encoding
FROM r WHERE rank <= 20
"""


# Drop an order when it is cancelled, or when it is large and carries a note.
DROP_ORDERS = PR.any_of(
    PR.leaf("$.status", "EQ", "cancelled"),
    PR.all_of(PR.leaf("$.amount", "GT", 300), PR.negate(PR.leaf("$.note", "IS_NULL"))),
)


def predicate_filter(spark: SparkSession, root: str) -> DataFrame:
    """Orders left after dropping those matching a predicate tree over payload fields."""
    kept = latest_raw(reads.envelope_filter(_raw(spark, root), topic="shop.orders"))
    return kept.where(~DROP_ORDERS.column()).select("kafka_partition", "kafka_offset", "kafka_timestamp",
                                                     "message_type")


PREDICATE_FILTER_SQL = f"""
WITH kept AS (
  SELECT *, try(json(decode(kafka_value))) AS j FROM topic_records WHERE topic = 'shop.orders' {_DEDUP_RAW}
), f AS (
  SELECT *, json_extract_string(j, '$.status') AS status,
         CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.amount')::DOUBLE
              WHEN json_type(j, '$.amount') = 'VARCHAR' THEN try_cast(json_extract_string(j, '$.amount') AS DOUBLE)
         END AS amount,
         json_extract_string(j, '$.note') AS note
  FROM kept
)
SELECT kafka_partition, kafka_offset, kafka_timestamp, message_type FROM f
WHERE NOT (coalesce(status = 'cancelled', false) OR (coalesce(amount > 300, false) AND note IS NOT NULL))
"""
