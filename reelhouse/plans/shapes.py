"""State folds and response shapes over entity histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.functions import payload as P
from reelhouse.operators import folds, shapes
from reelhouse.operators.dedup import latest_entity, latest_raw
from reelhouse.tables import ENTITY_ORDER, read_table

ENTITY = ["entity_type", "entity_id"]
_KEPT_COLS = ["entity_type", "entity_id", "topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
              "recorded_at", "message_type", "kafka_value"]
_KEPT_SQL = """kept AS (
  SELECT * FROM entity_records WHERE entity_type = '{etype}'
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                             ORDER BY recorded_at DESC) = 1
)"""


def _kept(spark: SparkSession, root: str, entity_type: str, cols=None) -> DataFrame:
    session.configure(spark)
    df = read_table(spark, root, "entity_records").where(F.col("entity_type") == entity_type)
    return latest_entity(df.select(*(cols or _KEPT_COLS)))


def entity_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every customer, folded from its history as JSON merge patches."""
    out = folds.merge_patch_state(_kept(spark, root, "customer"), ENTITY, ENTITY_ORDER)
    return out.select("entity_id", "state", "as_of", "event_count")


def state_last_value(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the last payload in event order that parses as JSON."""
    out = folds.last_value_state(_kept(spark, root, "device"), ENTITY, ENTITY_ORDER)
    return out.select("entity_id", "state", "as_of", "event_count")


def state_last_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the last payload of each topic merged in order of the topics' first appearance."""
    out = folds.last_per_topic_state(_kept(spark, root, "order"), ENTITY, ENTITY_ORDER)
    return out.select("entity_id", "state", "as_of", "event_count")


def entity_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per customer event: changed top-level fields against the running state and their prior values."""
    out = folds.diffs(_kept(spark, root, "customer"), ENTITY, ENTITY_ORDER)
    return out.select("entity_id", "pos", "kafka_timestamp", "changed", "before")


def entity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Event counts of every fixture in UTC buckets sized by the fixture's time span."""
    out = shapes.timeline(_kept(spark, root, "fixture"), ENTITY)
    return out.select("entity_id", "granularity", "bucket_start", "events", "topics", "types")


ENTITY_TIMELINE_SQL = "WITH " + _KEPT_SQL.format(etype="fixture") + """,
g AS (
  SELECT entity_id,
    CASE WHEN max(kafka_timestamp) - min(kafka_timestamp) < INTERVAL 1 HOUR THEN 'minute'
         WHEN max(kafka_timestamp) - min(kafka_timestamp) < INTERVAL 7 DAY THEN 'hour' ELSE 'day' END AS granularity
  FROM kept GROUP BY entity_id
)
SELECT k.entity_id, g.granularity, date_trunc(g.granularity, k.kafka_timestamp) AS bucket_start,
       count(*)::BIGINT AS events, list_sort(list(DISTINCT k.topic)) AS topics,
       list_sort(list(DISTINCT k.message_type)) AS types
FROM kept k JOIN g USING (entity_id) GROUP BY ALL
"""


def entity_portrait(spark: SparkSession, root: str) -> DataFrame:
    """One-row portrait of every order: counts, first/last seen, per-topic counts, three newest events."""
    out = shapes.portrait(_kept(spark, root, "order"), ENTITY, ENTITY_ORDER)
    return out.select("entity_id", "events", "first_seen", "last_seen", "per_topic", "last3")


ENTITY_PORTRAIT_SQL = "WITH " + _KEPT_SQL.format(etype="order") + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY kafka_timestamp DESC, recorded_at DESC, topic DESC,
                               kafka_partition DESC, kafka_offset DESC) AS back FROM kept
), t AS (SELECT entity_id, topic, count(*)::BIGINT AS n FROM kept GROUP BY ALL)
SELECT entity_id, count(*)::BIGINT AS events, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
  (SELECT map_from_entries(list({'k': topic, 'v': n})) FROM t WHERE t.entity_id = r.entity_id) AS per_topic,
  list({'topic': topic, 'kafka_partition': kafka_partition, 'kafka_offset': kafka_offset,
        'kafka_timestamp': kafka_timestamp, 'message_type': message_type} ORDER BY back) FILTER (WHERE back <= 3)
    AS last3
FROM r GROUP BY entity_id
"""


def group_by_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Hourly telemetry counts of the twelve busiest keys, the rest folded into 'other'."""
    session.configure(spark)
    df = latest_raw(read_table(spark, root, "topic_records").where(F.col("topic") == "iot.telemetry")
                    .select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at",
                            "kafka_key"))
    key = F.when(F.col("kafka_key").isNull() | F.col("kafka_key").rlike("^\\s*$"), F.lit("(none)")).otherwise(
        F.col("kafka_key"))
    return shapes.top_keys_timeline(df, key, 12)


GROUP_BY_TIMELINE_SQL = r"""
WITH kept AS (
  SELECT *, CASE WHEN kafka_key IS NULL OR regexp_full_match(kafka_key, '\s*') THEN '(none)' ELSE kafka_key END AS k
  FROM topic_records WHERE topic = 'iot.telemetry'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
), top AS (SELECT k FROM kept GROUP BY k ORDER BY count(*) DESC, k LIMIT 12)
SELECT CASE WHEN k IN (SELECT k FROM top) THEN k ELSE 'other' END AS group_key,
       date_trunc('hour', kafka_timestamp) AS hour, count(*)::BIGINT AS events
FROM kept GROUP BY ALL
"""


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time from each user event to the user's next event."""
    kept = _kept(spark, root, "user", ["entity_type", "entity_id", "topic", "kafka_partition", "kafka_offset",
                                       "kafka_timestamp", "recorded_at", "message_type"])
    out = shapes.event_gaps(kept, ENTITY, ENTITY_ORDER)
    return out.select("entity_id", "pos", "kafka_timestamp", "message_type", "gap_ms")


EVENT_GAPS_SQL = "WITH " + _KEPT_SQL.format(etype="user") + """
SELECT entity_id,
  row_number() OVER w::BIGINT AS pos, kafka_timestamp, message_type,
  (epoch_us(lead(kafka_timestamp) OVER w) - epoch_us(kafka_timestamp)) // 1000 AS gap_ms
FROM kept
WINDOW w AS (PARTITION BY entity_id ORDER BY kafka_timestamp, recorded_at, topic, kafka_partition, kafka_offset)
"""


def numeric_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of telemetry temperatures with a count of messages lacking one."""
    session.configure(spark)
    df = latest_raw(read_table(spark, root, "topic_records").where(F.col("topic") == "iot.telemetry")
                    .select("topic", "kafka_partition", "kafka_offset", "recorded_at", "kafka_value"))
    return shapes.equal_width_histogram(df, P.json_number("kafka_value", "$.reading.temp"), 10)


NUMERIC_HISTOGRAM_SQL = """
WITH kept AS (
  SELECT *, try(json(decode(kafka_value))) AS j FROM topic_records WHERE topic = 'iot.telemetry'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
), v AS (
  SELECT CASE WHEN json_type(j, '$.reading.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract(j, '$.reading.temp')::DOUBLE END AS v FROM kept
), s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10 AS w FROM v),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((v - s.lo) / s.w), 9) END::INTEGER AS bin, count(*) AS c
  FROM v, s WHERE v IS NOT NULL GROUP BY ALL
)
SELECT g.bin::INTEGER AS bin, s.lo + g.bin * s.w AS bin_lo, s.lo + g.bin * s.w + s.w AS bin_hi,
       coalesce(b.c, 0)::BIGINT AS count
FROM s, range(10) g(bin) LEFT JOIN b ON b.bin = g.bin
UNION ALL
SELECT NULL, NULL, NULL, count(*) FILTER (WHERE v IS NULL)::BIGINT FROM v
"""


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per order: times of key statuses across topics and hours between creation, payment, shipment, delivery."""
    kept = _kept(spark, root, "order")
    status = P.json_text("kafka_value", "$.status")
    outcome = P.json_text("kafka_value", "$.payment.outcome")
    on_orders = F.col("topic") == "shop.orders"

    def first_with(cond):
        return F.min(F.when(cond, F.col("kafka_timestamp")))

    order = F.struct(*[F.col(c) for c in ENTITY_ORDER])
    agg = kept.groupBy(*ENTITY).agg(
        first_with(on_orders & (status == "created")).alias("created_at"),
        first_with(on_orders & (status == "paid")).alias("paid_at"),
        first_with((F.col("topic") == "shop.payments") & (outcome == "captured")).alias("captured_at"),
        first_with(on_orders & (status == "shipped")).alias("shipped_at"),
        first_with(on_orders & (status == "delivered")).alias("delivered_at"),
        F.max_by(F.when(on_orders & status.isNotNull(), status),
                 F.when(on_orders & status.isNotNull(), order)).alias("final_status"))

    def hours(later):
        return ((F.unix_micros(later) - F.unix_micros("created_at")) / F.lit(3_600_000_000.0))

    return agg.select("entity_id", "created_at", "paid_at", "captured_at", "shipped_at", "delivered_at",
                      "final_status", hours("paid_at").alias("hours_to_pay"),
                      hours("shipped_at").alias("hours_to_ship"), hours("delivered_at").alias("hours_to_deliver"))


ORDER_LIFECYCLE_DURATIONS_SQL = "WITH " + _KEPT_SQL.format(etype="order") + """,
j AS (
  SELECT *, try(json(decode(kafka_value))) AS js,
         json_extract_string(try(json(decode(kafka_value))), '$.status') AS status,
         json_extract_string(try(json(decode(kafka_value))), '$.payment.outcome') AS outcome
  FROM kept
), a AS (
  SELECT entity_id,
    min(kafka_timestamp) FILTER (WHERE topic = 'shop.orders' AND status = 'created') AS created_at,
    min(kafka_timestamp) FILTER (WHERE topic = 'shop.orders' AND status = 'paid') AS paid_at,
    min(kafka_timestamp) FILTER (WHERE topic = 'shop.payments' AND outcome = 'captured') AS captured_at,
    min(kafka_timestamp) FILTER (WHERE topic = 'shop.orders' AND status = 'shipped') AS shipped_at,
    min(kafka_timestamp) FILTER (WHERE topic = 'shop.orders' AND status = 'delivered') AS delivered_at,
    arg_max(status, (kafka_timestamp, recorded_at, topic, kafka_partition, kafka_offset))
      FILTER (WHERE topic = 'shop.orders' AND status IS NOT NULL) AS final_status
  FROM j GROUP BY entity_id
)
SELECT *, (epoch_us(paid_at) - epoch_us(created_at)) / 3600000000.0 AS hours_to_pay,
          (epoch_us(shipped_at) - epoch_us(created_at)) / 3600000000.0 AS hours_to_ship,
          (epoch_us(delivered_at) - epoch_us(created_at)) / 3600000000.0 AS hours_to_deliver
FROM a
"""


SESSION_GAP_MS = 30 * 60 * 1000


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per user: sessions cut where the pause to the previous event exceeds thirty minutes.

    Session numbers are a running count of session starts along each user's
    history (block scans), so a busy user is never gathered into one task.
    """
    from reelhouse.operators.sequencing import neighbour, running_count

    kept = _kept(spark, root, "user", ["entity_type", "entity_id", "topic", "kafka_partition", "kafka_offset",
                                       "kafka_timestamp", "recorded_at", "message_type"])
    gaps = shapes.event_gaps(kept, ENTITY, ENTITY_ORDER)
    prev = neighbour(gaps, ENTITY, "pos", ["gap_ms"], -1, "prev_")
    starts = F.col("prev_gap_ms").isNull() | (F.col("prev_gap_ms") > SESSION_GAP_MS)
    numbered = running_count(prev, ENTITY, "pos", starts, "session")
    return numbered.groupBy("entity_id", "session").agg(
        F.min("kafka_timestamp").alias("started_at"), F.max("kafka_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("events"), F.min("pos").alias("first_pos"))


USER_SESSIONS_SQL = "WITH " + _KEPT_SQL.format(etype="user") + """,
g AS (
  SELECT entity_id, kafka_timestamp,
         row_number() OVER w AS pos,
         epoch_us(kafka_timestamp) - epoch_us(lag(kafka_timestamp) OVER w) AS gap_us
  FROM kept
  WINDOW w AS (PARTITION BY entity_id ORDER BY kafka_timestamp, recorded_at, topic, kafka_partition, kafka_offset)
), s AS (
  SELECT *, sum(CASE WHEN gap_us IS NULL OR gap_us // 1000 > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY entity_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT entity_id, session, min(kafka_timestamp) AS started_at, max(kafka_timestamp) AS ended_at,
       count(*) AS events, min(pos) AS first_pos
FROM s GROUP BY entity_id, session
"""
