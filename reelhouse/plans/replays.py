"""Replays to other topics and the message transforms applied on the way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.functions import headers as H
from reelhouse.functions import jsondoc as J
from reelhouse.functions import predicates as PR
from reelhouse.functions.payload import json_text, value_text
from reelhouse.operators import pacing as PC
from reelhouse.operators import patterns as PT
from reelhouse.operators import reads
from reelhouse.operators import replay as RP
from reelhouse.operators import transforms as T
from reelhouse.operators.dedup import latest_entity, latest_raw
from reelhouse.tables import ENTITY_ORDER, RAW_ORDER, read_table

REPLAY_AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
RANGE = ("2026-02-10T00:00:00Z", "2026-02-12T00:00:00Z")


def replay_input(spark: SparkSession, root: str, topic: str, time_range=None) -> DataFrame:
    """A topic's deduplicated messages (optionally within an inclusive time range)."""
    session.configure(spark)
    df = reads.envelope_filter(read_table(spark, root, "topic_records"), topic=topic)
    if time_range:
        df = reads.time_range(df, *time_range)
    return latest_raw(df)


def _sink_folder(spark: SparkSession, name: str) -> str:
    return session.new_folder(spark, name)


def replay_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Orders of two days replayed to a target topic: masked ids, provenance headers, partitions, schedule.

    The produced rows are written to a Parquet folder standing in for the
    target topic (a Kafka sink takes the same columns), with a progress report
    beside them; the rows written are returned.
    """
    df = replay_input(spark, root, "shop.orders", RANGE)
    df = T.run(df, [T.MaskHash("$.customer.id", "cus_", "salt-7")])
    df = df.withColumn("headers", RP.provenance_headers("replay-0001", REPLAY_AT))
    df = RP.send_schedule(df, RAW_ORDER, 2)
    out = df.select(
        RP.target_topic({"shop.orders": "orders.replay"}, "replay.default").alias("target_topic"),
        RP.target_partition("MODULO", 3).alias("target_partition"),
        "kafka_key", "value", "headers", "kafka_timestamp", "emit_offset_ms")
    folder = _sink_folder(spark, "replay-orders")
    out.write.mode("errorifexists").parquet(folder + "/messages")
    sent = spark.read.parquet(folder + "/messages")
    RP.progress(sent).write.mode("errorifexists").parquet(folder + "/progress")
    return sent


def replay_metadata_headers(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders stamped with provenance headers replacing existing ones."""
    df = replay_input(spark, root, "shop.orders", RANGE)
    return df.select("kafka_partition", "kafka_offset", RP.provenance_headers("replay-0001", REPLAY_AT).alias("headers"))


def replay_schedule(spark: SparkSession, root: str) -> DataFrame:
    """When each replayed order would be sent at four times speed."""
    df = replay_input(spark, root, "shop.orders", RANGE)
    return RP.send_schedule(df, RAW_ORDER, 4).select("kafka_partition", "kafka_offset", "kafka_timestamp",
                                                      "emit_offset_ms")


REPLAY_SCHEDULE_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'shop.orders'
    AND kafka_timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-12 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
), d AS (
  SELECT *, (epoch_us(kafka_timestamp) // 1000) - lag((epoch_us(kafka_timestamp) // 1000))
              OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS gap
  FROM kept
)
SELECT kafka_partition, kafka_offset, kafka_timestamp,
       sum(CASE WHEN gap > 0 THEN gap // 4 ELSE 0 END)
         OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING)::BIGINT
         AS emit_offset_ms
FROM d
"""


def replay_partition_check(spark: SparkSession, root: str) -> DataFrame:
    """Target partitions under each strategy and whether a preserve replay fits eight partitions."""
    df = replay_input(spark, root, "shop.orders", RANGE)
    fits = RP.preserve_fits(df, 8).scalar()
    return df.select(
        "kafka_partition", "kafka_offset",
        RP.target_partition("DEFAULT").alias("default_partition"),
        RP.target_partition("PRESERVE").alias("preserve_partition"),
        RP.target_partition("MODULO", 8).alias("modulo_partition"), fits.alias("preserve_ok"))


REPLAY_PARTITION_CHECK_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'shop.orders'
    AND kafka_timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-12 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
)
SELECT kafka_partition, kafka_offset, NULL::INTEGER AS default_partition, kafka_partition AS preserve_partition,
       (kafka_partition % 8)::INTEGER AS modulo_partition, (SELECT max(kafka_partition) < 8 FROM kept) AS preserve_ok
FROM kept
"""


def replay_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress of a two-topic replay: messages sent, errors and last timestamp per target."""
    mapping = {"shop.orders": "orders.replay", "shop.payments": "payments.replay"}
    parts = [replay_input(spark, root, t, RANGE) for t in mapping]
    df = parts[0].unionByName(parts[1])
    sent = df.select(RP.target_topic(mapping).alias("target_topic"), "kafka_timestamp")
    return RP.progress(sent)


REPLAY_PROGRESS_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic IN ('shop.orders', 'shop.payments')
    AND kafka_timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-12 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
)
SELECT CASE topic WHEN 'shop.orders' THEN 'orders.replay' ELSE 'payments.replay' END AS target_topic,
       count(*)::BIGINT AS sent, 0::BIGINT AS errors, max(kafka_timestamp) AS last_ts
FROM kept GROUP BY ALL
"""


def legacy_restamp(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders restamped so the first lands at the replay start, gaps kept."""
    df = replay_input(spark, root, "shop.orders", RANGE)
    return RP.restamp(df, RAW_ORDER, REPLAY_AT).select("kafka_partition", "kafka_offset", "new_ts")


LEGACY_RESTAMP_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'shop.orders'
    AND kafka_timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-12 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
)
SELECT kafka_partition, kafka_offset,
       kafka_timestamp + (TIMESTAMPTZ '2026-04-01 00:00:00+00'
         - (SELECT kafka_timestamp FROM kept ORDER BY kafka_timestamp, kafka_partition, kafka_offset LIMIT 1)) AS new_ts
FROM kept
"""


def field_substitution(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders with a literal currency and a fresh unique order id per message."""
    df = replay_input(spark, root, "shop.orders", RANGE)
    df = T.begin(df)
    doc = F.col("_doc")
    doc = J.set_path(doc, "$.currency", J.to_variant("XTS"))
    doc = F.when(J.has(doc, "$.orderId"), J.set_path(doc, "$.orderId", T.string_variant(F.uuid()))).otherwise(doc)
    return T.finish(df.withColumn("_doc", doc)).select("kafka_partition", "kafka_offset", "value")


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return replay_input(spark, root, "shop.orders")


def transform_field_edits(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders with set, copy, rename, delete and redact edits applied in order."""
    steps = [T.SetConstant("$.source", "replay"), T.CopyField("$.orderId", "$.ref"),
             T.RenameField("$.note", "comment"), T.DeleteField("$.items"), T.Redact("$.shipping.address.zip")]
    return T.run(_orders(spark, root), steps).select("kafka_partition", "kafka_offset", "value")


def transform_mask_hash(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders with the customer id pseudonymised by a salted SHA-256 hash."""
    steps = [T.MaskHash("$.customer.id", "cus_", "salt-7")]
    return T.run(_orders(spark, root), steps).select("kafka_partition", "kafka_offset", "value")


def transform_template_key(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders with a templated label and keys rewritten three ways."""
    df = T.begin(_orders(spark, root))
    tmpl = "${value.orderId}/${value.status}"
    df = T.apply_steps(df.withColumn("_orig_doc", F.col("_doc")), [T.Template("$.label", tmpl)])
    c = {k: F.col(k) for k in T.WORKING}
    c["_doc"] = F.col("_orig_doc")
    templated = T.RemapKey(tmpl, "v2:").cols(c, T.Context())["kafka_key"]
    from_value = T.KeyFromValue("$.customer.id").cols(c, T.Context())["kafka_key"]
    nulled = T.NullKey().cols(c, T.Context())["kafka_key"]
    return T.finish(df).select("kafka_partition", "kafka_offset", "value", templated.alias("key_templated"),
                               from_value.alias("key_from_value"), nulled.alias("key_nulled"))


def transform_flatten_merge(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders with the shipping address flattened into its parent and a patch merged in."""
    steps = [T.FlattenField("$.shipping.address", "addr_"),
             T.MergePatch({"meta": {"replayed": True}, "note": None})]
    return T.run(_orders(spark, root), steps).select("kafka_partition", "kafka_offset", "value")


def transform_headers(spark: SparkSession, root: str) -> DataFrame:
    """Replayed clicks with a replay header added if absent, hop headers removed and the session copied."""
    df = T.begin(replay_input(spark, root, "web.clickstream"))
    df = T.apply_steps(df, [T.AddHeader("x-replay", "yes", if_absent=True), T.RemoveHeader("x-hop")])
    first = F.get(F.map_entries(F.col("_doc")), 0)["value"]
    session_text = F.try_variant_get(first, "$.session", "string")
    h = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:string>>"))
    headers = F.when(session_text.isNotNull(), H.headers_put(h, "x-session", session_text)).otherwise(h)
    return df.select("kafka_partition", "kafka_offset", headers.alias("headers"))


def transform_time_steps(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders with timestamps shifted, frozen, and gap-compressed by a factor of sixty."""
    df = T.begin(_orders(spark, root))
    shifted = T.apply_steps(df, [T.TimeShift("ALL", 3_600_000)]).select(
        "kafka_partition", "kafka_offset", F.col("kafka_timestamp").alias("shifted_ts"),
        F.col("recorded_at").alias("shifted_recorded"))
    frozen = T.TimeFreeze("timestamp", REPLAY_AT).cols({"kafka_timestamp": F.col("kafka_timestamp")},
                                                       T.Context())["kafka_timestamp"]
    compressed = RP.compressed_offsets(df, RAW_ORDER, 60).select(
        F.col("kafka_partition").alias("_p"), F.col("kafka_offset").alias("_o"), "compressed_offset_ms",
        frozen.alias("frozen_ts"))
    out = shifted.join(compressed, (shifted["kafka_partition"] == compressed["_p"])
                       & (shifted["kafka_offset"] == compressed["_o"]))
    return out.select("kafka_partition", "kafka_offset", "shifted_ts", "shifted_recorded", "frozen_ts",
                      "compressed_offset_ms")


TRANSFORM_TIME_STEPS_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'shop.orders'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
), f AS (SELECT kafka_timestamp AS t0 FROM kept ORDER BY kafka_timestamp, kafka_partition, kafka_offset LIMIT 1)
SELECT kafka_partition, kafka_offset, kafka_timestamp + INTERVAL 1 HOUR AS shifted_ts,
       recorded_at + INTERVAL 1 HOUR AS shifted_recorded, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS frozen_ts,
       floor((epoch_us(kafka_timestamp) - epoch_us(t0)) / 1000.0 / 60 + 0.5)::BIGINT AS compressed_offset_ms
FROM kept, f
"""


def transform_fan_out_redirect(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders redirected to a templated topic and fanned out to two targets."""
    df = T.begin(_orders(spark, root))
    df = T.apply_steps(df, [T.RedirectTopic("replay.${topic}"), T.FanOut(["replay.shop.orders", "audit.copy"])])
    return df.select("kafka_partition", "kafka_offset", F.col("topic").alias("target_topic"), "kafka_key",
                     "kafka_value")


TRANSFORM_FAN_OUT_REDIRECT_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'shop.orders'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
)
SELECT kafka_partition, kafka_offset, t.target_topic, kafka_key, kafka_value
FROM kept, (VALUES ('replay.shop.orders'), ('audit.copy')) t(target_topic)
"""


def transform_conditional(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders: refunds dropped, cancelled ones flagged, notes dropped otherwise, big ones tagged."""
    steps = [
        T.FilterDrop(PR.leaf("$.status", "EQ", "refunded")),
        T.Conditional(PR.leaf("$.status", "EQ", "cancelled"), [T.SetConstant("$.flag", "void")],
                      [T.DeleteField("$.note")]),
        T.Guarded(PR.leaf("$.amount", "GT", 100), T.SetConstant("$.tier_hint", "high")),
    ]
    return T.run(_orders(spark, root), steps).select("kafka_partition", "kafka_offset", "value")


def transform_coalesce_computed(spark: SparkSession, root: str) -> DataFrame:
    """Replayed orders with a city filled from the first present source and computed replay fields."""
    steps = [T.CoalesceFields(["$.shipping.address.city", "$.customer.tier"], "$.city", "unknown"),
             T.AddComputed("$.replay_seq", "REPLAY_SEQUENCE"),
             T.AddComputed("$.replayed_at_ms", "NOW_EPOCH_MS")]
    out = T.run(_orders(spark, root), steps, T.Context(now=REPLAY_AT), order_cols=RAW_ORDER)
    return out.select("kafka_partition", "kafka_offset", "value")


def gap_transform(spark: SparkSession, root: str) -> DataFrame:
    """The hot device's telemetry replay with pauses longer than ten minutes trimmed to ten minutes."""
    df = replay_input(spark, root, "iot.telemetry").where(F.col("kafka_key") == "dev-7f3a9c21")
    cap = 600_000
    out = RP.edited_gaps(df, RAW_ORDER, F.col("gap_ms") > cap, F.lit(cap))
    return out.select("kafka_partition", "kafka_offset", "gap_ms", "edited_gap_ms", "emit_offset_ms")


GAP_TRANSFORM_SQL = """
WITH kept AS (
  SELECT * FROM topic_records WHERE topic = 'iot.telemetry' AND kafka_key = 'dev-7f3a9c21'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
), g AS (
  SELECT *, coalesce((epoch_us(kafka_timestamp) // 1000) - lag((epoch_us(kafka_timestamp) // 1000))
                     OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset), 0) AS gap_ms FROM kept
)
SELECT kafka_partition, kafka_offset, gap_ms::BIGINT AS gap_ms,
       (CASE WHEN gap_ms > 600000 THEN 600000 ELSE gap_ms END)::BIGINT AS edited_gap_ms,
       sum(CASE WHEN gap_ms > 600000 THEN 600000 ELSE gap_ms END)
         OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING)::BIGINT
         AS emit_offset_ms
FROM g
"""


def _is(path: str, value: str):
    return PR.leaf(path, "EQ", value)


# Cancelled orders are voided, or dropped if they never were paid; new ones go live.  The audit sees no customers.
ORDER_RULES = [
    T.Conditional(_is("$.status", "cancelled"),
                  [T.Conditional(_is("$.cancellation.reason", "payment_failed"), [T.FilterDrop()], [T.FanOut(["orders.void", "orders.audit"])])],
                  [T.Guarded(_is("$.status", "created"), T.FanOut(["orders.live", "orders.audit"]))]),
    T.Guarded(_is("$.topic", "orders.audit"), T.DeleteField("$.customer")),
    T.Guarded(_is("$.topic", "shop.orders"), T.FilterDrop(_is("$.status", "packed"))),
]


def replay_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """All orders replayed to the topics that rules choose, with drops, copies and edits by target.

    The messages are written to a folder with a part for each target topic,
    which stands in for the topics, and the rows written are returned.
    """
    df = T.apply_steps(T.begin(_orders(spark, root)), ORDER_RULES)
    out = df.select(F.col("topic").alias("target_topic"), "kafka_partition", "kafka_offset", "kafka_key",
                    F.coalesce(J.to_text(F.col("_doc")), value_text("kafka_value")).alias("value"))
    folder = _sink_folder(spark, "replay-by-rules")
    out.write.partitionBy("target_topic").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder).select(out.columns)


def replay_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Every fixture paced for a demo: suspensions at double speed, a short lead to the first score, no long stop after
    the second market set, and a second more after the last score."""
    session.configure(spark)
    rows = latest_entity(read_table(spark, root, "entity_records").where("entity_type = 'fixture'"))
    suspended = json_text("kafka_value", "$.marketSet.suspended")
    rows = rows.withColumn("suspended", suspended).drop("kafka_value", "headers")
    seqs = PT.Sequences.build(rows, ["entity_type", "entity_id"], ENTITY_ORDER, F.col("message_type"))
    seqs = PC.with_anchors(seqs, {
        "stop": PC.Anchor(F.col("suspended") == "true"),
        "go": PC.Anchor(F.col("suspended") == "false", after="stop"),
        "first_score": PC.Anchor(F.col("name") == "score"),
        "second_market": PC.Anchor(F.col("name") == "marketSet", 2),
        "last_score": PC.Anchor(F.col("name") == "score", -1),
    })
    gap = F.col("gap_ms")
    out = PC.paced(seqs, [
        (PC.within("stop", "go", 60_000), F.floor(gap / 2)),
        (PC.before("first_score"), F.lit(5000)),
        (PC.after("second_market") & (gap >= 60_000), F.lit(0)),
        (PC.after("last_score"), gap + 1000),
    ])
    return out.select("entity_id", "topic", "kafka_partition", "kafka_offset", "gap_ms", "edited_gap_ms", "emit_offset_ms")
