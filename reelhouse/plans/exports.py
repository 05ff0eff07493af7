"""Exports, schema drift and ad-hoc SQL over the archive tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.operators import reads
from reelhouse.operators.dedup import keep_one_copy, latest_entity
from reelhouse.operators.masking import mask_ids
from reelhouse.sources import exports as X
from reelhouse.sources.scans import schema_drift
from reelhouse.tables import read_table

ALERT_RANGE = ("2026-02-10T00:00:00Z", "2026-02-17T00:00:00Z")


def export_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated alert and reboot events of devices alerting in a week, exported to Parquet."""
    session.configure(spark)
    devices = read_table(spark, root, "entity_records").where(F.col("entity_type") == "device")
    in_range = reads.time_range(devices, *ALERT_RANGE)
    ids = in_range.where(F.col("message_type") == "alert").select("entity_type", "entity_id").distinct()
    rows = latest_entity(in_range.where(F.col("message_type").isin("alert", "reboot"))
                         .join(ids, on=["entity_type", "entity_id"], how="left_semi"))
    folder = session.new_folder(spark, "export-parquet")
    X.write_parquet(X.export_rows(rows), f"{folder}/events").write.mode("errorifexists").json(f"{folder}/report")
    return spark.read.parquet(f"{folder}/events")


EXPORT_PARQUET_SQL = """
WITH d AS (
  SELECT * FROM entity_records WHERE entity_type = 'device'
    AND kafka_timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-17 00:00:00+00'
), ids AS (SELECT DISTINCT entity_id FROM d WHERE message_type = 'alert'),
kept AS (
  SELECT * FROM d WHERE message_type IN ('alert', 'reboot') AND entity_id IN (SELECT entity_id FROM ids)
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                             ORDER BY recorded_at DESC) = 1
)
SELECT entity_id, topic, kafka_partition, kafka_offset, kafka_timestamp, recorded_at, message_type, kafka_key,
       rtrim(replace(replace(to_base64(kafka_value), '+', '-'), '/', '_'), '=') AS value_b64
FROM kept
"""


def export_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated events of customers with a profile, exported as newline-delimited JSON."""
    session.configure(spark)
    customers = read_table(spark, root, "entity_records").where(F.col("entity_type") == "customer")
    ids = customers.where(F.col("message_type") == "profile").select("entity_id").distinct()
    chosen = customers.join(ids, on="entity_id", how="left_semi")
    rows = keep_one_copy(chosen, ["entity_id", "topic", "kafka_partition", "kafka_offset"])
    folder = session.new_folder(spark, "export-ndjson")
    out = X.ndjson_rows(rows)
    X.write_ndjson(out, folder)
    return spark.read.schema(out.schema).json(folder)


EXPORT_NDJSON_SQL = """
WITH ids AS (SELECT DISTINCT entity_id FROM entity_records WHERE entity_type = 'customer' AND message_type = 'profile'),
kept AS (
  SELECT * FROM entity_records WHERE entity_type = 'customer' AND entity_id IN (SELECT entity_id FROM ids)
  QUALIFY row_number() OVER (PARTITION BY entity_id, topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
)
SELECT entity_id, topic, kafka_partition AS partition, kafka_offset AS "offset",
       strftime(kafka_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN microsecond(kafka_timestamp) % 1000000 = 0 THEN ''
              WHEN microsecond(kafka_timestamp) % 1000 = 0
                THEN '.' || lpad(((microsecond(kafka_timestamp) % 1000000) // 1000)::VARCHAR, 3, '0')
              ELSE '.' || lpad((microsecond(kafka_timestamp) % 1000000)::VARCHAR, 6, '0') END || 'Z' AS timestamp,
       kafka_key AS key, rtrim(replace(replace(to_base64(kafka_value), '+', '-'), '/', '_'), '=') AS value
FROM kept
"""


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns that differ between the raw table's declared schema and the entity table's files."""
    session.configure(spark)
    declared = read_table(spark, root, "topic_records").schema
    found = spark.read.option("mergeSchema", "true").parquet(f"{root}/entity_records.parquet").schema
    return spark.createDataFrame(schema_drift(declared, found), "column_name string, side string")


@dataclass
class AdhocResult:
    """Rows of an ad-hoc query (at most ``max_rows``), whether more existed, and the result columns."""

    rows: DataFrame
    truncated: bool
    columns: list


def run_sql(spark: SparkSession, root: str, sql: str, max_rows: int = 10_000,
            tables=("topic_records", "entity_records", "known_entities")) -> AdhocResult:
    """Run user SQL over the archive tables registered as temporary views.

    Only ``max_rows + 1`` rows are taken, so the truncation check never runs
    the full result to the driver.
    """
    session.configure(spark)
    for t in tables:
        read_table(spark, root, t).createOrReplaceTempView(t)
    result = spark.sql(sql)
    probe = result.limit(max_rows + 1)
    truncated = probe.count() > max_rows
    columns = [(f.name, f.dataType.simpleString()) for f in result.schema.fields]
    return AdhocResult(result.limit(max_rows), truncated, columns)


BUSIEST_ENTITIES_SQL = """
SELECT entity_type, entity_id, message_count
FROM known_entities
ORDER BY message_count DESC, entity_type, entity_id
"""


def adhoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """Registered entities by message count, capped at 100 rows, with a truncated flag and the result's column types."""
    res = run_sql(spark, root, BUSIEST_ENTITIES_SQL, max_rows=100)
    types = F.create_map(*[F.lit(part) for column in res.columns for part in column])
    return res.rows.withColumn("truncated", F.lit(res.truncated)).withColumn("column_types", types)


def anonymised_copy(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw archive with customer and user ids masked wherever they stand, for use as test data.

    The copy is written as a table and returned.  Messages whose payload is no
    JSON are also written, masked but for the payload, to a quarantine beside
    it, as nobody can tell which ids such a payload holds.
    """
    session.configure(spark)
    people = read_table(spark, root, "entity_records").where(F.col("entity_type").isin("customer", "user"))
    masked = mask_ids(read_table(spark, root, "topic_records"), people.select(F.col("entity_id").alias("id")), "anon_", "salt-7")
    folder = session.new_folder(spark, "anonymised")
    masked.write.parquet(f"{folder}/all")
    rows = spark.read.parquet(f"{folder}/all")
    rows.where("unreadable").drop("value", "unreadable").write.parquet(f"{folder}/quarantine")
    return rows.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at", "kafka_key", "value", "headers",
                       "message_type")
