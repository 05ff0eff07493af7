"""Exports of deduplicated entity events to Parquet or newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.instants import iso_instant
from reelhouse.functions.payload import base64url


def export_rows(events: DataFrame) -> DataFrame:
    """Export form of entity events: envelope columns plus the payload as URL-safe base64."""
    return events.select("entity_id", "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at",
                         "message_type", "kafka_key", base64url("kafka_value").alias("value_b64"))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a Parquet folder; returns a one-row report of rows and entities exported."""
    rows.write.mode("errorifexists").parquet(path)
    written = rows.sparkSession.read.parquet(path)
    return written.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("entity_id").alias("entities"))


def ndjson_rows(events: DataFrame) -> DataFrame:
    """One object per event: entity_id, topic, partition, offset, timestamp (ISO), key, value (base64url)."""
    return events.select("entity_id", "topic", F.col("kafka_partition").alias("partition"),
                         F.col("kafka_offset").alias("offset"), iso_instant("kafka_timestamp").alias("timestamp"),
                         F.col("kafka_key").alias("key"), base64url("kafka_value").alias("value"))


def write_ndjson(rows: DataFrame, path: str) -> None:
    """Newline-delimited JSON files, null members written as JSON null."""
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
