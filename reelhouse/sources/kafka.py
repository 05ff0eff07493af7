"""Kafka edges: the broker as a stream source for the recorder, and replays as a Kafka sink.

The Kafka connector is not bundled; with it on the class path,
``read_topics`` returns a stream with the columns of ``inbound_messages`` and
``sink_frame`` projects replay rows to the columns the Kafka sink writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.headers import header_text


def from_kafka_rows(raw: DataFrame) -> DataFrame:
    """Kafka source rows (key/value binary, headers with binary values) as feed rows."""
    headers = F.transform(F.col("headers"), lambda h: F.struct(h["key"].alias("key"),
                                                               header_text(h["value"]).alias("value")))
    return raw.select("topic", F.col("partition").cast("int").alias("kafka_partition"),
                      F.col("offset").cast("bigint").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_timestamp"), F.col("key").cast("string").alias("kafka_key"),
                      F.col("value").alias("kafka_value"), headers.alias("headers"))


def read_topics(spark: SparkSession, bootstrap: str, topics: list[str], starting: str = "earliest",
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream the given topics with headers, from ``earliest``, ``latest`` or an ISO instant.

    The query's checkpoint holds the consumed offsets and wins over the start position on restart.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics)).option("includeHeaders", "true"))
    if starting in ("earliest", "latest"):
        reader = reader.option("startingOffsets", starting)
    else:
        import datetime as dt

        ms = int(dt.datetime.fromisoformat(starting.replace("Z", "+00:00")).timestamp() * 1000)
        reader = reader.option("startingTimestamp", str(ms))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka_rows(reader.load())


def sink_frame(replayed: DataFrame) -> DataFrame:
    """Replay rows (target_topic, target_partition, kafka_key, value, headers) in Kafka sink columns."""
    headers = F.transform(F.col("headers"), lambda h: F.struct(h["key"].alias("key"),
                                                               h["value"].cast("binary").alias("value")))
    cols = [F.col("target_topic").alias("topic"), F.col("kafka_key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"), headers.alias("headers")]
    if "target_partition" in replayed.columns:
        cols.append(F.col("target_partition").alias("partition"))
    return replayed.select(*cols)
