"""Archive table schemas and readers.

The archive holds the raw table ``topic_records`` (every recorded message of
every topic), the entity table ``entity_records`` (one row per message and
routed entity), the registry ``known_entities``, the broker feed
``inbound_messages`` and four small configuration tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.sources import fs

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))

INBOUND_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("kafka_key", T.StringType()),
    T.StructField("kafka_value", T.BinaryType()),
    T.StructField("headers", HEADERS_TYPE),
])

TOPIC_RECORDS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("kafka_key", T.StringType()),
    T.StructField("kafka_value", T.BinaryType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("message_type", T.StringType()),
])

ENTITY_RECORDS_SCHEMA = T.StructType([
    T.StructField("entity_type", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
    *TOPIC_RECORDS_SCHEMA.fields,
])

KNOWN_ENTITIES_SCHEMA = T.StructType([
    T.StructField("entity_type", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("message_count", T.LongType()),
    T.StructField("source_topics", T.ArrayType(T.StringType())),
    T.StructField("last_message_type", T.StringType()),
])

# Column order of the raw and entity tables as written by the recorder.
RAW_COLUMNS = [f.name for f in TOPIC_RECORDS_SCHEMA.fields]
ENTITY_COLUMNS = [f.name for f in ENTITY_RECORDS_SCHEMA.fields]
REGISTRY_COLUMNS = [f.name for f in KNOWN_ENTITIES_SCHEMA.fields]

SCHEMAS = {
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "entity_records": ENTITY_RECORDS_SCHEMA,
    "inbound_messages": INBOUND_SCHEMA,
    "known_entities": KNOWN_ENTITIES_SCHEMA,
}

# Offset-dedup keys: one stored message per key (copies differ in recorded_at).
RAW_MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
ENTITY_MESSAGE_KEY = ["entity_type", "entity_id", "topic", "kafka_partition", "kafka_offset"]

# Replay orders.
RAW_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
ENTITY_ORDER = ["kafka_timestamp", "recorded_at", "topic", "kafka_partition", "kafka_offset"]


def table_path(root: str, name: str) -> str:
    """Path of a table below an archive root: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one archive table by name from an archive root folder."""
    return spark.read.parquet(table_path(root, name))


def read_inbound_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the broker feed ``inbound_messages`` below ``root`` as a stream.

    The file source tracks which files it has consumed in the query's
    checkpoint, which plays the role of committed broker offsets.  The table is
    a folder of files that may grow, or a single file.
    """
    reader = spark.readStream.schema(INBOUND_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, "inbound_messages")
    if fs.is_folder(spark, path):
        return reader.parquet(path)
    # A stream only reads folders, so a single file is picked out of the one it is in.
    return reader.option("pathGlobFilter", "inbound_messages.parquet").parquet(root)
