"""The archive: raw, entity and registry tables, run history and snapshots below one root.

Every table is a folder of plain Parquet files::

    <root>/topic_records/        raw rows, partitioned by topic and record_date
    <root>/entity_records/       entity rows, partitioned by entity_type and bucket
    <root>/known_entities/       the registry
    <root>/maintenance_history/  one row for each maintenance run
    <root>/snapshots/<name>/<table>/  snapshot copies; <root>/snapshot_list/ names them
    <root>/changes/              partitions and tables that maintenance runs wrote anew

A maintenance run never touches files that are there.  It writes what changes
to a new folder, and the :class:`Archive` goes on with the result.  To keep the
result, :meth:`Archive.save` it as an archive of its own; the folder of the old
one can then be removed, and what was erased is gone with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import fs
from reelhouse.tables import ENTITY_RECORDS_SCHEMA, KNOWN_ENTITIES_SCHEMA, TOPIC_RECORDS_SCHEMA

TABLE_SCHEMAS = {
    "topic_records": T.StructType([*TOPIC_RECORDS_SCHEMA.fields, T.StructField("record_date", T.DateType())]),
    "entity_records": ENTITY_RECORDS_SCHEMA,
    "known_entities": KNOWN_ENTITIES_SCHEMA,
}
PARTITIONS = {"topic_records": ["topic", "record_date"], "entity_records": ["entity_type", "bucket"], "known_entities": []}


def with_record_date(records: DataFrame) -> DataFrame:
    """Add the day of recording, which the raw table is partitioned by; rows without a time count for 1970-01-01."""
    return records.withColumn("record_date", F.coalesce(F.to_date("recorded_at"), F.lit("1970-01-01").cast("date")))


def write_table(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write rows of an archive table to a new folder, partitioned as the table is, and read them back."""
    keys = PARTITIONS[name]
    # Adaptive rebalancing splits a hot partition over tasks and merges small ones, so files are few and of even size.
    rows = rows.select(*TABLE_SCHEMAS[name].names).hint("rebalance", *keys)
    rows.write.partitionBy(*keys).parquet(folder)
    return open_table(rows.sparkSession, name, folder)


def copy_table(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write rows that were read from files of an archive table to a new folder, and read them back.

    Each of those files holds rows of one partition, so the copy has about as
    many files and needs no shuffle.
    """
    rows.select(*TABLE_SCHEMAS[name].names).write.partitionBy(*PARTITIONS[name]).parquet(folder)
    return open_table(rows.sparkSession, name, folder)


def open_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder).select(*TABLE_SCHEMAS[name].names)


class Archive:
    """The tables below an archive's root, as they stand after the maintenance runs made through this object."""

    TABLES = tuple(TABLE_SCHEMAS)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {name: open_table(spark, name, f"{self.root}/{name}")
                       for name in fs.list_names(spark, self.root) if name in TABLE_SCHEMAS}

    def read(self, name: str) -> DataFrame:
        """A table's rows in its declared schema (the raw table without its record_date column)."""
        return self.tables[name].drop("record_date") if name == "topic_records" else self.tables[name]

    def new_folder(self, purpose: str) -> str:
        return f"{self.root}/changes/{purpose}-{uuid.uuid4().hex[:12]}"

    def replace(self, name: str, rows: DataFrame) -> None:
        """Go on with ``rows`` as the whole table, once they are written."""
        self.tables[name] = write_table(rows, name, self.new_folder(name))

    def import_tables(self, **tables: DataFrame) -> Archive:
        """Write the first rows of tables that the archive doesn't hold yet."""
        for name, rows in tables.items():
            rows = with_record_date(rows) if name == "topic_records" else rows
            self.tables[name] = write_table(rows, name, f"{self.root}/{name}")
        return self

    def save(self, root: str) -> Archive:
        """Write the tables as they stand to a new archive below ``root``."""
        return Archive(self.spark, root).import_tables(**{name: self.read(name) for name in self.tables})
