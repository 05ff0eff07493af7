"""Maintenance jobs over an :class:`~reelhouse.sources.archive.Archive`.

A job that deletes rows writes the partitions that lose some anew and leaves
all others where they are.  Only report rows reach the driver.  Every run adds
a row to the maintenance history.
"""

from __future__ import annotations

import datetime as dt
import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import fs
from reelhouse.sources.archive import PARTITIONS, TABLE_SCHEMAS, Archive, copy_table, open_table, write_table

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Rows that a task of a compaction sorts at once, unless one partition has more.
TASK_ROWS = 1 << 19

HISTORY_COLUMNS = ("run_no int, kind string, status string, rows_affected bigint, started_at timestamp, "
                   "completed_at timestamp")
SNAPSHOT_COLUMNS = "name string, created_at timestamp, size_bytes bigint"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _ts(value) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value


def _log(archive: Archive, name: str, columns: str) -> DataFrame:
    """A small table that jobs add rows to, empty before the first."""
    folder = f"{archive.root}/{name}"
    if not fs.list_names(archive.spark, folder):
        return archive.spark.createDataFrame([], columns)
    return archive.spark.read.schema(columns).parquet(folder)


def _record_run(archive: Archive, kind: str, rows_affected: int, started: dt.datetime) -> None:
    row = (history(archive).count() + 1, kind, "completed", int(rows_affected), started, _now())
    archive.spark.createDataFrame([row], HISTORY_COLUMNS).coalesce(1).write.mode("append").parquet(
        f"{archive.root}/maintenance_history")


def history(archive: Archive) -> DataFrame:
    """The maintenance runs in order."""
    return _log(archive, "maintenance_history", HISTORY_COLUMNS).orderBy("run_no")


def delete_rows(archive: Archive, name: str, gone: Column, rows: DataFrame | None = None) -> DataFrame:
    """Take the rows where ``gone`` holds out of a table and return how many each partition lost.

    ``rows`` may be the table's rows with more columns, for ``gone`` to use.
    The partitions that lose rows are joined, not listed in a filter, so their
    number doesn't matter, and Spark skips all other partitions in the rewrite.
    """
    keys, folder = PARTITIONS[name], archive.new_folder(name)
    table = archive.tables[name]
    rows = table if rows is None else rows
    rows.where(gone).groupBy(*keys).agg(F.count("*").alias("deleted")).write.parquet(f"{folder}/partitions")
    lost = archive.spark.read.parquet(f"{folder}/partitions").where("deleted > 0")
    left = rows.join(lost, keys, "left_semi").where(~F.coalesce(gone, F.lit(False)))
    archive.tables[name] = table.join(lost, keys, "left_anti").select(*table.columns).unionByName(
        write_table(left, name, f"{folder}/rows"))
    return lost


def _total(lost: DataFrame) -> int:
    return lost.agg(F.sum("deleted")).first()[0] or 0


def _older(column: str, group: str, days: dict[str, int], as_of: dt.datetime) -> Column:
    """Whether a row's time lies further back than the days its group is kept for."""
    if not days:
        return F.lit(False)
    cutoffs = F.create_map(*(F.lit(v) for name, n in days.items() for v in (name, as_of - dt.timedelta(days=n))))
    return F.col(group).isin(list(days)) & (F.col(column) < cutoffs[F.col(group)])


def retention_general(archive: Archive, topic_configs: DataFrame, as_of) -> DataFrame:
    """Delete raw rows older than each topic's retention; report deleted and remaining per topic.

    Topics without configuration, with no retention or in ``entity_only``
    mode keep everything.
    """
    started = _now()
    days = {r["topic"]: r["retention_days"] for r in topic_configs.collect()
            if r["retention_days"] is not None and r["mode"] != "entity_only"}
    lost = delete_rows(archive, "topic_records", _older("recorded_at", "topic", days, _ts(as_of)))
    _record_run(archive, "retention", _total(lost), started)
    kept = archive.tables["topic_records"].groupBy("topic").agg(F.lit(0).cast("long").alias("deleted"), F.count("*").alias("remaining"))
    gone = lost.select("topic", "deleted", F.lit(0).cast("long").alias("remaining"))
    return kept.unionByName(gone).groupBy("topic").agg(F.sum("deleted").alias("deleted"), F.sum("remaining").alias("remaining"))


def truncate_topic(archive: Archive, topic: str, before=None) -> DataFrame:
    """Delete every raw row of ``topic``, or with ``before`` only rows recorded before that instant."""
    started = _now()
    gone = F.col("topic") == topic
    if before is not None:
        gone &= F.col("recorded_at") < F.lit(_ts(before)).cast("timestamp")
    deleted = _total(delete_rows(archive, "topic_records", gone))
    _record_run(archive, "truncate", deleted, started)
    return archive.spark.createDataFrame([(topic, deleted)], "topic string, deleted bigint")


def retention_entity(archive: Archive, entity_type_configs: DataFrame, as_of) -> DataFrame:
    """Delete entity rows and registry rows older than each entity type's retention."""
    started = _now()
    days = {r["entity_type"]: r["retention_days"] for r in entity_type_configs.collect()}
    limits = {name: n for name, n in days.items() if n is not None}
    lost = delete_rows(archive, "entity_records", _older("recorded_at", "entity_type", limits, _ts(as_of)))
    registry = archive.tables["known_entities"]
    old = F.coalesce(_older("last_seen", "entity_type", limits, _ts(as_of)), F.lit(False))
    archive.replace("known_entities", registry.where(~old))
    _record_run(archive, "retention_entity", _total(lost), started)
    report = entity_type_configs.select("entity_type")
    for column, counts in {
        "deleted_rows": lost.groupBy("entity_type").agg(F.sum("deleted").alias("n")),
        "remaining_rows": archive.tables["entity_records"].groupBy("entity_type").agg(F.count("*").alias("n")),
        "deleted_registry": registry.where(old).groupBy("entity_type").agg(F.count("*").alias("n")),
        "remaining_registry": archive.tables["known_entities"].groupBy("entity_type").agg(F.count("*").alias("n")),
    }.items():
        report = report.join(counts.withColumnRenamed("n", column), "entity_type", "left")
    return report.na.fill(0)


def erase_entity(archive: Archive, entity_type: str, entity_id: str, include_raw: bool = False) -> DataFrame:
    """Remove one entity (exact id) from the entity table and the registry.

    Raw rows are kept unless ``include_raw``: then the raw copies of the
    entity's messages (same topic, partition and offset) are removed too.
    """
    started = _now()
    match = (F.col("entity_type") == entity_type) & (F.col("entity_id") == entity_id)
    raw_rows = 0
    if include_raw:
        message = ["topic", "kafka_partition", "kafka_offset"]
        theirs = archive.tables["entity_records"].where(match).select(*message, F.lit(True).alias("_theirs")).distinct()
        raw_rows = _total(delete_rows(archive, "topic_records", F.col("_theirs"),
                                      archive.tables["topic_records"].join(theirs, message, "left")))
    entity_rows = _total(delete_rows(archive, "entity_records", match))
    registry = archive.tables["known_entities"]
    registry_rows = registry.where(match).count()
    archive.replace("known_entities", registry.where(~match))
    _record_run(archive, "erasure", entity_rows + registry_rows + raw_rows, started)
    return archive.spark.createDataFrame([(entity_rows, registry_rows, entity_rows + registry_rows)],
                                         "entity_rows bigint, registry_rows bigint, total bigint")


def compact(archive: Archive, name: str, order: list[str], target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a table into files of about ``target_bytes``, each sorted by ``order`` within its partition.

    A partition below the target becomes one file.  Neighbours share
    a task until they fill ``TASK_ROWS``, so that no two large ones are sorted at once.  Larger partitions are
    cut into ranges of ``order``, one task each.
    """
    started = _now()
    table, keys, folder = archive.tables[name], PARTITIONS[name], archive.new_folder(name)
    held = {unquote(file.rsplit("/", 1)[0]) for file in table.inputFiles()}
    size, rows = sum(fs.size_bytes(archive.spark, f) for f in held), table.count()
    files = F.ceil(F.count("*") * F.lit(size / max(rows, 1) / target_bytes))
    beyond = table.groupBy(*keys).agg(files.alias("files")).where("files > 1").collect()
    large = F.broadcast(archive.spark.createDataFrame(
        beyond, T.StructType([*table.select(*keys).schema, T.StructField("files", T.LongType())])))
    tasks = max(1, math.ceil(rows / TASK_ROWS), math.ceil(size / target_bytes))
    parts = [table.join(large, keys, "left_anti").repartitionByRange(tasks, *keys)]
    if beyond:
        ranges = sum(row["files"] for row in beyond)
        parts.append(table.join(large, keys, "left_semi").repartitionByRange(ranges, *keys, *order))
    for part in parts:
        part.sortWithinPartitions(*keys, *order).write.mode("append").partitionBy(*keys).parquet(folder)
    archive.tables[name] = open_table(archive.spark, name, folder)
    _record_run(archive, "compaction", archive.tables[name].count(), started)
    return archive.read(name)


def compact_entity_table(archive: Archive, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the entity table into large files sorted by entity and time."""
    return compact(archive, "entity_records", ["entity_id", "kafka_timestamp", "recorded_at"], target_bytes)


def compact_raw_table(archive: Archive, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the raw table into large files sorted by replay order."""
    return compact(archive, "topic_records", ["kafka_timestamp", "kafka_partition", "kafka_offset"], target_bytes)


def create_snapshot(archive: Archive, name: str, tables=None) -> DataFrame:
    """Copy archive tables under ``snapshots/<name>`` and list the snapshot with its size."""
    created, base = _now(), f"{archive.root}/snapshots/{name}"
    copied = [(name, table, copy_table(archive.tables[table], table, f"{base}/{table}").count())
              for table in tables or archive.tables]
    archive.spark.createDataFrame([(name, created, fs.size_bytes(archive.spark, base))], SNAPSHOT_COLUMNS).coalesce(
        1).write.mode("append").parquet(f"{archive.root}/snapshot_list")
    return archive.spark.createDataFrame(copied, "snapshot string, table_name string, rows bigint")


def restore_snapshot(archive: Archive, name: str) -> DataFrame:
    """Replace table contents from a snapshot, skipping snapshot tables the archive does not know.

    The columns and types of all snapshot tables are checked before any table
    is replaced.
    """
    started, base = _now(), f"{archive.root}/snapshots/{name}"
    tables = [t for t in fs.list_names(archive.spark, base) if t in TABLE_SCHEMAS]
    for table in tables:
        found = {f.name: f.dataType for f in archive.spark.read.parquet(f"{base}/{table}").schema}
        for column in TABLE_SCHEMAS[table]:
            if column.name not in PARTITIONS[table] and found.get(column.name) != column.dataType:
                raise ValueError(f"snapshot {name}: {table}.{column.name} missing or of another type")
    restored = []
    for table in tables:
        archive.tables[table] = copy_table(open_table(archive.spark, table, f"{base}/{table}"), table, archive.new_folder(table))
        restored.append((table, archive.tables[table].count()))
    _record_run(archive, "restore", sum(rows for _, rows in restored), started)
    return archive.spark.createDataFrame(restored, "table_name string, rows bigint")


def list_snapshots(archive: Archive) -> DataFrame:
    """Snapshots newest first, ranked from 1."""
    newest = Window.orderBy(F.col("created_at").desc(), F.col("name").desc())
    return _log(archive, "snapshot_list", SNAPSHOT_COLUMNS).select(
        F.row_number().over(newest).cast("int").alias("rank"), "name", "created_at", "size_bytes")
