"""Maintenance jobs on a small archive built here (rows made up for the tests)."""

import datetime as dt
import json
import re
from collections import Counter

from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.maintenance import jobs
from reelhouse.sources.archive import Archive
from reelhouse.tables import ENTITY_RECORDS_SCHEMA, HEADERS_TYPE, KNOWN_ENTITIES_SCHEMA, TOPIC_RECORDS_SCHEMA

AS_OF = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 2, 1)


def _archive(spark):
    raw, ent, reg = [], [], []
    for i in range(40):
        t = T0 + dt.timedelta(days=i)
        v = json.dumps({"i": i}).encode()
        topic = ["keep", "short", "long"][i % 3]
        raw.append((topic, 0, i, t, t, f"k{i % 4}", v, None, "m"))
        etype = ["device", "user"][i % 2]
        ent.append((etype, f"e{i % 5}", i % 3, topic, 0, i, t, t, None, v, None, "m"))
    for e in range(5):
        for etype in ("device", "user"):
            reg.append((etype, f"e{e}", T0, T0 + dt.timedelta(days=5 * e), 1, ["keep"], "m"))
    archive = Archive(spark, session.new_folder(spark, "maint"))
    return archive.import_tables(topic_records=spark.createDataFrame(raw, TOPIC_RECORDS_SCHEMA),
                                 entity_records=spark.createDataFrame(ent, ENTITY_RECORDS_SCHEMA),
                                 known_entities=spark.createDataFrame(reg, KNOWN_ENTITIES_SCHEMA)), raw, ent, reg


def test_retention_general_keeps_exactly_the_recent_rows(spark):
    archive, raw, _, _ = _archive(spark)
    cfg = spark.createDataFrame([("short", "general", 10), ("long", "both", 30), ("keep", "both", None)],
                                "topic string, mode string, retention_days int")
    report = {r.topic: (r.deleted, r.remaining) for r in jobs.retention_general(archive, cfg, AS_OF).collect()}
    cut = {"short": AS_OF - dt.timedelta(days=10), "long": AS_OF - dt.timedelta(days=30)}
    want = {}
    for topic in ("keep", "short", "long"):
        rows = [r for r in raw if r[0] == topic]
        gone = [r for r in rows if topic in cut and r[4].replace(tzinfo=dt.timezone.utc) < cut[topic]]
        want[topic] = (len(gone), len(rows) - len(gone))
    assert report == want
    left = sorted(r.kafka_offset for r in archive.read("topic_records").collect())
    assert len(left) == sum(v[1] for v in want.values())


def test_retention_entity_and_registry(spark):
    archive, _, ent, reg = _archive(spark)
    cfg = spark.createDataFrame([("device", 64, 25), ("user", 128, None)], "entity_type string, bucket_count int, retention_days int")
    report = {r.entity_type: tuple(r)[1:] for r in jobs.retention_entity(archive, cfg, AS_OF).collect()}
    cut = AS_OF - dt.timedelta(days=25)
    old = [r for r in ent if r[0] == "device" and r[7].replace(tzinfo=dt.timezone.utc) < cut]
    dev = [r for r in ent if r[0] == "device"]
    old_reg = [r for r in reg if r[0] == "device" and r[3].replace(tzinfo=dt.timezone.utc) < cut]
    assert report["device"] == (len(old), len(dev) - len(old), len(old_reg), 5 - len(old_reg))
    assert report["user"] == (0, len(ent) - len(dev), 0, 5)
    assert archive.read("known_entities").count() == 10 - len(old_reg)


def test_snapshot_round_trip_and_history(spark):
    archive, raw, ent, reg = _archive(spark)
    created = {r.table_name: r.rows for r in jobs.create_snapshot(archive, "s1").collect()}
    assert created == {"topic_records": len(raw), "entity_records": len(ent), "known_entities": len(reg)}
    jobs.truncate_topic(archive, "keep")
    jobs.erase_entity(archive, "user", "e1")
    restored = {r.table_name: r.rows for r in jobs.restore_snapshot(archive, "s1").collect()}
    assert restored == created
    assert [r.name for r in jobs.list_snapshots(archive).collect()] == ["s1"]
    assert [r.kind for r in jobs.history(archive).collect()] == ["truncate", "erasure", "restore"]
    compacted = jobs.compact_entity_table(archive)
    assert compacted.count() == len(ent)


def test_compaction_sorts_each_file(spark):
    archive, raw, ent, _ = _archive(spark)
    jobs.compact_entity_table(archive)
    jobs.compact_raw_table(archive)
    for table, keys, n in (("entity_records", ["entity_id", "kafka_timestamp", "recorded_at"], len(ent)),
                           ("topic_records", ["kafka_timestamp", "kafka_partition", "kafka_offset"], len(raw))):
        files = archive.tables[table].inputFiles()
        held = [[tuple(r) for r in spark.read.parquet(f).select(*keys).coalesce(1).collect()] for f in files]
        assert all(rows == sorted(rows) for rows in held) and sum(map(len, held)) == n


def test_compaction_sorts_no_two_large_partitions_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_ROWS", 50)
    rows = spark.createDataFrame([("device", f"e{i}", i % 40, "keep", 0, i, T0, T0, None, None, None, "m") for i in range(2000)],
                                 ENTITY_RECORDS_SCHEMA)
    archive = Archive(spark, session.new_folder(spark, "maint")).import_tables(entity_records=rows)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    tasks = [r["count"] for r in jobs.compact_entity_table(archive).groupBy(task).count().collect()]
    assert sum(tasks) == 2000 and max(tasks) <= 100


def test_compaction_cuts_only_partitions_beyond_the_target(spark):
    # Made-up rows with payloads that don't compress: one partition of 3000, and 20 of 40.
    rows = spark.range(3800).select(
        F.lit("device").alias("entity_type"), F.concat(F.lit("e"), F.col("id") % 50).alias("entity_id"),
        F.when(F.col("id") < 3000, 0).otherwise(1 + F.col("id") % 20).cast("int").alias("bucket"), F.lit("t").alias("topic"),
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.timestamp_seconds("id").alias("kafka_timestamp"),
        F.timestamp_seconds("id").alias("recorded_at"), F.lit(None).cast("string").alias("kafka_key"),
        F.unhex(F.concat(*[F.sha2(F.concat(F.lit(f"{k}-"), "id"), 512) for k in range(4)])).alias("kafka_value"),
        F.lit(None).cast(HEADERS_TYPE).alias("headers"), F.lit("m").alias("message_type"))
    archive = Archive(spark, session.new_folder(spark, "maint")).import_tables(entity_records=rows)
    assert jobs.compact_entity_table(archive, target_bytes=200_000).exceptAll(rows).count() == 0
    files = archive.tables["entity_records"].inputFiles()
    held = Counter(re.search(r"bucket=(\d+)", f)[1] for f in files)
    assert held.pop("0") > 3 and held == dict.fromkeys(map(str, range(1, 21)), 1)
    order = ["entity_id", "kafka_timestamp", "recorded_at"]
    found = [[tuple(r) for r in spark.read.parquet(f).select(*order).coalesce(1).collect()] for f in files]
    assert all(part == sorted(part) for part in found) and sum(map(len, found)) == 3800


def test_saved_archive_holds_nothing_of_an_erased_entity(spark):
    archive, raw, ent, reg = _archive(spark)
    jobs.erase_entity(archive, "user", "e1", include_raw=True)
    # Only partitions that held the entity are written anew.
    touched = {r[2] for r in ent if r[:2] == ("user", "e1")}
    changed = [f for f in archive.tables["entity_records"].inputFiles() if "/changes/" in f and "/rows/" in f]
    assert changed and all(any(f"entity_type=user/bucket={b}/" in f for b in touched) for f in changed)
    saved = archive.save(session.new_folder(spark, "saved"))
    gone = {r[5] for r in ent if r[:2] == ("user", "e1")}
    assert {r.kafka_offset for r in saved.read("topic_records").collect()} == {r[2] for r in raw} - gone
    assert saved.read("entity_records").count() == len(ent) - len(gone)
    for name in ("entity_records", "known_entities"):
        files = spark.read.parquet(f"{saved.root}/{name}")
        assert files.count() > 0 and files.where("entity_type = 'user' AND entity_id = 'e1'").count() == 0


def test_jobs_that_delete_nothing_or_everything(spark):
    archive, raw, _, _ = _archive(spark)
    assert jobs.truncate_topic(archive, "unknown").first().deleted == 0
    assert archive.read("topic_records").count() == len(raw)
    for topic in ("keep", "short", "long"):
        jobs.truncate_topic(archive, topic)
    assert archive.read("topic_records").count() == 0
    assert jobs.compact_raw_table(archive).count() == 0


def test_snapshots_are_copied_without_a_shuffle(spark):
    archive, raw, ent, reg = _archive(spark)
    shuffles = spark.sparkContext._jsc.sc().newShuffleId
    before = shuffles()
    copied = {r.table_name: r.rows for r in jobs.create_snapshot(archive, "s").collect()}
    # One for each count of a table's rows.
    assert shuffles() - before - 1 == len(copied)
    assert copied == {"topic_records": len(raw), "entity_records": len(ent), "known_entities": len(reg)}
