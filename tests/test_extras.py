"""Options beyond the named jobs: gap rules, mixed keyset pages, entity scans, header helpers,
maintenance options and derived reads, on small tables built here (made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.functions import headers as H
from reelhouse.maintenance import jobs
from reelhouse.operators import reads
from reelhouse.operators import replay as RP
from reelhouse.plans.derived import DerivedRead
from reelhouse.sources.archive import Archive
from reelhouse.tables import ENTITY_RECORDS_SCHEMA, KNOWN_ENTITIES_SCHEMA, TOPIC_RECORDS_SCHEMA, read_table

T0 = dt.datetime(2026, 2, 1)


def _msgs(spark, gaps_s, names):
    rows, t = [], T0
    for i, (g, n) in enumerate(zip(gaps_s, names)):
        t = t + dt.timedelta(seconds=g)
        rows.append(("t", 0, i, t, t, None, json.dumps({"n": n}).encode(), None, n))
    return spark.createDataFrame(rows, TOPIC_RECORDS_SCHEMA)


def test_gap_rules(spark):
    df = _msgs(spark, [0, 10, 100, 1000, 5, 50], ["a", "b", "a", "c", "b", "c"])
    rules = [RP.GapRule(RP.GapOp("cut"), before=F.col("message_type") == "c", min_ms=500_000),
             RP.GapRule(RP.GapOp("scale", factor=0.5), after=F.col("message_type") == "a"),
             RP.GapRule(RP.GapOp("pad", ms=1000), max_ms=10_000)]
    got = [(r.gap_ms, r.edited_gap_ms, r.emit_offset_ms) for r in
           RP.edit_gap_rules(df, ["kafka_timestamp", "kafka_partition", "kafka_offset"], rules).orderBy("kafka_offset").collect()]
    edited = [0, 5_000, 100_000, 0, 6_000, 50_000]
    emits = [sum(edited[:i + 1]) for i in range(6)]
    assert got == list(zip([0, 10_000, 100_000, 1_000_000, 5_000, 50_000], edited, emits))


def test_mixed_direction_pages_walk_everything(spark):
    rows = [(f"u{i:02d}", T0 + dt.timedelta(hours=i % 4)) for i in range(23)]
    df = spark.createDataFrame(rows, "entity_id string, last_seen timestamp")
    order = [("last_seen", True), ("entity_id", False)]
    seen, cursor = [], None
    while True:
        page = reads.page(df, order, 5, cursor).orderBy("page_pos").collect()
        seen += [r.entity_id for r in page]
        if not page[-1].has_more:
            break
        cursor = (page[-1].last_seen, page[-1].entity_id)
    want = [r[0] for r in sorted(rows, key=lambda r: (-r[1].timestamp(), r[0]))]
    assert seen == want


def test_entity_scan_prunes_to_bucket(spark, data_root):
    er = read_table(spark, data_root, "entity_records")
    got = reads.entity_scan(er, "device", "dev-7f3a9c21", 32)
    assert got.count() == er.where("entity_type = 'device' AND entity_id = 'dev-7f3a9c21'").count() > 0


def test_header_helpers(spark):
    df = spark.createDataFrame([(bytearray(b"abc"),), (bytearray(b"\xff\x00"),), (None,), (bytearray(b""),)], "v binary")
    assert [r.t for r in df.select(H.header_text("v").alias("t")).collect()] == ["abc", "/wA=", "", ""]
    hs = spark.createDataFrame([([("at", "2026-02-01T00:00:00Z"), ("id", "42"), ("at2", "2026-02-01T00:00:00.5+00:00")],)],
                               "h array<struct<key:string,value:string>>")
    out = hs.select(H.shift_instant_headers("h", 1500).alias("h")).first().h
    assert [(x.key, x.value) for x in out] == [("at", "2026-02-01T00:00:01.500Z"), ("id", "42"),
                                               ("at2", "2026-02-01T00:00:02Z")]


def _archive(spark):
    raw, ent = [], []
    for i in range(30):
        t = T0 + dt.timedelta(days=i)
        v = json.dumps({"id": f"C{i % 3}"}).encode()
        raw.append(("crm", 0, i, t, t, f"C{i % 3}", v, None, "p"))
        ent.append(("customer", f"C{i % 3}", i % 2, "crm", 0, i, t, t, f"C{i % 3}", v, None, "p"))
    archive = Archive(spark, session.new_folder(spark, "extras"))
    archive.import_tables(topic_records=spark.createDataFrame(raw, TOPIC_RECORDS_SCHEMA),
                          entity_records=spark.createDataFrame(ent, ENTITY_RECORDS_SCHEMA),
                          known_entities=spark.createDataFrame([], KNOWN_ENTITIES_SCHEMA))
    return archive


def test_truncate_before_and_erase_with_raw(spark):
    archive = _archive(spark)
    out = jobs.truncate_topic(archive, "crm", before=T0 + dt.timedelta(days=10)).first()
    assert out.deleted == 10 and archive.read("topic_records").count() == 20
    jobs.erase_entity(archive, "customer", "C1", include_raw=True)
    assert archive.read("entity_records").where("entity_id = 'C1'").count() == 0
    assert archive.read("topic_records").where("kafka_key = 'C1'").count() == 0
    assert archive.read("topic_records").count() == 20 - sum(1 for i in range(10, 30) if i % 3 == 1)
    compacted = jobs.compact_raw_table(archive)
    assert compacted.count() == archive.read("topic_records").count()
    kinds = [r.kind for r in jobs.history(archive).collect()]
    assert kinds == ["truncate", "erasure", "compaction"]


def test_derived_read(spark, data_root):
    er = read_table(spark, data_root, "entity_records")
    events = DerivedRead("device", "dev-7f3a9c21", message_types=["alert"]).build(er)
    assert events.count() == er.where("entity_id = 'dev-7f3a9c21' AND message_type = 'alert'").select(
        "topic", "kafka_partition", "kafka_offset").distinct().count()
    state = DerivedRead("customer", output="state").build(er)
    assert state.count() == er.where("entity_type = 'customer'").select("entity_id").distinct().count()
    tail = DerivedRead("device", output="last_n", last_n=2).build(er)
    assert tail.groupBy("entity_id").count().where("count > 2").count() == 0


def test_kafka_edges(spark):
    from reelhouse.sources import kafka

    # rows shaped like the Kafka source, made up for the test
    raw = spark.createDataFrame(
        [(bytearray(b"k1"), bytearray(b'{"a":1}'), "t", 3, 10, T0, [("h", bytearray(b"v")), ("b", bytearray(b"\xff"))])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key:string,value:binary>>")
    feed = kafka.from_kafka_rows(raw).first()
    assert (feed.topic, feed.kafka_partition, feed.kafka_offset, feed.kafka_key) == ("t", 3, 10, "k1")
    assert [(h.key, h.value) for h in feed.headers] == [("h", "v"), ("b", "/w==")]
    out = kafka.sink_frame(spark.createDataFrame(
        [("x", 1, "k", '{"a":1}', [("h", "v")])],
        "target_topic string, target_partition int, kafka_key string, value string, "
        "headers array<struct<key:string,value:string>>")).first()
    assert (out.topic, out.partition, bytes(out.key), bytes(out.value)) == ("x", 1, b"k", b'{"a":1}')


def test_registry_pages_in_three_orders(spark, data_root):
    from reelhouse.operators.registry import REGISTRY_SORTS, registry_page

    reg = read_table(spark, data_root, "known_entities")
    users = reg.where("entity_type = 'user'").collect()
    for sort_by, order in REGISTRY_SORTS.items():
        seen, cursor = [], None
        while True:
            page = registry_page(reg, "user", sort_by, 40, cursor).orderBy("rank").collect()
            seen += [r.entity_id for r in page]
            if not page or not page[-1].has_more:
                break
            cursor = tuple(page[-1][c] for c, _ in order)
        key = {"id": lambda r: r.entity_id,
               "last_activity": lambda r: (-r.last_seen.timestamp(), r.entity_id),
               "message_count": lambda r: (-r.message_count, r.entity_id)}[sort_by]
        assert seen == [r.entity_id for r in sorted(users, key=key)], sort_by


def test_missing_field_rules(spark):
    from reelhouse.functions import predicates as PR

    # payloads made up for the test
    df = spark.createDataFrame([(bytearray(b'{"a": 5}'),), (bytearray(b'{"b": 1}'),)], "kafka_value binary")
    default = [r.x for r in df.select(PR.leaf("$.a", "LTE", 3).column().alias("x")).collect()]
    plain = [r.x for r in df.select(PR.Leaf("$.a", "LTE", 3, missing="exclude").column().alias("x")).collect()]
    assert default == [False, True] and plain == [False, False]
