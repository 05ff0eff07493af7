"""Masked copies and rule-based replays against plain Python."""

import json
from collections import Counter
from hashlib import sha256
from reelhouse.functions.payload import value_text
from reelhouse.operators.masking import mask_ids
from reelhouse.plans import exports, replays
from reelhouse.tables import TOPIC_RECORDS_SCHEMA, read_table


def _json(value):
    try:
        return json.loads(bytes(value).decode(), parse_int=float, parse_constant=lambda c: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError):
        return None


def _mask(ids, x):
    if isinstance(x, dict):
        return {k: _mask(ids, v) for k, v in x.items()}
    if isinstance(x, list):
        return [_mask(ids, v) for v in x]
    return "anon_" + sha256(b"salt-7" + x.encode()).hexdigest() if isinstance(x, str) and x in ids else x


def test_ids_in_odd_places(spark):
    payloads = [b'\n {"u1":"u1","n":1.50,"deep":[["u1",{"x":"u1 "}],"\\u0075\\u0031"],"u1" : "\\"u1\\""}', b'"u1"', b'{"a":"u1"} x',
                b"\xff", None, b'{"half":"\\ud800","a":"\xc3\xa9"}', b"[]"]
    rows = [("t", 0, k, None, None, key, v, [("u1", key), ("u1", None)], None) for k, v in enumerate(payloads) for key in ("u1", None, "u2")]
    messages = spark.createDataFrame(rows, TOPIC_RECORDS_SCHEMA.simpleString().replace("struct<", "", 1)[:-1])
    ids = spark.createDataFrame([("u1",), ("u1",), ("é",), (None,)], "id string")
    out = mask_ids(messages, ids, "anon_", "salt-7").collect()
    assert len(out) == len(rows)
    for row in out:
        want = _json(payloads[row["kafka_offset"]])
        assert (row["value"] and json.loads(row["value"])) == _mask({"u1", "é"}, want)
        assert row["unreadable"] == (row["kafka_offset"] in (2, 3))
        assert row["headers"][0]["key"] == "u1" and row["headers"][0]["value"] == row["kafka_key"] != "u1"
    assert any("1.50" in (row["value"] or "") for row in out)


def test_anonymised_archive(spark, data_root):
    ids = {r[0] for r in read_table(spark, data_root, "entity_records").where("entity_type in ('customer', 'user')").select("entity_id").collect()}
    columns = ["topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "recorded_at", "message_type", "kafka_key", "headers"]

    def plain(row, value, mask):
        headers = row["headers"] and [(h["key"], mask(h["value"])) for h in row["headers"]]
        return repr((*row[:6], mask(row["kafka_key"]), headers, json.dumps(value, sort_keys=True)))

    want = Counter(plain(r, _mask(ids, _json(r["kafka_value"])), lambda x: _mask(ids, x))
                   for r in read_table(spark, data_root, "topic_records").select(*columns, "kafka_value").collect())
    got = Counter(plain(r, _json((r["value"] or "").encode()), lambda x: x)
                  for r in exports.anonymised_copy(spark, data_root).select(*columns, "value").collect())
    assert got == want and "anon_" in str(got)


def test_orders_replayed_by_rules(spark, data_root):
    want = []
    for r in replays._orders(spark, data_root).withColumn("text", value_text("kafka_value")).collect():
        doc = _json(r["kafka_value"])
        doc = doc if isinstance(doc, dict) else None
        status, why = (doc or {}).get("status"), (doc or {}).get("cancellation")
        if status == "cancelled":
            topics = [] if isinstance(why, dict) and why.get("reason") == "payment_failed" else ["orders.void", "orders.audit"]
        else:
            topics = {"created": ["orders.live", "orders.audit"], "packed": []}.get(status, ["shop.orders"])
        for topic in topics:
            value = doc and {k: v for k, v in doc.items() if k != "customer" or topic != "orders.audit"}
            want.append(repr((topic, r["kafka_partition"], r["kafka_offset"], r["kafka_key"],
                              r["text"] if doc is None else json.dumps(value, sort_keys=True))))
    got = []
    for r in replays.replay_by_rules(spark, data_root).collect():
        doc = _json((r["value"] or "").encode())
        got.append(repr((*r[:4], json.dumps(doc, sort_keys=True) if isinstance(doc, dict) else r["value"])))
    assert sorted(got) == sorted(want) and len({g.split(",")[0] for g in got}) == 4
