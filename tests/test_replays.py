import datetime as dt
import hashlib
import json
import re

import duckdb
import pytest

from reelhouse.plans import replays as RPL
from tests.oracle import assert_same

CASES = [
    (RPL.replay_schedule, RPL.REPLAY_SCHEDULE_SQL),
    (RPL.replay_partition_check, RPL.REPLAY_PARTITION_CHECK_SQL),
    (RPL.replay_progress, RPL.REPLAY_PROGRESS_SQL),
    (RPL.legacy_restamp, RPL.LEGACY_RESTAMP_SQL),
    (RPL.transform_time_steps, RPL.TRANSFORM_TIME_STEPS_SQL),
    (RPL.transform_fan_out_redirect, RPL.TRANSFORM_FAN_OUT_REDIRECT_SQL),
    (RPL.gap_transform, RPL.GAP_TRANSFORM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql):
    assert_same(job(spark, data_root), data_root, sql)


def _messages(root, topic, time_range=False):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rng = ("AND kafka_timestamp BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-12 00:00:00+00'"
           if time_range else "")
    rows = con.execute(f"""
      SELECT kafka_partition, kafka_offset, kafka_value, headers, kafka_timestamp, kafka_key
      FROM read_parquet('{root}/topic_records.parquet') WHERE topic = '{topic}' {rng}
      QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
      ORDER BY kafka_timestamp, kafka_partition, kafka_offset""").fetchall()
    return rows


def _obj(v):
    if v is None:
        return None
    try:
        x = json.loads(bytes(v).decode("utf-8"))
    except Exception:
        return None
    return x if isinstance(x, dict) else None


def _text(v):
    return None if v is None else bytes(v).decode("utf-8", "replace")


def _check_values(got_rows, msgs, edit):
    got = {(r.kafka_partition, r.kafka_offset): r.value for r in got_rows}
    assert len(got) == len(got_rows)
    for p, o, v, *_ in msgs:
        obj = _obj(v)
        if obj is None:
            assert got[(p, o)] == _text(v), (p, o)
        else:
            want = edit(json.loads(json.dumps(obj)))
            assert json.loads(got[(p, o)]) == want, (p, o, got[(p, o)], want)


def test_field_edits(spark, data_root):
    def edit(o):
        o["source"] = "replay"
        if "orderId" in o:
            o["ref"] = o["orderId"]
        if "note" in o:
            o["comment"] = o.pop("note")
        o.pop("items", None)
        sh = o.get("shipping")
        if isinstance(sh, dict) and isinstance(sh.get("address"), dict):
            sh["address"]["zip"] = None
        return o
    _check_values(RPL.transform_field_edits(spark, data_root).collect(), _messages(data_root, "shop.orders"), edit)


def _sha(s):
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def _mask(o):
    c = o.get("customer")
    if isinstance(c, dict) and c.get("id") is not None:
        idv = c["id"] if isinstance(c["id"], str) else json.dumps(c["id"])
        c["id"] = "cus_" + _sha("salt-7" + idv)
    return o


def test_mask_hash(spark, data_root):
    _check_values(RPL.transform_mask_hash(spark, data_root).collect(), _messages(data_root, "shop.orders"), _mask)


def test_template_key(spark, data_root):
    rows = {(r.kafka_partition, r.kafka_offset): r for r in RPL.transform_template_key(spark, data_root).collect()}

    def txt(o, k):
        v = o.get(k) if o else None
        return "" if v is None else (v if isinstance(v, str) else json.dumps(v))

    for p, o, v, *_ in _messages(data_root, "shop.orders"):
        obj = _obj(v)
        r = rows[(p, o)]
        label = f"{txt(obj, 'orderId')}/{txt(obj, 'status')}"
        if obj is None:
            assert r.value == _text(v)
        else:
            assert json.loads(r.value) == {**obj, "label": label}
        assert r.key_templated == "v2:" + label
        cid = obj.get("customer", {}).get("id") if obj and isinstance(obj.get("customer"), dict) else None
        assert r.key_from_value == (None if cid is None else (cid if isinstance(cid, str) else json.dumps(cid)))
        assert r.key_nulled is None


def test_flatten_merge(spark, data_root):
    def edit(o):
        sh = o.get("shipping")
        if isinstance(sh, dict) and isinstance(sh.get("address"), dict):
            addr = sh.pop("address")
            for k, x in addr.items():
                sh["addr_" + k] = x
        o.pop("note", None)
        if isinstance(o.get("meta"), dict):
            o["meta"]["replayed"] = True
        else:
            o["meta"] = {"replayed": True}
        return o
    _check_values(RPL.transform_flatten_merge(spark, data_root).collect(), _messages(data_root, "shop.orders"), edit)


def test_conditional(spark, data_root):
    msgs = _messages(data_root, "shop.orders")
    got = RPL.transform_conditional(spark, data_root).collect()
    kept = []
    for m in msgs:
        o = _obj(m[2])
        if o is not None and o.get("status") == "refunded":
            continue
        kept.append(m)
    assert len(got) == len(kept)

    def num(x):
        if isinstance(x, bool):
            return None
        if isinstance(x, (int, float)):
            return float(x)
        if isinstance(x, str):
            try:
                return float(x)
            except ValueError:
                return None
        return None

    def edit(o):
        if o.get("status") == "cancelled":
            o["flag"] = "void"
        else:
            o.pop("note", None)
        a = num(o.get("amount"))
        if a is not None and a > 100:
            o["tier_hint"] = "high"
        return o
    _check_values(got, kept, edit)


def test_coalesce_computed(spark, data_root):
    msgs = _messages(data_root, "shop.orders")
    seq = {(m[0], m[1]): i for i, m in enumerate(msgs)}
    rows = RPL.transform_coalesce_computed(spark, data_root).collect()
    got = {(r.kafka_partition, r.kafka_offset): r.value for r in rows}
    for p, o, v, *_ in msgs:
        obj = _obj(v)
        if obj is None:
            assert got[(p, o)] == _text(v)
            continue
        city = None
        sh = obj.get("shipping")
        if isinstance(sh, dict) and isinstance(sh.get("address"), dict) and sh["address"].get("city") is not None:
            city = sh["address"]["city"]
        elif isinstance(obj.get("customer"), dict) and obj["customer"].get("tier") is not None:
            city = obj["customer"]["tier"]
        want = {**obj, "city": city if city is not None else "unknown", "replay_seq": seq[(p, o)],
                "replayed_at_ms": 1775001600000}
        assert json.loads(got[(p, o)]) == want


def _iso(ts):
    ts = ts.astimezone(dt.timezone.utc)
    base = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond == 0:
        return base + "Z"
    if ts.microsecond % 1000 == 0:
        return base + f".{ts.microsecond // 1000:03d}Z"
    return base + f".{ts.microsecond:06d}Z"


PROV = ["x-replay-id", "x-original-topic", "x-original-partition", "x-original-offset", "x-original-timestamp",
        "x-replayed-at"]


def _prov(topic, p, o, ts, headers):
    kept = [(h["key"], h["value"]) for h in (headers or []) if h["key"] not in PROV]
    return kept + list(zip(PROV, ["replay-0001", topic, str(p), str(o), _iso(ts), "2026-04-01T00:00:00Z"]))


def test_metadata_headers_and_replay_to_topic(spark, data_root):
    msgs = _messages(data_root, "shop.orders", time_range=True)
    got = {(r.kafka_partition, r.kafka_offset): [(h.key, h.value) for h in r.headers]
           for r in RPL.replay_metadata_headers(spark, data_root).collect()}
    for p, o, v, h, ts, k in msgs:
        assert got[(p, o)] == _prov("shop.orders", p, o, ts, h)
    sent = RPL.replay_to_topic(spark, data_root).collect()
    assert len(sent) == len(msgs)
    by_key = {}
    emit, prev = 0, None
    for p, o, v, h, ts, k in msgs:
        ms = int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1)) // 1000
        if prev is not None and ms - prev > 0:
            emit += (ms - prev) // 2
        prev = ms
        by_key[(p, o)] = (emit, _prov("shop.orders", p, o, ts, h), v)
    for r in sent:
        hd = dict((x.key, x.value) for x in r.headers)
        key = (int(hd["x-original-partition"]), int(hd["x-original-offset"]))
        emit, prov, v = by_key[key]
        assert r.target_topic == "orders.replay" and r.target_partition == key[0] % 3
        assert r.emit_offset_ms == emit and [(x.key, x.value) for x in r.headers] == prov
        obj = _obj(v)
        assert (json.loads(r.value) == _mask(obj)) if obj is not None else r.value == _text(v)


def test_field_substitution(spark, data_root):
    msgs = _messages(data_root, "shop.orders", time_range=True)
    got = {(r.kafka_partition, r.kafka_offset): r.value for r in RPL.field_substitution(spark, data_root).collect()}
    uuids = []
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    for p, o, v, *_ in msgs:
        obj = _obj(v)
        if obj is None:
            assert got[(p, o)] == _text(v)
            continue
        out = json.loads(got[(p, o)])
        assert out["currency"] == "XTS"
        if "orderId" in obj:
            assert pat.match(out["orderId"])
            uuids.append(out["orderId"])
        assert {k: x for k, x in out.items() if k not in ("currency", "orderId")} == {
            k: x for k, x in obj.items() if k not in ("currency", "orderId")}
    assert len(set(uuids)) == len(uuids)


def test_headers(spark, data_root):
    got = {(r.kafka_partition, r.kafka_offset): [(h.key, h.value) for h in r.headers]
           for r in RPL.transform_headers(spark, data_root).collect()}
    for p, o, v, h, ts, k in _messages(data_root, "web.clickstream"):
        hs = [(x["key"], x["value"]) for x in (h or [])]
        if not any(kk == "x-replay" for kk, _ in hs):
            hs.append(("x-replay", "yes"))
        hs = [x for x in hs if x[0] != "x-hop"]
        obj = _obj(v)
        if obj:
            first = next(iter(obj.values()))
            if isinstance(first, dict) and first.get("session") is not None:
                s = first["session"]
                hs.append(("x-session", s if isinstance(s, str) else json.dumps(s)))
        assert got[(p, o)] == hs, (p, o)
