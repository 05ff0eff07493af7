import json

import duckdb
import pytest

from reelhouse.plans import shapes
from tests.oracle import assert_same

CASES = [
    (shapes.entity_timeline, shapes.ENTITY_TIMELINE_SQL),
    (shapes.entity_portrait, shapes.ENTITY_PORTRAIT_SQL),
    (shapes.group_by_timeline, shapes.GROUP_BY_TIMELINE_SQL),
    (shapes.event_gaps, shapes.EVENT_GAPS_SQL),
    (shapes.numeric_histogram, shapes.NUMERIC_HISTOGRAM_SQL),
    (shapes.order_lifecycle_durations, shapes.ORDER_LIFECYCLE_DURATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql):
    assert_same(job(spark, data_root), data_root, sql)


def _histories(root, etype):
    """Deduplicated payload lists per entity in entity order, read with DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
      SELECT entity_id, kafka_value, kafka_timestamp, topic FROM read_parquet('{root}/entity_records.parquet')
      WHERE entity_type = '{etype}'
      QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                                 ORDER BY recorded_at DESC) = 1
      ORDER BY entity_id, kafka_timestamp, recorded_at, topic, kafka_partition, kafka_offset""").fetchall()
    out = {}
    for eid, v, ts, topic in rows:
        out.setdefault(eid, []).append((v, ts, topic))
    return out


def _obj(v):
    try:
        x = json.loads(bytes(v).decode("utf-8"))
    except Exception:
        return None
    return x if isinstance(x, dict) else None


def _merge(s, p):
    for k, v in p.items():
        if v is None:
            s.pop(k, None)
        elif isinstance(v, dict) and isinstance(s.get(k), dict):
            _merge(s[k], v)
        else:
            s[k] = v
    return s


def test_entity_state_matches_sequential_fold(spark, data_root):
    got = {r.entity_id: (json.loads(r.state), r.event_count) for r in shapes.entity_state(spark, data_root).collect()}
    hist = _histories(data_root, "customer")
    assert set(got) == set(hist)
    for eid, events in hist.items():
        state = {}
        for v, _, _ in events:
            o = _obj(v)
            if o is not None:
                _merge(state, json.loads(json.dumps(o)))
        assert got[eid] == (state, len(events)), eid


def test_entity_diff_matches_sequential(spark, data_root):
    got = {(r.entity_id, r.pos): (r.changed, r.before) for r in shapes.entity_diff(spark, data_root).collect()}
    hist = _histories(data_root, "customer")
    for eid, events in hist.items():
        state, seen = {}, False
        for i, (v, _, _) in enumerate(events, start=1):
            o = _obj(v)
            if o is None or not seen:
                want = (None, None)
            else:
                changed, before = [], {}
                for k, new in o.items():
                    if new is None:
                        if k in state:
                            changed.append("/" + k)
                            before["/" + k] = json.loads(json.dumps(state[k]))
                    elif k not in state:
                        changed.append("/" + k)
                    elif new != state[k]:
                        changed.append("/" + k)
                        before["/" + k] = json.loads(json.dumps(state[k]))
                want = (sorted(changed) or None, before or None)
            if o is not None:
                _merge(state, json.loads(json.dumps(o)))
                seen = True
            ch, bf = got[(eid, i)]
            bf = None if bf is None else {k: json.loads(x) for k, x in bf.items()}
            assert (ch, bf) == want, (eid, i)


def _parsed(v):
    try:
        return json.loads(bytes(v).decode("utf-8")), True
    except Exception:
        return None, False


def test_state_last_value(spark, data_root):
    got = {r.entity_id: (json.loads(r.state), r.event_count) for r in shapes.state_last_value(spark, data_root).collect()}
    for eid, events in _histories(data_root, "device").items():
        last = {}
        for v, _, _ in events:
            if v is None:
                continue
            x, ok = _parsed(v)
            if ok:
                last = x
        assert got[eid] == (last, len(events)), eid


def test_state_last_per_topic(spark, data_root):
    got = {r.entity_id: json.loads(r.state) for r in shapes.state_last_per_topic(spark, data_root).collect()}
    for eid, events in _histories(data_root, "order").items():
        first_seen, last_json = [], {}
        for v, _, topic in events:
            if topic not in first_seen:
                first_seen.append(topic)
            if v is not None:
                x, ok = _parsed(v)
                if ok:
                    last_json[topic] = x
        state = {}
        for topic in first_seen:
            if isinstance(last_json.get(topic), dict):
                _merge(state, json.loads(json.dumps(last_json[topic])))
        assert got[eid] == state, eid


def test_entity_diff_with_many_ranges(spark, data_root):
    """Diffs are the same when every history longer than 3 events is cut into ranges."""
    spark.conf.set("reelhouse.positions.rangeRows", "3")
    try:
        test_entity_diff_matches_sequential(spark, data_root)
        test_entity_state_matches_sequential_fold(spark, data_root)
    finally:
        spark.conf.unset("reelhouse.positions.rangeRows")


def test_user_sessions_matches_sql(spark, data_root):
    assert_same(shapes.user_sessions(spark, data_root), data_root, shapes.USER_SESSIONS_SQL)
