import json

import pytest

from reelhouse.plans import sequences as SQ
from tests import brute as B


@pytest.fixture(scope="module")
def devices(data_root):
    return B.histories(data_root, "device")


@pytest.fixture(scope="module")
def users(data_root):
    return B.histories(data_root, "user")


def test_pattern_match(spark, data_root, devices):
    got = {r.entity_id: r.asDict() for r in SQ.pattern_match(spark, data_root).collect()}
    assert set(got) == set(devices)
    for eid, ev in devices.items():
        names = [e[0] for e in ev]
        want = B.run_then_target(names, "alert", "reboot")
        g = got[eid]
        assert g["seq_len"] == len(names)
        assert g["matched"] == (want is not None), eid
        if want:
            for k, v in want.items():
                assert g[k] == v, (eid, k)


def test_pattern_filter_and_set_dims(spark, data_root, devices):
    filt = {r.entity_id: (r.a_len, r.seq_len) for r in SQ.pattern_filter(spark, data_root).collect()}
    dims = {r.entity_id: r for r in SQ.pattern_set_dims(spark, data_root).collect()}
    for eid, ev in devices.items():
        names = [e[0] for e in ev]
        t = B.run_then_target(names, "alert", "reboot")
        if t and t["a_to"] - t["a_from"] >= 2:
            assert filt[eid] == (t["a_to"] - t["a_from"], len(names))
        else:
            assert eid not in filt
        d = dims[eid]
        if t is None:
            assert d.alerts_before_reboot is None and d.time_to_reboot_ms is None and d.max_level is None
        else:
            assert d.alerts_before_reboot == t["a_to"] - t["a_from"]
            assert d.time_to_reboot_ms == B.ms(ev[t["r_from"]][1], ev[t["a_from"]][1])
            levels = []
            for e in ev[t["a_from"]:t["a_to"]]:
                o = B.value_obj(e[5])
                lv = o.get("alert", {}).get("level") if isinstance(o, dict) and isinstance(o.get("alert"), dict) else None
                if isinstance(lv, (int, float)) and not isinstance(lv, bool):
                    levels.append(float(lv))
            assert d.max_level == (max(levels) if levels else None), eid


def test_annotated_summary_events_model(spark, data_root, devices):
    ann = {(r.entity_id, r.pos): r for r in SQ.seq_result_annotated(spark, data_root).collect()}
    summ = {r.entity_id: r for r in SQ.seq_result_summary(spark, data_root).collect()}
    evs = {}
    for r in SQ.seq_result_events(spark, data_root).collect():
        evs.setdefault(r.entity_id, []).append((r.pos, r.kafka_offset))
    totals = dict(sequences=0, matched=0, a=0, g=0, r=0, pre=0, suf=0)
    for eid, ev in devices.items():
        names = [e[0] for e in ev]
        n = len(names)
        t = B.run_then_target(names, "alert", "reboot")
        totals["sequences"] += 1
        s = summ[eid]
        tags = {k: (v["from"], v["to"]) for k, v in s.tags.items()}
        if t is None:
            assert tags == {"SEQ": (0, n)} and not s.matched
        else:
            totals["matched"] += 1
            totals["a"] += t["a_to"] - t["a_from"]
            totals["g"] += t["g_to"] - t["g_from"]
            totals["r"] += 1
            totals["pre"] += t["a_from"]
            totals["suf"] += n - t["r_to"]
            assert tags == {"A": (t["a_from"], t["a_to"]), "G": (t["g_from"], t["g_to"]),
                            "R": (t["r_from"], t["r_to"]), "MATCHED": (t["a_from"], t["r_to"]),
                            "PREFIX": (0, t["a_from"]), "SUFFIX": (t["r_to"], n), "SEQ": (0, n)}
        for p in range(n):
            a = ann[(eid, p)]
            tag = None
            if t:
                for name, lo, hi in (("A", t["a_from"], t["a_to"]), ("G", t["g_from"], t["g_to"]),
                                     ("R", t["r_from"], t["r_to"])):
                    if lo <= p < hi:
                        tag = name
            assert a.tag == tag and a.in_match == bool(t and t["a_from"] <= p < t["r_to"]), (eid, p)
            if tag and p == {"A": t["a_to"], "G": t["g_to"], "R": t["r_to"]}[tag] - 1:
                lo = {"A": t["a_from"], "G": t["g_from"], "R": t["r_from"]}[tag]
                assert a.elapsed_ms == B.ms(ev[p][1], ev[lo][1])
            else:
                assert a.elapsed_ms is None
        keep = [i for i in range(n) if not (t and t["g_from"] <= i < t["g_to"])]
        assert sorted(evs[eid]) == [(j, ev[i][4]) for j, i in enumerate(keep)]
    acr = SQ.match_across_entities(spark, data_root).collect()[0]
    assert (acr.sequences, acr.matched, acr.a_events, acr.g_events, acr.r_events, acr.prefix_events,
            acr.suffix_events) == tuple(totals.values())
    matched_ids = sorted(eid for eid, ev in devices.items() if B.run_then_target([e[0] for e in ev], "alert", "reboot"))
    assert list(acr.examples) == matched_ids[:5]
    model = {r.element: (r.step, r.events) for r in SQ.pattern_model(spark, data_root).collect()}
    assert model == {"PREFIX": (1, totals["pre"]), "A": (2, totals["a"]), "G": (3, totals["g"]),
                     "R": (4, totals["r"]), "SUFFIX": (5, totals["suf"])}


def test_match_split(spark, data_root, users):
    got = {}
    for r in SQ.match_split(spark, data_root).collect():
        got.setdefault(r.entity_id, []).append((r.part_from, r.part_to, r.kind, r.split_index, r.split_count))
    for eid, ev in users.items():
        assert sorted(got[eid]) == B.split([e[0] for e in ev], ["checkout", "purchase"]), eid


def test_match_if(spark, data_root, users):
    got = {r.entity_id: r for r in SQ.match_if(spark, data_root).collect()}
    for eid, ev in users.items():
        names = [e[0] for e in ev]
        want = None
        for p, nm in enumerate(names):
            if nm != "add_to_cart":
                continue
            c = next((q for q in range(p + 1, len(names)) if names[q] == "purchase"), None)
            if c is not None and B.ms(ev[c][1], ev[p][1]) <= 30 * 60 * 1000:
                want = (p, c, B.ms(ev[c][1], ev[p][1]))
                break
        g = got[eid]
        assert g.matched == (want is not None)
        assert (g.a_pos, g.c_pos, g.duration_ms) == (want or (None, None, None)), eid


def test_pattern_replace_and_combine(spark, data_root, users):
    rep = {}
    for r in SQ.pattern_replace(spark, data_root).collect():
        rep.setdefault(r.entity_id, []).append((r.pos, r.name, r.burst_len))
    comb = {r.entity_id: r for r in SQ.pattern_combine(spark, data_root).collect()}
    for eid, ev in users.items():
        names = [e[0] for e in ev]
        out = [(nm, None) for nm in names]
        if "search" in names:
            s = names.index("search")
            e = s
            while e < len(names) and names[e] == "search":
                e += 1
            out = [(nm, None) for nm in names[:s]] + [("search_burst", e - s)] + [(nm, None) for nm in names[e:]]
        assert sorted(rep[eid]) == [(i, nm, b) for i, (nm, b) in enumerate(out)], eid
        parts, cur = [], []
        for i, nm in enumerate(names):
            if nm == "logout":
                if cur:
                    parts.append(cur)
                parts.append([i])
                cur = []
            else:
                cur.append(i)
        if cur:
            parts.append(cur)
        kept = [p for p in parts if any(names[i] == "purchase" for i in p)]
        if not kept:
            assert eid not in comb
            continue
        flat = [i for p in kept for i in p]
        g = comb[eid]
        assert (g.parts, g.events, list(g.names)) == (len(kept), len(flat), [names[i] for i in flat]), eid
        assert (g.first_ts, g.last_ts) == (ev[flat[0]][1], ev[flat[-1]][1])


def test_funnels(spark, data_root, users):
    counted, all_runs, events = [], [], 0
    for eid, ev in users.items():
        names = [e[0] for e in ev]
        events += len(names)
        for ps in B.step_runs(names, ["add_to_cart", "checkout", "purchase"]):
            all_runs.append((eid, ps))
            if len(ps) == 3 and B.ms(ev[ps[2]][1], ev[ps[0]][1]) <= 3_600_000:
                counted.append((eid, ps[0], ps[1], ps[2], B.ms(ev[ps[2]][1], ev[ps[0]][1])))
    got = sorted(tuple(r) for r in SQ.step_sequence_match(spark, data_root).collect())
    assert got == sorted(counted)
    starts = len(all_runs)
    reach = {1: starts + len(counted), 2: len(counted), 3: len(counted)}
    rates = {r.step: r for r in SQ.step_reach_rates(spark, data_root).collect()}
    for k in (1, 2, 3):
        assert rates[k].reach == reach[k]
        assert rates[k].rate == pytest.approx(min(1.0, reach[k] / reach[1]) if reach[1] else 0.0)
        assert rates[k].match_rate == pytest.approx(len(counted) / events)
    fun = {r.step: r for r in SQ.funnel_counts(spark, data_root).collect()}
    for k in (1, 2, 3):
        rr = [(e, ps) for e, ps in all_runs if len(ps) >= k]
        assert fun[k].runs == len(rr) and fun[k].users == len({e for e, _ in rr})
    ex = SQ.step_match_examples(spark, data_root).collect()
    first = sorted(counted, key=lambda c: (users[c[0]][c[1]][1], c[0], c[1]))[:25]
    want = []
    for i, (eid, p1, p2, p3, _) in enumerate(first, start=1):
        for p in range(p1, p3 + 1):
            want.append((i, eid, p, users[eid][p][0], {p1: 1, p2: 2, p3: 3}.get(p)))
    assert sorted((r.example, r.entity_id, r.pos, r.name, r.anchor) for r in ex) == sorted(want)


def test_prefix_trees(spark, data_root, users):
    for job, only in ((SQ.prefix_tree, None), (SQ.prefix_tree_filtered, "purchase")):
        paths = [tuple(e[0] for e in ev[:8]) for ev in users.values()
                 if only is None or any(e[0] == only for e in ev)]
        nodes = {}
        for p in paths:
            for d in range(1, len(p) + 1):
                n = nodes.setdefault(p[:d], [0, 0])
                n[0] += 1
                n[1] += int(d == len(p))
        got = {tuple(r.path): r for r in job(spark, data_root).collect()}
        assert set(got) == set(nodes)
        for path, (ent, end) in nodes.items():
            g = got[path]
            sib = sorted((q for q in nodes if q[:-1] == path[:-1]), key=lambda q: (-nodes[q][0], q[-1]))
            assert (g.entities, g.ending, g.depth, tuple(g.parent), g.rank) == (
                ent, end, len(path), path[:-1], sib.index(path) + 1)


def test_gap_fragments(spark, data_root, devices):
    got = sorted(tuple(r) for r in SQ.gap_fragments(spark, data_root).collect())
    want = []
    for eid, ev in devices.items():
        names = [e[0] for e in ev]
        i = 0
        while True:
            a = next((q for q in range(i, len(names)) if names[q] == "alert"), None)
            if a is None:
                break
            b = next((q for q in range(a + 1, len(names)) if names[q] == "reboot"), None)
            if b is None:
                break
            d = B.ms(ev[b][1], ev[a][1])
            if d <= 6 * 3_600_000:
                want.append((eid, a, ev[a][1], ev[b][1], b - a + 1, d))
                i = b + 1
            else:
                i = a + 1
    assert got == sorted(want)


def test_clean_sequences(spark, data_root, users):
    import datetime as dt

    got = sorted(tuple(r) for r in SQ.clean_sequences(spark, data_root).collect())
    lo, hi = dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 25)
    allowed = {"page_view", "search", "add_to_cart", "checkout", "purchase"}
    want = []
    for eid, ev in users.items():
        part, pos = 0, 0
        for name, ts, _, _, off, v in ev:
            if not (lo <= ts < hi) or name not in allowed:
                continue
            o = B.value_obj(v)
            pv = o.get("page_view") if isinstance(o, dict) else None
            if name == "page_view" and isinstance(pv, dict) and pv.get("path") in ("/", "/home"):
                part += 1
                pos = 0
            want.append((eid, part, pos, name, ts, off))
            pos += 1
    assert got == sorted(want)


def test_build_sequences(spark, data_root, users):
    got = {(r.entity_id, r.pos): r for r in SQ.build_sequences(spark, data_root).collect()}
    for eid, ev in users.items():
        for p, (name, ts, topic, part, off, v) in enumerate(ev):
            g = got[(eid, p)]
            assert (g.name, g.kafka_timestamp, g.kafka_offset) == (name, ts, off)
            o = B.value_obj(v)
            if v is None:
                assert g.dims == {}
            elif isinstance(o, dict):
                assert set(g.dims) == set(o)
                for k, x in o.items():
                    if isinstance(x, str):
                        assert g.dims[k] == x
                    elif x is None:
                        assert g.dims[k] is None
                    else:
                        assert json.loads(g.dims[k]) == x
            else:
                assert g.dims == {"value_raw": bytes(v).decode("utf-8", "replace")}


def test_pattern_null_report(spark, data_root, devices):
    got = {(r.expression, r.cause): r.sequences for r in SQ.pattern_null_report(spark, data_root).collect()}
    matched = [(eid, ev, B.run_then_target([e[0] for e in ev], "alert", "reboot")) for eid, ev in devices.items()]
    matched = [(eid, ev, t) for eid, ev, t in matched if t]
    want = {("X.level", "unknown tag"): len(matched), ("median(A.level)", "unknown function"): len(matched)}
    empty_gap = sum(1 for _, _, t in matched if t["g_to"] == t["g_from"])
    short = sum(1 for _, _, t in matched if t["a_to"] - t["a_from"] < 3)
    clash = 0
    for _, ev, t in matched:
        for e in ev[t["a_from"]:t["a_to"]]:
            o = B.value_obj(e[5])
            code = o.get("alert", {}).get("code") if isinstance(o, dict) and isinstance(o.get("alert"), dict) else None
            if not (isinstance(code, (int, float)) and not isinstance(code, bool)):
                clash += 1
                break
    for key, n in ((("len(A) / len(G)", "division by zero"), empty_gap), (("A[2].level", "bad index"), short),
                   (("duration(G, R)", "bad index"), empty_gap), (("sum(A.code)", "type clash"), clash)):
        if n:
            want[key] = n
    assert got == want


def test_search_to_cart(spark, data_root, users):
    from tests.test_elements import _first
    from reelhouse.operators.elements import ElementPattern, element

    pat = ElementPattern([element("search{1,2}", "S"), element("(^logout){0,3}", "G"), element("add_to_cart", "C")])
    got = {r.entity_id: r for r in SQ.search_to_cart(spark, data_root).collect()}
    for eid, ev in users.items():
        want = _first([e[0] for e in ev], pat)
        g = got[eid]
        assert g.matched == (want is not None)
        if want:
            assert [(g.s_from, g.s_to), (g.g_from, g.g_to), (g.c_from, g.c_to)] == want[2]


def test_patterns_with_hot_groups_split(spark, data_root, devices, users):
    """The same answers when every sequence longer than 20 events is cut into ranges."""
    spark.conf.set("reelhouse.positions.rangeRows", "20")
    try:
        test_pattern_match(spark, data_root, devices)
        test_match_split(spark, data_root, users)
        test_funnels(spark, data_root, users)
        test_gap_fragments(spark, data_root, devices)
    finally:
        spark.conf.unset("reelhouse.positions.rangeRows")


def test_topic_sequence_match(spark, data_root):
    import duckdb

    con = duckdb.connect()
    rows = con.execute(f"""
      SELECT kafka_partition, coalesce(message_type, '') FROM read_parquet('{data_root}/topic_records.parquet')
      WHERE topic = 'match.feed'
      QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY recorded_at DESC) = 1
      ORDER BY kafka_partition, kafka_timestamp, kafka_offset""").fetchall()
    seqs = {}
    for p, name in rows:
        seqs.setdefault(p, []).append(name)
    got = {r.kafka_partition: r for r in SQ.topic_sequence_match(spark, data_root).collect()}
    assert set(got) == set(seqs)
    for p, names in seqs.items():
        want = None
        i = 0
        while i < len(names):
            if names[i] == "score":
                j = i
                while j < len(names) and names[j] == "score":
                    j += 1
                if j - i >= 3:
                    want = (i, j)
                    break
                i = j
            else:
                i += 1
        g = got[p]
        assert (g.seq_len, g.matched) == (len(names), want is not None)
        assert (g.s_from, g.s_to) == (want or (None, None))


def test_split_keep_combine_pipeline(spark, data_root, users):
    """Split at logouts, keep parts with a purchase, combine: the same users and events as pattern_combine."""
    from pyspark.sql import functions as F

    from reelhouse.operators import patterns as PT

    seqs = SQ.entity_sequences(spark, data_root, "user")
    # a logout is its own part: a part starts at a logout and right after one
    prev = PT.neighbour(seqs.events.select(*seqs.keys, "pos", "name"), seqs.keys, "pos", ["name"], -1, "prev_")
    marked = PT.Sequences(seqs.events.join(prev.select(*seqs.keys, "pos", "prev_name"), on=[*seqs.keys, "pos"]),
                          seqs.keys)
    parts = PT.split_where(marked, (F.col("name") == "logout") | (F.col("prev_name") == "logout"))
    kept = PT.keep_parts(parts, F.max(F.col("name") == "purchase"))
    events, summary = PT.combine(kept, [F.min("kafka_timestamp").alias("first_ts")])
    want = {r.entity_id: (r.parts, r.events, r.first_ts) for r in SQ.pattern_combine(spark, data_root).collect()}
    got = {r.entity_id: (r.parts, r.events, r.first_ts) for r in summary.collect()}
    assert got == want
    names = {}
    for r in events.events.collect():
        names.setdefault(r.entity_id, []).append((r.pos, r.name))
    combined = {r.entity_id: list(r.names) for r in SQ.pattern_combine(spark, data_root).collect()}
    assert {k: [n for _, n in sorted(v)] for k, v in names.items()} == combined
