"""Tag expressions and tag replacement on made-up sequences, against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from reelhouse.operators import patterns as PT
from reelhouse.operators import tagexpr as TX


def _data(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for s in range(10):
        n = 200 if s == 0 else rnd.randint(0, 15)
        for i in range(n):
            rows.append((f"s{s}", i, rnd.choice(["alert", "alert", "x", "reboot"]), rnd.choice([None, 1.0, 2.5, 4.0]),
                         dt.datetime(2026, 1, 1) + dt.timedelta(seconds=37 * i)))
    df = spark.createDataFrame(rows, "sid string, pos int, name string, level double, kafka_timestamp timestamp")
    return PT.Sequences(df, ["sid"]), rows


def _by_seq(rows):
    out = {}
    for sid, pos, name, level, ts in rows:
        out.setdefault(sid, []).append((name, level, ts))
    return out


def _tags(names):
    for s, nm in enumerate(names):
        if nm != "alert":
            continue
        r = next((q for q in range(s + 1, len(names)) if names[q] == "reboot"), None)
        if r is None:
            continue
        a_to = s
        while names[a_to] == "alert":
            a_to += 1
        return s, a_to, r
    return None


def test_tag_values_and_duration(spark):
    seqs, rows = _data(spark)
    tags = PT.run_then_target(seqs, "alert", "reboot")
    specs = [TX.TagValue("s", "A", "sum", F.col("level")), TX.TagValue("mx", "A", "max", F.col("level")),
             TX.TagValue("av", "A", "avg", F.col("level")), TX.TagValue("n", "G", "length"),
             TX.TagValue("third", "A", "at", F.col("level"), index=2), TX.TagValue("last", "A", "at", F.col("level"), index=-1),
             TX.TagValue("anyl", "A", "any", F.col("level")), TX.TagValue("sl", "A", "sum", F.col("level"), start=1, stop=3)]
    got = {r.sid: r for r in TX.duration(seqs, TX.tag_values(seqs, tags, specs), "A", "R", "d").collect()}
    for sid, ev in _by_seq(rows).items():
        t = _tags([e[0] for e in ev])
        g = got[sid]
        if t is None:
            assert g.s is None and g.n is None and g.d is None
            continue
        a, a_to, r = t
        lv = [e[1] for e in ev[a:a_to]]
        nn = [x for x in lv if x is not None]
        assert g.s == (sum(nn) if nn else None) and g.mx == (max(nn) if nn else None)
        assert abs(g.av - sum(x or 0 for x in lv) / len(lv)) < 1e-9
        assert g.n == r - a_to
        assert g.third == (lv[2] if len(lv) > 2 else None) and g.last == lv[-1]
        assert g.anyl == any(x is not None for x in lv)
        sl = [x for x in lv[1:3] if x is not None]
        assert g.sl == (sum(sl) if sl else None)
        assert g.d == int((ev[r][2] - ev[a][2]).total_seconds() * 1000)


def test_replace_tag(spark):
    seqs, rows = _data(spark, seed=9)
    tags = PT.run_then_target(seqs, "alert", "reboot")
    out = TX.replace_tag(seqs, tags, "G", ["R", TX.NewEvent("gap"), "A"])
    got = {}
    for r in out.events.collect():
        got.setdefault(r.sid, []).append((r.pos, r.name))
    for sid, ev in _by_seq(rows).items():
        names = [e[0] for e in ev]
        t = _tags(names)
        want = names if t is None else names[:t[1]] + names[t[2]:t[2] + 1] + ["gap"] + names[t[0]:t[1]] + names[t[2]:]
        assert [n for _, n in sorted(got.get(sid, []))] == want
        assert sorted(p for p, _ in got.get(sid, [])) == list(range(len(want)))
    removed = TX.replace_tag(seqs, tags, "G", [])
    dims = TX.set_event_dim(removed, tags, "A", "in_a", F.lit(True))
    assert dims.events.where("in_a").count() == sum(
        (lambda t: 0 if t is None else t[1] - t[0])(_tags([e[0] for e in ev])) for ev in _by_seq(rows).values())
