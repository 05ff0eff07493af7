"""General funnels on made-up sequences against a plain-Python run simulation."""

import datetime as dt
import random

from pyspark.sql import functions as F

from reelhouse.operators.funnels import Step, funnel_runs
from reelhouse.operators.patterns import Sequences


def _seqs(spark, seed=11):
    rnd = random.Random(seed)
    rows = []
    t0 = dt.datetime(2026, 1, 1)
    for s in range(12):
        n = 300 if s == 0 else rnd.randint(0, 25)
        for i in range(n):
            rows.append((f"s{s}", i, rnd.choice("abcdx"), t0 + dt.timedelta(minutes=i * rnd.randint(1, 9))))
    df = spark.createDataFrame(rows, "sid string, i int, name string, kafka_timestamp timestamp")
    return Sequences(df.withColumn("pos", F.col("i")), ["sid"]), rows


def _brute(rows, steps):
    seqs = {}
    for sid, i, name, ts in rows:
        seqs.setdefault(sid, []).append((i, name, ts))
    out = []
    optional = [i for i, s in enumerate(steps) if s[1]]
    import itertools
    for sid, ev in seqs.items():
        ev.sort()
        names = [x[1] for x in ev]
        for choice in itertools.product([True, False], repeat=len(optional)):
            used = [i for i in range(len(steps)) if i not in optional or choice[optional.index(i)]]
            for p1, nm in enumerate(names):
                if nm != steps[0][0]:
                    continue
                ps = {0: p1}
                cur = p1
                for u in used[1:]:
                    label, _, gap = steps[u]
                    if gap == "immediate":
                        nxt = cur + 1 if cur + 1 < len(names) and names[cur + 1] == label else None
                    else:
                        nxt = next((q for q in range(cur + 1, len(names)) if names[q] == label), None)
                    if nxt is None:
                        break
                    ps[u] = nxt
                    cur = nxt
                done = used[-1] in ps
                out.append((sid, "".join("1" if i in used else "0" for i in range(len(steps))),
                            tuple(ps.get(i) for i in range(len(steps))), done))
    return sorted(out)


def test_funnel_with_optional_and_immediate_steps(spark):
    seqs, rows = _seqs(spark)
    spec = [("a", False, "any"), ("b", True, "any"), ("c", False, "immediate"), ("d", True, "any")]
    steps = [Step(label, optional=opt, gap=gap) for label, opt, gap in spec]
    got = funnel_runs(seqs, steps).collect()
    got = sorted((r.sid, r.branch, tuple(r[f"p{i + 1}"] for i in range(4)), r.completed) for r in got)
    assert got == _brute(rows, spec)


def test_duration_bounds(spark):
    seqs, rows = _seqs(spark, seed=3)
    steps = [Step("a"), Step("c")]
    allruns = funnel_runs(seqs, steps).where("completed").collect()
    bounded = funnel_runs(seqs, steps, min_duration_ms=60_000, max_duration_ms=600_000).collect()
    want = sorted((r.sid, r.p1) for r in allruns if 60_000 <= r.duration_ms <= 600_000)
    assert sorted((r.sid, r.p1) for r in bounded) == want
