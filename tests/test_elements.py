"""Bounded element patterns against a plain recursive matcher written for this test, on made-up sequences."""

import random


from reelhouse.operators.elements import Element, ElementPattern, element, match_first
from reelhouse.operators.patterns import Sequences


def _accepts(e, name):
    if e.wildcard:
        return True
    if name in e.excluded:
        return False
    return not e.names or name in e.names


def _match_at(names, elems, i, pos, spans):
    if i == len(elems):
        return pos
    e = elems[i]
    edge = i == 0 or i == len(elems) - 1
    room = len(names) - pos
    counts = list(range(min(e.hi, room), e.lo - 1, -1)) if edge else list(range(e.lo, min(e.hi, room) + 1))
    for c in counts:
        if all(_accepts(e, names[pos + j]) for j in range(c)):
            spans.append((pos, pos + c))
            end = _match_at(names, elems, i + 1, pos + c, spans)
            if end is not None:
                return end
            spans.pop()
    return None


def _first(names, pat):
    for s in range(len(names)):
        if pat.at_start and s > 0:
            break
        spans = []
        end = _match_at(names, pat.elements, 0, s, spans)
        if end is None:
            continue
        if pat.at_end and end != len(names):
            continue
        return s, end, spans
    return None


def test_random_patterns_match_recursive_matcher(spark):
    rnd = random.Random(1)
    rows = []
    for s in range(25):
        n = 700 if s == 0 else rnd.randint(0, 30)
        for i in range(n):
            rows.append((f"s{s}", i, rnd.choice("abcde")))
    seqs = Sequences(spark.createDataFrame(rows, "sid string, pos int, name string"), ["sid"])
    by = {}
    for sid, i, nm in rows:
        by.setdefault(sid, []).append(nm)
    for trial in range(12):
        elems = []
        for j in range(rnd.randint(1, 4)):
            kind = rnd.choice(["name", "alt", "ex", "any"])
            lo = rnd.randint(0, 2)
            hi = lo + rnd.randint(0 if lo else 1, 3)
            names = tuple(rnd.sample("abcde", 2))
            elems.append(Element(names=(names[0],) if kind == "name" else names if kind == "alt" else (),
                                 excluded=names if kind == "ex" else (), wildcard=kind == "any",
                                 lo=lo, hi=hi, tag=f"T{j}"))
        pat = ElementPattern(elems, at_start=rnd.random() < 0.2, at_end=rnd.random() < 0.3)
        got = {r.sid: r for r in match_first(seqs, pat, block=64).collect()}
        for sid in {r[0] for r in rows}:
            want = _first(by[sid], pat)
            g = got[sid]
            assert g.matched == (want is not None), (trial, sid, pat)
            if want:
                assert (g.match_from, g.match_to) == (want[0], want[1]), (trial, sid)
                for j, (lo, hi) in enumerate(want[2]):
                    assert (g[f"t{j}_from"], g[f"t{j}_to"]) == (lo, hi), (trial, sid, j)


def test_short_forms():
    assert element("login") == Element(names=("login",))
    assert element("(a|b){2,3}", "X") == Element(names=("a", "b"), lo=2, hi=3, tag="X")
    assert element("(^a)?") == Element(excluded=("a",), lo=0, hi=1)
    assert element("*{,4}") == Element(wildcard=True, lo=0, hi=4)


def test_match_first_where_tries_later_starts(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from reelhouse.operators.elements import match_first_where

    rnd = random.Random(4)
    rows = []
    t0 = dt.datetime(2026, 1, 1)
    for s in range(15):
        n = 300 if s == 0 else rnd.randint(0, 30)
        t = t0
        for i in range(n):
            t = t + dt.timedelta(minutes=rnd.choice([1, 2, 5, 40]))
            rows.append((f"s{s}", i, rnd.choice("abcx"), t))
    seqs = Sequences(spark.createDataFrame(rows, "sid string, pos int, name string, kafka_timestamp timestamp"), ["sid"])
    pat = ElementPattern([element("a", "A"), element("*{0,4}", "G"), element("(b|c)", "C")])
    limit = dt.timedelta(minutes=30)

    def cond(tags):
        return (F.unix_micros(tags["C"]["first_ts"]) - F.unix_micros(tags["A"]["first_ts"])) <= 30 * 60 * 1_000_000

    got = {r.sid: r for r in match_first_where(seqs, pat, cond, block=32).collect()}
    by = {}
    for sid, i, nm, ts in rows:
        by.setdefault(sid, []).append((nm, ts))
    for sid, ev in by.items():
        names = [e[0] for e in ev]
        want = None
        for s in range(len(names)):
            spans = []
            end = _match_at(names, pat.elements, 0, s, spans)
            if end is None:
                continue
            if ev[spans[2][0]][1] - ev[spans[0][0]][1] <= limit:
                want = (s, end, spans)
                break
        g = got[sid]
        assert g.matched == (want is not None), sid
        if want:
            assert (g.match_from, g.match_to) == want[:2]
            assert [(g.a_from, g.a_to), (g.g_from, g.g_to), (g.c_from, g.c_to)] == want[2]
