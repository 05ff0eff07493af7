"""Plain-Python versions of sequence jobs, over histories read with DuckDB."""

from __future__ import annotations

import datetime as dt
import json

import duckdb


def histories(root: str, etype: str):
    """{entity_id: [(name, ts, topic, partition, offset, value)]} in entity order, deduplicated."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
      SELECT entity_id, message_type, kafka_timestamp, topic, kafka_partition, kafka_offset, kafka_value
      FROM read_parquet('{root}/entity_records.parquet') WHERE entity_type = '{etype}'
      QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, topic, kafka_partition, kafka_offset
                                 ORDER BY recorded_at DESC) = 1
      ORDER BY entity_id, kafka_timestamp, recorded_at, topic, kafka_partition, kafka_offset""").fetchall()
    out = {}
    for eid, name, ts, topic, p, o, v in rows:
        out.setdefault(eid, []).append((name, ts.astimezone(dt.timezone.utc).replace(tzinfo=None), topic, p, o, v))
    return out


def ms(a, b):
    d = (a - b)
    us = d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds
    return us // 1000 if us >= 0 else -((-us) // 1000)


def run_then_target(names, run, target):
    n = len(names)
    for s in range(n):
        if names[s] != run:
            continue
        r = next((q for q in range(s + 1, n) if names[q] == target), None)
        if r is None:
            continue
        a_to = s
        while a_to < n and names[a_to] == run:
            a_to += 1
        return dict(a_from=s, a_to=a_to, g_from=a_to, g_to=r, r_from=r, r_to=r + 1)
    return None


def split(names, pattern):
    n, L = len(names), len(pattern)
    occ, i = [], 0
    while i + L <= n:
        if names[i:i + L] == pattern:
            occ.append((i, i + L))
            i += L
        else:
            i += 1
    if not occ:
        return [(0, n, "whole", None, None)]
    parts, prev = [], 0
    for k, (s, e) in enumerate(occ):
        if s > prev:
            parts.append((prev, s, "before", k, len(occ)))
        parts.append((s, e, "match", k, len(occ)))
        prev = e
    if n > prev:
        parts.append((prev, n, "tail", len(occ), len(occ)))
    return parts


def step_runs(names, steps):
    runs = []
    for p1, nm in enumerate(names):
        if nm != steps[0]:
            continue
        ps = [p1]
        for st in steps[1:]:
            nxt = next((q for q in range(ps[-1] + 1, len(names)) if names[q] == st), None)
            if nxt is None:
                break
            ps.append(nxt)
        runs.append(ps)
    return runs


def value_obj(v):
    try:
        x = json.loads(bytes(v).decode("utf-8"))
    except Exception:
        return None
    return x
