"""Paced replays, profiles through reboots and named reads with a pattern, against plain Python."""

import datetime as dt
import json
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from reelhouse.operators import pacing
from reelhouse.operators.patterns import Sequences
from reelhouse.plans import derived, replays, sequences
from reelhouse.tables import read_table
from tests import brute as B


def _at(payload, *path):
    for key in path:
        payload = payload.get(key) if isinstance(payload, dict) else None
    return payload


def test_replay_pacing(spark, data_root):
    want = {}
    for fixture, events in B.histories(data_root, "fixture").items():
        names, times = [e[0] for e in events], [e[1] for e in events]
        flags = [{True: "true", False: "false"}.get(f, f) if isinstance(f := _at(B.value_obj(e[5]), "marketSet", "suspended"), (bool, str)) else None
                 for e in events]
        start = next((t for t, f in zip(times, flags) if f == "true"), None)
        end = next((t for t, f in zip(times, flags) if start and f == "false" and t > start), None)
        if end and end - start < dt.timedelta(seconds=60):
            end = None
        scores, markets, offset = ([k for k, n in enumerate(names) if n == name] for name in ("score", "marketSet", ""))
        offset = 0
        for k, e in enumerate(events):
            gap = B.ms(times[k], times[k - 1]) if k else 0
            edited = gap
            if k:
                if end and start <= times[k - 1] and times[k] <= end:
                    edited = gap // 2
                if scores and k == scores[0]:
                    edited = 5000
                if len(markets) > 1 and k == markets[1] + 1 and gap >= 60_000:
                    edited = 0
                if scores and k == scores[-1] + 1:
                    edited = gap + 1000
            offset += edited
            want[(fixture, *e[2:5])] = (gap, edited, offset)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in replays.replay_pacing(spark, data_root).collect()}
    assert got == want and any(g != e for g, e, _ in want.values())


def test_anchors_after_others(spark):
    events = spark.createDataFrame([(1, k, n) for k, n in enumerate("abcabcab")] + [(2, 0, "a")], "k int, pos int, name string")
    seqs = Sequences(events.withColumn("kafka_timestamp", F.timestamp_seconds("pos")), ["k"])
    name = F.col("name")
    found = pacing.with_anchors(seqs, {"c": pacing.Anchor(name == "c"), "a": pacing.Anchor(name == "a", 2, after="c"),
                                       "b": pacing.Anchor(name == "b", -2)}).events
    assert {tuple(r) for r in found.select("k", "c_pos", "a_pos", "b_pos").collect()} == {(1, 2, 6, 4), (2, None, None, None)}


def test_reboot_profile(spark, data_root):
    channels = {}
    for r in read_table(spark, data_root, "entity_records").where("entity_type = 'device'").select(
            "entity_id", "topic", "kafka_partition", "kafka_offset", "headers").collect():
        channels[tuple(r)[:4]] = next((h["value"] for h in r["headers"] or [] if h["key"] == "x-fw-channel"), None)
    want = {}
    for device, events in B.histories(data_root, "device").items():
        parts = [[]]
        for e in events:
            if e[0] == "reboot":
                parts.append([])
            else:
                parts[-1].append(e)
        kept = [p for p in parts if any(e[0] == "reading" for e in p)]
        if kept:
            last = [[e for e in p if e[0] == "reading"][-1] for p in kept]
            fw, channel = {_at(B.value_obj(e[5]), "fw") for e in last}, {channels[device, e[2], e[3], e[4]] for e in last}
            want[device] = (len(parts) - 1, len(kept), sum(map(len, kept)), *(v.pop() if len(v) == 1 else None for v in (fw, channel)))
    got = {r["entity_id"]: tuple(r)[1:] for r in sequences.reboot_profile(spark, data_root).collect()}
    assert got == want and len({v[3] for v in want.values()}) > 1


def test_orders_at_their_first_payment(spark, data_root):
    want = defaultdict(dict)
    for order, events in B.histories(data_root, "order").items():
        names = [e[0] for e in events]
        first = names.index("order") if "order" in names else len(names)
        if "payment" not in names[first:]:
            continue
        end, state = names.index("payment", first), {}
        for e in events[:end + 1]:
            patch = B.value_obj(e[5])
            if isinstance(patch, dict):
                patch.pop("shipping", None)
                who = _at(patch, "customer", "id")
                if who is not None:
                    patch["customer"]["id"] = "cus_" + sha256(f"salt-7{who}".encode()).hexdigest()
                derived.folds.mp.merge(state, patch)
        want[order] = (state, events[end][1], end + 1)
    got = {r["entity_id"]: (json.loads(r["state"]), r["as_of"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["event_count"])
           for r in derived.order_at_payment(spark, data_root).collect()}
    assert got == want and len(want) > 50
