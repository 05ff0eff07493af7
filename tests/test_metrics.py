"""Metrics with causes against plain Python."""

from pyspark.sql import functions as F

from reelhouse.operators import metrics as M
from reelhouse.operators.patterns import Sequences
from reelhouse.plans import sequences
from tests import brute as B


def test_device_metrics(spark, data_root):
    got = {(r["entity_id"], r["metric"]): (r["value"], r["cause"]) for r in sequences.device_metric_sheet(spark, data_root).collect()}
    want = {}
    for device, events in B.histories(data_root, "device").items():
        t = B.run_then_target([e[0] for e in events], "alert", "reboot")
        found = [(None, "tag not defined")] * 3
        if t:
            minutes, gap = B.ms(events[t["r_from"]][1], events[t["a_from"]][1]) / 60_000, t["g_to"] - t["g_from"]
            found = [(minutes, None), (minutes / gap, None) if gap else (None, "division by zero"), (None, "index out of range")]
            if t["a_to"] - t["a_from"] > 1:
                payload = B.value_obj(events[t["a_from"] + 1][5])
                alert = payload.get("alert") if isinstance(payload, dict) else None
                level = alert.get("level") if isinstance(alert, dict) else None
                number = isinstance(level, (int, float)) and not isinstance(level, bool)
                found[2] = (float(level), None) if number else (None, None if level is None else "non-numeric operand")
        want |= {(device, name): pair for name, pair in zip(("incident_minutes", "minutes_per_event", "second_alert_level"), found, strict=True)}
    assert got == want and len({cause for _, cause in want.values()}) > 3


def test_causes_of_operands_and_functions(spark):
    rows = [(1, k, f'{{"x":{v}}}') for k, v in enumerate(["1", '"two"', "null", "-4.5"])]
    events = spark.createDataFrame(rows, "k int, pos int, v string").select(
        "k", "pos", F.timestamp_seconds("pos").alias("kafka_timestamp"), F.col("v").cast("binary").alias("kafka_value"))
    matches = spark.createDataFrame([(1, 0, 4), (2, None, None)], "k int, a_from int, a_to int")
    a, none = M.Tag("A"), M.Tag("Z")
    found = M.evaluate(Sequences(events, ["k"]), matches, {
        "sum": a.number(0, "$.x") + a.number(-1, "$.x"), "text": a.number(1, "$.x") * 2, "missing": a.number(2, "$.x") + 1,
        "beyond": a.number(-5, "$.x"), "abs": M.call("abs", a.number(3, "$.x")), "length": M.call("strlen", a.text(1, "$.x")),
        "if": M.call("if", a.count() > 3, 7, 8), "unknown": M.call("nothing", 1), "tag": none.count() + a.count(), "all": a.total("$.x"),
        "zero": a.count() / (a.count() - 4), "not": ~(a.count() == 4)}).collect()
    got = {(r["k"], r["metric"]): (r["value"], r["cause"]) for r in found}
    assert {name: pair for (k, name), pair in got.items() if k == 1} == {
        "sum": (-3.5, None), "text": (None, M.NO_NUMBER), "missing": (None, None), "beyond": (None, M.NO_EVENT), "abs": (4.5, None),
        "length": (3.0, None), "if": (7.0, None), "unknown": (None, M.NO_FUNCTION), "tag": (None, M.NO_TAG), "all": (None, M.NO_NUMBER),
        "zero": (None, M.NO_DIVISOR), "not": (0.0, None)}
    assert got[2, "sum"] == (None, M.NO_TAG)
