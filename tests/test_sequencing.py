"""Sequencing primitives against brute force on made-up events, with one hot group split over many ranges and blocks."""

import random

from pyspark.sql import functions as F

from reelhouse.operators import sequencing as S


def _events(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for g, n in [("hot", 900), ("a", 7), ("b", 1), ("c", 40)]:
        for i in range(n):
            rows.append((g, rnd.randint(0, 10_000), i, rnd.choice("xyz")))
    return spark.createDataFrame(rows, "g string, t int, i int, name string"), rows


def test_positions_match_sorted_rank(spark):
    df, rows = _events(spark)
    got = {(r.g, r.i): r.pos for r in S.positions(df, ["g"], ["t", "i"], "pos", range_rows=40).collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for k, r in enumerate(ordered):
            assert got[(g, r[2])] == k


def test_scans_match_brute_force(spark):
    df, rows = _events(spark)
    ranked = S.positions(df, ["g"], ["t", "i"], "pos", range_rows=100)
    out = S.next_position(ranked, ["g"], "pos", F.col("name") == "x", "nx", block=7)
    out = S.previous_position(out, ["g"], "pos", F.col("name") == "y", "py", block=7)
    out = S.running_count(out, ["g"], "pos", F.col("name") == "z", "cz", block=7)
    got = {(r.g, r.pos): (r.nx, r.py, r.cz) for r in out.collect()}
    for g in {r[0] for r in rows}:
        names = [r[3] for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))]
        for p in range(len(names)):
            nx = next((q for q in range(p + 1, len(names)) if names[q] == "x"), None)
            py = next((q for q in range(p - 1, -1, -1) if names[q] == "y"), None)
            cz = sum(1 for q in range(p + 1) if names[q] == "z")
            assert got[(g, p)] == (nx, py, cz), (g, p)


def test_neighbour_join(spark):
    df, rows = _events(spark)
    ranked = S.positions(df, ["g"], ["t", "i"], "pos")
    out = S.neighbour(ranked, ["g"], "pos", ["name"], 1, "next_")
    got = {(r.g, r.pos): r.next_name for r in out.collect()}
    for g in {r[0] for r in rows}:
        names = [r[3] for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))]
        for p in range(len(names)):
            assert got[(g, p)] == (names[p + 1] if p + 1 < len(names) else None)


def test_hot_group_is_split_into_ranges(spark):
    df, rows = _events(spark)
    bounds = S.range_bounds(df, ["g"], ["t", "i"], 40).collect()
    assert [r.g for r in bounds] == ["hot"] and len(bounds[0]._bounds) >= 5


def test_hot_group_is_ranked_in_many_tasks(spark):
    df, _ = _events(spark)
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        # Tables too large to broadcast are joined by group; the ranking must not stay there.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        ranked = S.positions(df.where("g = 'hot'"), ["g"], ["t", "i"], range_rows=40)
        assert ranked.select(F.spark_partition_id()).distinct().count() >= 5
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
