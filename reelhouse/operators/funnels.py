"""Step funnels with predicates, optional steps, immediate gaps and duration bounds.

Every event matching the first step opens a run.  A run waiting for step k
advances at the first later event matching it (``gap="any"``), or only at the
very next event (``gap="immediate"``).  An optional step forks the run: one
branch waits for it, one skips it; every completed branch counts.  Branches
are the subsets of optional steps to use (their number depends on the funnel
definition, not on the data), and each is a chain of position scans and
equi-joins on (sequence, position), so no sequence is gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.instants import at_most, millis_between
from reelhouse.operators.patterns import Sequences
from reelhouse.operators.sequencing import neighbour, next_position


@dataclass(frozen=True)
class Step:
    label: str
    predicate: Column | None = None   # defaults to name == label
    optional: bool = False
    gap: str = "any"                  # "any" or "immediate"

    def test(self) -> Column:
        return self.predicate if self.predicate is not None else (F.col("name") == self.label)


def funnel_runs(seqs: Sequences, steps: list[Step], min_duration_ms: int | None = None,
                max_duration_ms: int | None = None) -> DataFrame:
    """All runs of a funnel: keys, ``branch``, ``p1..pN`` / ``t1..tN`` (null when skipped or not
    reached), ``completed`` and ``duration_ms`` (last anchor minus first, for completed runs).

    Duration bounds, when given, keep only completed runs within them.
    """
    if steps[0].optional:
        raise ValueError("the first step opens runs and cannot be optional")
    k = seqs.keys
    n = len(steps)
    e = seqs.events.select(*k, "pos", "kafka_timestamp", *[s.test().alias(f"_is{i}") for i, s in enumerate(steps)])
    e = e.select(*k, "pos", "kafka_timestamp", *[F.coalesce(F.col(f"_is{i}"), F.lit(False)).alias(f"_is{i}")
                                                for i in range(n)])
    for i in range(1, n):
        if steps[i].gap == "immediate":
            e = neighbour(e, k, "pos", [f"_is{i}"], 1, "_nx_")
            e = e.withColumn(f"_go{i}", F.when(F.col(f"_nx__is{i}"), F.col("pos") + 1)).drop(f"_nx__is{i}")
        else:
            e = next_position(e, k, "pos", F.col(f"_is{i}"), f"_go{i}")
    lookup = e.select(*[F.col(c).alias(f"_l_{c}") for c in k], F.col("pos").alias("_l_pos"),
                      F.col("kafka_timestamp").alias("_l_ts"), *[F.col(f"_go{i}").alias(f"_l_go{i}") for i in range(1, n)])
    optional = [i for i, s in enumerate(steps) if s.optional]
    branches = []
    for choice in product([True, False], repeat=len(optional)):
        used = [i for i in range(n) if i not in optional or choice[optional.index(i)]]
        runs = e.where(F.col("_is0")).select(*k, F.col("pos").alias("p1"), F.col("kafka_timestamp").alias("t1"),
                                            *[F.col(f"_go{i}").alias(f"_c_go{i}") for i in range(1, n)])
        for prev, cur in zip(used, used[1:]):
            runs = runs.withColumn(f"p{cur + 1}", F.col(f"_c_go{cur}"))
            cond = [runs[c] == lookup[f"_l_{c}"] for c in k] + [runs[f"p{cur + 1}"] == lookup["_l_pos"]]
            runs = runs.drop(*[f"_c_go{i}" for i in range(1, n)]).join(lookup, on=cond, how="left")
            runs = runs.select(*k, *[c for c in runs.columns if c.startswith(("p", "t")) and c[1:].isdigit()],
                               F.col("_l_ts").alias(f"t{cur + 1}"),
                               *[F.col(f"_l_go{i}").alias(f"_c_go{i}") for i in range(1, n)])
        runs = runs.drop(*[f"_c_go{i}" for i in range(1, n)])
        last = used[-1] + 1
        runs = runs.select(
            *k, F.lit("".join("1" if i in used else "0" for i in range(n))).alias("branch"),
            *[(F.col(f"p{i + 1}") if f"p{i + 1}" in runs.columns else F.lit(None)).cast("int").alias(f"p{i + 1}")
              for i in range(n)],
            *[(F.col(f"t{i + 1}") if f"t{i + 1}" in runs.columns else F.lit(None)).cast("timestamp").alias(f"t{i + 1}")
              for i in range(n)])
        done = F.col(f"p{last}").isNotNull()
        # Bounds hold to the microsecond; the duration returned is in whole milliseconds.
        fits = done
        if min_duration_ms is not None:
            fits = fits & ~(F.unix_micros(f"t{last}") - F.unix_micros("t1") < F.lit(min_duration_ms * 1000))
        if max_duration_ms is not None:
            fits = fits & at_most(f"t{last}", "t1", max_duration_ms)
        if min_duration_ms is not None or max_duration_ms is not None:
            runs = runs.where(fits)
        runs = runs.withColumn("completed", done).withColumn(
            "duration_ms", F.when(done, millis_between(f"t{last}", "t1")))
        branches.append(runs)
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out
