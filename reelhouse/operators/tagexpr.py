"""Values computed over pattern tags, and rewriting sequences by tag.

A tag table has one row per sequence with ``<tag>_from`` / ``<tag>_to``
columns (half-open positions).  Tag expressions are per-sequence aggregates
over the events inside a tag, computed with one grouped aggregation after an
equi-join of events with the tag table (one row per sequence, so no pairs are
formed):

* ``sum``, ``min``, ``max``, ``avg`` (nulls count as 0), ``length``,
  ``unique`` (distinct values), ``any`` / ``all`` (value not null),
* ``at``: the value at the i-th event of the tag (negative counts from the end),
* ``slice``: an aggregate over events ``[from + n, from + m)`` of the tag,
* ``position``: the first position of a tag, ``duration``: time between the
  first events of two tags (or the last event of the second, as an option).

An expression whose inputs are missing yields null, and :func:`null_causes`
names why (bad index, empty tag, division by zero).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.instants import millis_between
from reelhouse.operators.patterns import Sequences


@dataclass(frozen=True)
class TagValue:
    """One named per-sequence value over a tag's events."""

    name: str
    tag: str
    func: str                    # sum, min, max, avg, length, unique, any, all, at
    value: Column | None = None  # event-level expression (dims); None for length
    index: int | None = None     # for "at"
    start: int | None = None     # slice start (relative to the tag's first event)
    stop: int | None = None      # slice stop (exclusive)


def _range(tag: str) -> tuple[Column, Column]:
    lo, hi = F.col(f"{tag.lower()}_from"), F.col(f"{tag.lower()}_to")
    return lo, hi


def tag_values(seqs: Sequences, tags: DataFrame, specs: list[TagValue]) -> DataFrame:
    """The tag table with one column per spec (null where it cannot be computed)."""
    k = seqs.keys
    needed = sorted({s.tag.lower() for s in specs})
    cols = [f"{t}_{e}" for t in needed for e in ("from", "to")]
    e = seqs.events.join(tags.select(*k, *cols), on=k)
    aggs = []
    for s in specs:
        lo, hi = _range(s.tag)
        if s.start is not None or s.stop is not None:
            a = lo + F.lit(s.start or 0)
            b = hi if s.stop is None else F.least(hi, lo + F.lit(s.stop))
            lo, hi = a, b
        inside = (F.col("pos") >= lo) & (F.col("pos") < hi)
        v = s.value if s.value is not None else F.lit(1)
        if s.func == "sum":
            aggs.append(F.sum(F.when(inside, v)).alias(s.name))
        elif s.func == "min":
            aggs.append(F.min(F.when(inside, v)).alias(s.name))
        elif s.func == "max":
            aggs.append(F.max(F.when(inside, v)).alias(s.name))
        elif s.func == "avg":
            aggs.append((F.sum(F.when(inside, F.coalesce(v, F.lit(0)))) / F.count_if(inside)).alias(s.name))
        elif s.func == "length":
            aggs.append(F.count_if(inside).cast("int").alias(s.name))
        elif s.func == "unique":
            aggs.append(F.array_sort(F.collect_set(F.when(inside, v))).alias(s.name))
        elif s.func == "any":
            aggs.append(F.max(F.when(inside, v.isNotNull())).alias(s.name))
        elif s.func == "all":
            aggs.append(F.min(F.when(inside, v.isNotNull())).alias(s.name))
        elif s.func == "at":
            at = lo + F.lit(s.index) if s.index >= 0 else hi + F.lit(s.index)
            aggs.append(F.max(F.when((F.col("pos") == at) & inside, v)).alias(s.name))
        else:
            raise ValueError(f"unknown tag function {s.func!r}")
    values = e.groupBy(*k).agg(*aggs)
    out = tags.join(values, on=k, how="left")
    return out.select(*[c for c in out.columns if c not in {s.name for s in specs}],
                      *[F.when(F.col(f"{s.tag.lower()}_from").isNotNull(), F.col(s.name)).alias(s.name) for s in specs])


def position(tag: str) -> Column:
    """First position of a tag."""
    return _range(tag)[0]


def duration(seqs: Sequences, tags: DataFrame, first: str, second: str, name: str,
             to_last_of_second: bool = False) -> DataFrame:
    """Milliseconds from the first event of ``first`` to the first (or last) event of ``second``."""
    k = seqs.keys
    a_lo, _ = _range(first)
    b_lo, b_hi = _range(second)
    b_at = (b_hi - 1) if to_last_of_second else b_lo
    cols = sorted({f"{t.lower()}_{e}" for t in (first, second) for e in ("from", "to")})
    e = seqs.events.join(tags.select(*k, *cols), on=k)
    t = e.groupBy(*k).agg(
        F.max(F.when((F.col("pos") == a_lo) & (a_lo < _range(first)[1]), F.col("kafka_timestamp"))).alias("_ta"),
        F.max(F.when((F.col("pos") == b_at) & (b_lo < b_hi), F.col("kafka_timestamp"))).alias("_tb"))
    return tags.join(t.select(*k, millis_between("_tb", "_ta").alias(name)), on=k, how="left")


def null_causes(tags: DataFrame, checks: dict) -> DataFrame:
    """Count per (expression, cause) of the sequences where ``cause`` (a string Column) is set."""
    rows = F.array(*[F.struct(F.lit(expr).alias("expression"), cause.alias("cause")) for expr, cause in checks.items()])
    return (tags.select(F.inline(rows)).where(F.col("cause").isNotNull())
            .groupBy("expression", "cause").agg(F.count(F.lit(1)).alias("sequences")))


def set_event_dim(seqs: Sequences, tags: DataFrame, tag: str, name: str, value: Column) -> Sequences:
    """Set an event-level column on the events of a tag (null elsewhere)."""
    k = seqs.keys
    lo, hi = _range(tag)
    cols = [f"{tag.lower()}_from", f"{tag.lower()}_to"]
    e = seqs.events.join(tags.select(*k, *cols), on=k, how="left")
    inside = F.coalesce((F.col("pos") >= lo) & (F.col("pos") < hi), F.lit(False))
    return Sequences(e.withColumn(name, F.when(inside, value)).drop(*cols), k)


@dataclass(frozen=True)
class NewEvent:
    """A synthetic event (stamped with the first time of the replaced tag)."""

    name: str


def replace_tag(seqs: Sequences, tags: DataFrame, tag: str, parts: list) -> Sequences:
    """Replace the events of ``tag`` by ``parts``: copies of other tags' events (by tag name) and
    :class:`NewEvent` items, in order; an empty list removes the tag.  Positions are renumbered
    arithmetically; sequences where the tag is missing are unchanged.
    """
    k = seqs.keys
    t = tag.lower()
    src_tags = [p.lower() for p in parts if isinstance(p, str)]
    cols = sorted({f"{x}_{e}" for x in [t, *src_tags] for e in ("from", "to")})
    e = seqs.events.join(tags.select(*k, *cols), on=k, how="left")
    lo, hi = F.col(f"{t}_from"), F.col(f"{t}_to")
    length = F.lit(0)
    offsets = []
    for p in parts:
        offsets.append(length)
        length = length + (F.col(f"{p.lower()}_to") - F.col(f"{p.lower()}_from") if isinstance(p, str) else F.lit(1))
    has = lo.isNotNull()
    outside = e.where(~has | (F.col("pos") < lo) | (F.col("pos") >= hi))
    shift = F.when(has & (F.col("pos") >= hi), length - (hi - lo)).otherwise(F.lit(0))
    pieces = [outside.withColumn("pos", (F.col("pos") + shift).cast("int"))]
    for p, off in zip(parts, offsets):
        if isinstance(p, str):
            s_lo, s_hi = F.col(f"{p.lower()}_from"), F.col(f"{p.lower()}_to")
            copy = e.where(has & (F.col("pos") >= s_lo) & (F.col("pos") < s_hi))
            pieces.append(copy.withColumn("pos", (lo + off + F.col("pos") - s_lo).cast("int")))
        else:
            first = e.where(has & (F.col("pos") == lo))
            pieces.append(first.withColumn("name", F.lit(p.name)).withColumn("pos", (lo + off).cast("int")))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return Sequences(out.drop(*cols), k)
