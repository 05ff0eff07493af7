"""Preparing replays to other topics: targets, partitions, provenance, send schedule.

Instead of sleeping between sends, the schedule is a column: the offset in
milliseconds at which each message would be sent, a running sum along the
replay order computed in bounded blocks (see
:mod:`reelhouse.operators.sequencing`), so one long replay is still spread
over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.instants import iso_instant
from reelhouse.operators.sequencing import neighbour, positions, running_sum

PROVENANCE_HEADERS = ["x-replay-id", "x-original-topic", "x-original-partition", "x-original-offset",
                      "x-original-timestamp", "x-replayed-at"]


def target_topic(mapping: dict | None = None, default: str | None = None) -> Column:
    """mapping[source topic], else the default target, else the source topic."""
    parts = []
    if mapping:
        m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
        parts.append(F.try_element_at(m, F.col("topic")))
    if default is not None:
        parts.append(F.lit(default))
    parts.append(F.col("topic"))
    return F.coalesce(*parts)


def target_partition(strategy: str, partitions: int | None = None) -> Column:
    """DEFAULT: null (the producer decides); PRESERVE: the source partition; MODULO: source mod count."""
    s = strategy.upper()
    if s == "DEFAULT":
        return F.lit(None).cast("int")
    if s == "PRESERVE":
        return F.col("kafka_partition").cast("int")
    if s == "MODULO":
        return F.pmod(F.col("kafka_partition"), F.lit(partitions)).cast("int")
    raise ValueError(f"unknown partition strategy {strategy!r}")


def preserve_fits(df: DataFrame, partitions: int) -> DataFrame:
    """One-row check that every source partition exists in a target with ``partitions`` partitions."""
    return df.agg(F.coalesce(F.max("kafka_partition") < F.lit(partitions), F.lit(True)).alias("preserve_ok"))


def provenance_headers(replay_id: str, replayed_at) -> Column:
    """Headers with the six provenance headers replacing any existing ones, appended in order."""
    h = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:string>>"))
    kept = F.filter(h, lambda x: ~F.coalesce(x["key"].isin(*PROVENANCE_HEADERS), F.lit(False)))
    values = [F.lit(replay_id), F.col("topic"), F.col("kafka_partition").cast("string"),
              F.col("kafka_offset").cast("string"), iso_instant("kafka_timestamp"),
              iso_instant(F.lit(replayed_at).cast("timestamp"))]
    added = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in zip(PROVENANCE_HEADERS, values)])
    return F.concat(kept, added)


def with_replay_positions(df: DataFrame, order_cols: list[str], pos_col: str = "_rpos") -> DataFrame:
    """Rank the whole replay (one sequence) in replay order."""
    return positions(df, [], order_cols, pos_col)


def send_schedule(df: DataFrame, order_cols: list[str], speed: float, out_col: str = "emit_offset_ms") -> DataFrame:
    """Milliseconds after the first send at which each message is sent at ``speed``.

    delay_i = trunc((ms(t_i) - ms(t_{i-1})) / speed) when positive, else 0;
    the offset is the running sum of delays (0 for the first message).
    """
    ranked = with_replay_positions(df, order_cols)
    prev = neighbour(ranked, [], "_rpos", ["kafka_timestamp"], -1, "_prev_")
    gap = F.unix_millis("kafka_timestamp") - F.unix_millis("_prev_kafka_timestamp")
    delay = F.when(gap > 0, F.floor(gap / F.lit(float(speed)))).otherwise(F.lit(0)).cast("bigint")
    out = running_sum(prev.withColumn("_delay", F.coalesce(delay, F.lit(0).cast("bigint"))), [], "_rpos",
                      F.col("_delay"), out_col)
    return out.drop("_delay", "_prev_kafka_timestamp", "_rpos")


def edited_gaps(df: DataFrame, order_cols: list[str], select: Column, edit: Column) -> DataFrame:
    """Gaps to the previous message (``gap_ms``), edited where ``select`` holds, and emit offsets.

    ``select`` and ``edit`` are expressions over the column ``gap_ms``.
    """
    ranked = with_replay_positions(df, order_cols)
    prev = neighbour(ranked, [], "_rpos", ["kafka_timestamp"], -1, "_prev_")
    gap = F.coalesce(F.unix_millis("kafka_timestamp") - F.unix_millis("_prev_kafka_timestamp"), F.lit(0))
    g = prev.withColumn("gap_ms", gap.cast("bigint"))
    g = g.withColumn("edited_gap_ms", F.when(select, edit).otherwise(F.col("gap_ms")).cast("bigint"))
    out = running_sum(g, [], "_rpos", F.col("edited_gap_ms"), "emit_offset_ms")
    return out.drop("_prev_kafka_timestamp", "_rpos")


def first_in_order(df: DataFrame, order_cols: list[str], col: str = "kafka_timestamp") -> Column:
    """``col`` of the first message in order, as a scalar subquery (a global min aggregate)."""
    return df.agg(F.min(F.struct(*[F.col(c) for c in order_cols]))[col]).scalar()


def restamp(df: DataFrame, order_cols: list[str], start) -> DataFrame:
    """Shift all timestamps so the first message (in order) lands at ``start``; gaps kept."""
    first = first_in_order(df, order_cols)
    shift = F.unix_micros(F.lit(start).cast("timestamp")) - F.unix_micros(first)
    return df.withColumn("new_ts", F.timestamp_micros(F.unix_micros("kafka_timestamp") + shift))


def compressed_offsets(df: DataFrame, order_cols: list[str], factor: float) -> DataFrame:
    """Offset to the first message divided by ``factor``, rounded half up, in ms."""
    first = first_in_order(df, order_cols)
    diff_ms = (F.unix_micros("kafka_timestamp") - F.unix_micros(first)) / F.lit(1000.0)
    return df.withColumn("compressed_offset_ms", F.floor(diff_ms / F.lit(float(factor)) + F.lit(0.5)).cast("bigint"))


def progress(sent: DataFrame) -> DataFrame:
    """Per target topic: messages sent, errors and the last timestamp sent."""
    return sent.groupBy("target_topic").agg(
        F.count(F.lit(1)).alias("sent"), F.lit(0).cast("bigint").alias("errors"),
        F.max("kafka_timestamp").alias("last_ts"))



@dataclass(frozen=True)
class GapOp:
    """An edit of the gap before a message: cut, hold (set), trim (by ms or factor), pad, scale."""

    kind: str
    ms: int | None = None
    factor: float | None = None

    def apply(self, gap: Column) -> Column:
        if self.kind == "cut":
            return F.lit(0).cast("bigint")
        if self.kind == "hold":
            return F.lit(self.ms).cast("bigint")
        if self.kind == "trim":
            if self.ms is not None:
                return F.greatest(gap - F.lit(self.ms), F.lit(0)).cast("bigint")
            return (gap * F.lit(1.0 - self.factor)).cast("bigint")
        if self.kind == "pad":
            return (gap + F.lit(self.ms)).cast("bigint")
        if self.kind == "scale":
            return (gap * F.lit(self.factor)).cast("bigint")
        raise ValueError(f"unknown gap operation {self.kind!r}")


@dataclass(frozen=True)
class GapRule:
    """Which gaps to edit and how.

    ``after``: the previous message matches; ``before``: this message matches;
    ``within``: a boolean column marking messages inside a fragment; ``min_ms``
    / ``max_ms`` bound the original gap.  The first matching rule applies.
    """

    op: GapOp
    after: Column | None = None
    before: Column | None = None
    within: Column | None = None
    min_ms: int | None = None
    max_ms: int | None = None


def edit_gap_rules(df: DataFrame, order_cols: list[str], rules: list[GapRule]) -> DataFrame:
    """Gaps to the previous message, edited by the first matching rule, and emit offsets."""
    flagged = df
    for i, r in enumerate(rules):
        if r.after is not None:
            flagged = flagged.withColumn(f"_after{i}", F.coalesce(r.after, F.lit(False)))
    ranked = with_replay_positions(flagged, order_cols)
    prev_cols = ["kafka_timestamp"] + [f"_after{i}" for i, r in enumerate(rules) if r.after is not None]
    prev = neighbour(ranked, [], "_rpos", prev_cols, -1, "_prev_")
    gap = F.coalesce(F.unix_millis("kafka_timestamp") - F.unix_millis("_prev_kafka_timestamp"), F.lit(0))
    g = prev.withColumn("gap_ms", gap.cast("bigint"))
    edited = F.col("gap_ms")
    for i, r in reversed(list(enumerate(rules))):
        sel = F.col("_prev_kafka_timestamp").isNotNull()
        if r.after is not None:
            sel = sel & F.coalesce(F.col(f"_prev__after{i}"), F.lit(False))
        if r.before is not None:
            sel = sel & F.coalesce(r.before, F.lit(False))
        if r.within is not None:
            sel = sel & F.coalesce(r.within, F.lit(False))
        if r.min_ms is not None:
            sel = sel & (F.col("gap_ms") >= r.min_ms)
        if r.max_ms is not None:
            sel = sel & (F.col("gap_ms") <= r.max_ms)
        edited = F.when(sel, r.op.apply(F.col("gap_ms"))).otherwise(edited)
    g = g.withColumn("edited_gap_ms", edited.cast("bigint"))
    out = running_sum(g, [], "_rpos", F.col("edited_gap_ms"), "emit_offset_ms")
    drop = [c for c in out.columns if c.startswith(("_prev_", "_after"))] + ["_rpos"]
    return out.drop(*drop)
