"""Anchor messages in sequences, and edits of the pauses around them.

An anchor is one message of a sequence: the first, last or nth that meets a
condition, or the first after another anchor.  Replays use anchors to say
which pauses to shorten, stretch or skip.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.instants import millis_between
from reelhouse.operators.patterns import Sequences
from reelhouse.operators.sequencing import neighbour, running_sum


@dataclass(frozen=True)
class Anchor:
    """``which`` is 1 for the first message that meets ``condition``, 2 for the second, -1 for the last.

    With ``after``, the name of an earlier anchor, only messages with a later
    timestamp than that anchor's count.
    """

    condition: Column
    which: int = 1
    after: str | None = None


def with_anchors(seqs: Sequences, anchors: dict[str, Anchor]) -> Sequences:
    """Add ``<name>_pos`` and ``<name>_time`` of each anchor to every event, null where a sequence lacks it.

    Anchors are resolved in order.  First and last ones are partial
    aggregates; for others a task passes on no more candidates than it needs.
    """
    events = seqs.events
    for name, anchor in anchors.items():
        found = events.where(anchor.condition)
        if anchor.after:
            found = found.where(F.col("kafka_timestamp") > F.col(f"{anchor.after}_time"))
        found = found.select(*seqs.keys, F.struct("pos", "kafka_timestamp").alias("at"))
        if abs(anchor.which) > 1:
            order = F.col("at").asc() if anchor.which > 0 else F.col("at").desc()
            rank = F.row_number().over(Window.partitionBy(*seqs.keys).orderBy(order))
            found = found.withColumn("rank", rank).where(F.col("rank") <= abs(anchor.which)).where(F.col("rank") == abs(anchor.which))
        pick = F.min if anchor.which > 0 else F.max
        found = found.groupBy(*seqs.keys).agg(pick("at").alias("at"))
        events = events.join(found, seqs.keys, "left").select(
            *events.columns, F.col("at.pos").alias(f"{name}_pos"), F.col("at.kafka_timestamp").alias(f"{name}_time"))
    return Sequences(events, seqs.keys)


def before(anchor: str) -> Column:
    """The pause that ends with an anchor."""
    return F.col("pos") == F.col(f"{anchor}_pos")


def after(anchor: str) -> Column:
    """The pause that begins with an anchor."""
    return F.col("pos") == F.col(f"{anchor}_pos") + 1


def within(start: str, end: str, least_ms: int = 0) -> Column:
    """Pauses between messages from one anchor's time to another's, if those are at least so far apart."""
    long_enough = millis_between(f"{end}_time", f"{start}_time") >= least_ms
    return long_enough & (F.col("previous_time") >= F.col(f"{start}_time")) & (F.col("kafka_timestamp") <= F.col(f"{end}_time"))


def paced(seqs: Sequences, edits: list[tuple[Column, Column]]) -> DataFrame:
    """Each event with ``gap_ms`` to the one before, ``edited_gap_ms`` and ``emit_offset_ms``, the sum of edited gaps so far.

    An edit is a condition and a new gap, which may use ``gap_ms``; the last
    one whose condition holds counts.  The first event has no gap to edit.
    """
    events = neighbour(seqs.events, seqs.keys, "pos", ["kafka_timestamp"], -1, "_before_").withColumnRenamed(
        "_before_kafka_timestamp", "previous_time")
    events = events.withColumn("gap_ms", F.coalesce(millis_between("kafka_timestamp", "previous_time"), F.lit(0).cast("long")))
    edited = F.coalesce(*[F.when(F.col("previous_time").isNotNull() & where, gap) for where, gap in reversed(edits)], F.col("gap_ms"))
    return running_sum(events.withColumn("edited_gap_ms", edited.cast("long")), seqs.keys, "pos", F.col("edited_gap_ms"), "emit_offset_ms")
