"""Named read definitions compiled to one DataFrame chain.

A :class:`DerivedRead` names a source (entity type, optional id, time range,
labels), a dedup policy, a pattern, a transform list and an output shape;
``build`` turns it into a single plan over the entity table.  With a pattern,
only entities that match take part, and the first occurrence bounds the events
that transforms and output see.  Stateless definitions also work on a
streaming entity table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session
from reelhouse.operators import folds, reads, shapes
from reelhouse.operators import transforms as T
from reelhouse.operators.dedup import distinct_payloads, latest_entity
from reelhouse.operators.elements import ElementPattern, element
from reelhouse.operators.journeys import first_match
from reelhouse.operators.patterns import Sequences
from reelhouse.operators.sequencing import positions
from reelhouse.tables import ENTITY_ORDER, read_table

ENTITY = ["entity_type", "entity_id"]


@dataclass
class DerivedRead:
    entity_type: str
    entity_id: str | None = None
    start: str | None = None
    end: str | None = None
    message_types: list | None = None
    dedup: str = "offset"              # offset, value or none
    pattern: ElementPattern | None = None
    bounds: str = "history"            # history: from its start to the end of the occurrence; match: the occurrence alone
    transforms: list = field(default_factory=list)
    output: str = "events"             # events, state, diff, timeline, portrait, last_n
    fold: str = "merge_patch"          # merge_patch, last_value, last_per_topic (for state)
    last_n: int = 5

    def source(self, entity_records: DataFrame) -> DataFrame:
        df = entity_records.where(F.col("entity_type") == self.entity_type)
        if self.entity_id is not None:
            df = df.where(F.col("entity_id") == self.entity_id)
        df = reads.envelope_filter(reads.time_range(df, self.start, self.end), message_types=self.message_types)
        if self.dedup == "offset":
            return latest_entity(df)
        if self.dedup == "value":
            return distinct_payloads(df, ENTITY)
        return df

    def _bounded(self, kept: DataFrame) -> DataFrame:
        seqs = Sequences.build(kept, ENTITY, ENTITY_ORDER, F.col("message_type"))
        found = first_match(seqs, self.pattern).where("matched").select(*ENTITY, "match_from", "match_to")
        inside = F.col("pos") < F.col("match_to")
        if self.bounds == "match":
            inside = inside & (F.col("pos") >= F.col("match_from"))
        return seqs.events.join(found, ENTITY).where(inside).select(kept.columns)

    def build(self, entity_records: DataFrame) -> DataFrame:
        kept = self.source(entity_records)
        if self.pattern is not None:
            kept = self._bounded(kept)
        if self.transforms:
            out = T.run(kept, self.transforms)
            kept = out.withColumn("kafka_value", F.col("value").cast("binary")).drop("value", "_doc")
        if self.output == "events":
            return positions(kept, ENTITY, ENTITY_ORDER, "pos", start=1)
        if self.output == "state":
            fold = {"merge_patch": folds.merge_patch_state, "last_value": folds.last_value_state,
                    "last_per_topic": folds.last_per_topic_state}[self.fold]
            return fold(kept, ENTITY, ENTITY_ORDER)
        if self.output == "diff":
            return folds.diffs(kept, ENTITY, ENTITY_ORDER)
        if self.output == "timeline":
            return shapes.timeline(kept, ENTITY)
        if self.output == "portrait":
            return shapes.portrait(kept, ENTITY, ENTITY_ORDER)
        if self.output == "last_n":
            return reads.last_n(kept, ENTITY, ENTITY_ORDER, self.last_n)
        raise ValueError(f"unknown output {self.output!r}")


DEFINITIONS = {
    "order-at-payment": DerivedRead(
        entity_type="order",
        pattern=ElementPattern([element("order"), element("*{0,}"), element("payment")]),
        transforms=[T.MaskHash("$.customer.id", "cus_", "salt-7"), T.DeleteField("$.shipping")],
        output="state"),
}


def read_definition(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a named definition."""
    session.configure(spark)
    return DEFINITIONS[name].build(read_table(spark, root, "entity_records"))


def order_at_payment(spark: SparkSession, root: str) -> DataFrame:
    """Every order's state at its first payment, with customer ids masked."""
    return read_definition(spark, root, "order-at-payment").select("entity_id", "state", "as_of", "event_count")
