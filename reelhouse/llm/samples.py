"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_of_id(parts: int) -> Column:
    """The CRC-32 of ``doc_id`` as text, modulo ``parts``: a fold that never changes."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def balanced(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all of a rarer one, picked by a hash of ``doc_id``."""
    counts = {row[0]: row[1] for row in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(label) == F.lit(name), min(1.0, per_label / n)).otherwise(share)
    return rows.where(place < share)
