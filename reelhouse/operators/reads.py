"""Replay reads: filters, ordering, keyset pages and per-entity windows of history.

Filters are applied before deduplication and are plain column predicates, so
Catalyst pushes the envelope ones (topic, partition, offsets, time range) into
the Parquet scan.  Pages use ``orderBy(..).limit(n + 1)``, which Spark plans
as a distributed top-k (TakeOrderedAndProject) rather than a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _ts(value) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return F.lit(value).cast("timestamp")


def time_range(df: DataFrame, start=None, end=None, col: str = "kafka_timestamp") -> DataFrame:
    """``start <= col <= end``, both inclusive, either optional."""
    if start is not None:
        df = df.where(F.col(col) >= _ts(start))
    if end is not None:
        df = df.where(F.col(col) <= _ts(end))
    return df


def envelope_filter(df: DataFrame, topic: str | None = None, partition: int | None = None,
                    offset_from: int | None = None, offset_to: int | None = None,
                    message_types: list[str] | None = None) -> DataFrame:
    """Equality on topic and partition, inclusive offset range, a set of labels."""
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if partition is not None:
        df = df.where(F.col("kafka_partition") == partition)
    if offset_from is not None:
        df = df.where(F.col("kafka_offset") >= offset_from)
    if offset_to is not None:
        df = df.where(F.col("kafka_offset") <= offset_to)
    if message_types is not None:
        df = df.where(F.col("message_type").isin(list(message_types)))
    return df


def _cursor_literal(value, kind: str) -> Column:
    if isinstance(value, dt.datetime) or kind.startswith("timestamp"):
        return _ts(value)
    return F.lit(value)


def before_cursor(df: DataFrame, order_cols: list[str], cursor: tuple, descending: bool) -> DataFrame:
    """Rows strictly after ``cursor`` in the page order (tuple comparison, left to right).

    Besides the tuple comparison (which Parquet cannot use), the bound on the
    leading column is added on its own so the scan can skip row groups.
    """
    kinds = dict(df.dtypes)
    lits = [_cursor_literal(v, kinds[c]).alias(c) for c, v in zip(order_cols, cursor)]
    row = F.struct(*[F.col(c) for c in order_cols])
    cur = F.struct(*lits)
    lead = F.col(order_cols[0])
    if descending:
        return df.where(lead <= lits[0]).where(row < cur)
    return df.where(lead >= lits[0]).where(row > cur)


def keyset_page(df: DataFrame, order_cols: list[str], limit: int, cursor: tuple | None = None,
                descending: bool = False, pos_col: str = "page_pos") -> DataFrame:
    """One page of ``limit`` rows after ``cursor``, with ``has_more`` on every row.

    Takes ``limit + 1`` rows with a distributed top-k, then numbers them on a
    single partition (at most ``limit + 1`` rows).
    """
    if cursor is not None:
        df = before_cursor(df, order_cols, cursor, descending)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    top = df.orderBy(*order).limit(limit + 1)
    w = Window.orderBy(*order)
    numbered = top.withColumn(pos_col, F.row_number().over(w))
    more = F.max(F.col(pos_col)).over(Window.partitionBy(F.lit(1))) > limit
    return numbered.withColumn("has_more", more).where(F.col(pos_col) <= limit)


def last_n(df: DataFrame, group_cols: list[str], order_cols: list[str], n: int, pos_col: str = "pos") -> DataFrame:
    """The last ``n`` rows of each group in order, numbered from 1 = oldest kept.

    A newest-first ``row_number`` with a literal limit lets Catalyst keep at
    most ``n`` rows per group in every task before the shuffle, so a hot group
    sends only ``n`` rows per task; numbering then runs on those few rows.
    """
    newest = Window.partitionBy(*group_cols).orderBy(*[F.col(c).desc() for c in order_cols])
    tail = df.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= n)
    kept = F.count(F.lit(1)).over(Window.partitionBy(*group_cols))
    return tail.withColumn(pos_col, (kept - F.col("_back") + 1).cast("int")).drop("_back")


def tail_candidates(df: DataFrame, n: int, partitions: int) -> DataFrame:
    """The ``ceil(n / partitions)`` highest offsets of each source partition.

    The per-partition limit is a literal, so Catalyst plans a partial group
    limit before the shuffle: each task forwards at most that many rows per
    source partition.
    """
    per_partition = -(-n // max(partitions, 1))
    w = Window.partitionBy("kafka_partition").orderBy(F.col("kafka_offset").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_partition).drop("_r")


def after_cursor_mixed(df: DataFrame, order: list[tuple[str, bool]], cursor: tuple) -> DataFrame:
    """Rows strictly after ``cursor`` for an order with per-column directions ``(column, descending)``.

    Lexicographic: beyond on the first column, or equal on it and beyond on the
    next, and so on.  The leading column's bound is also applied on its own so
    the scan can skip row groups.
    """
    kinds = dict(df.dtypes)
    lits = [_cursor_literal(v, kinds[col]) for (col, _), v in zip(order, cursor)]
    clause = F.lit(False)
    equal = F.lit(True)
    for (col, desc), lit in zip(order, lits):
        beyond = F.col(col) < lit if desc else F.col(col) > lit
        clause = clause | (equal & beyond)
        equal = equal & (F.col(col) == lit)
    lead, lead_desc = order[0]
    bound = F.col(lead) <= lits[0] if lead_desc else F.col(lead) >= lits[0]
    return df.where(bound).where(clause)


def page(df: DataFrame, order: list[tuple[str, bool]], limit: int, cursor: tuple | None = None,
         pos_col: str = "page_pos") -> DataFrame:
    """One page of ``limit`` rows after ``cursor`` for a mixed-direction order, with ``has_more``."""
    if cursor is not None:
        df = after_cursor_mixed(df, order, cursor)
    cols = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    top = df.orderBy(*cols).limit(limit + 1)
    numbered = top.withColumn(pos_col, F.row_number().over(Window.orderBy(*cols)))
    more = F.max(F.col(pos_col)).over(Window.partitionBy(F.lit(1))) > limit
    return numbered.withColumn("has_more", more).where(F.col(pos_col) <= limit)


def entity_scan(entity_records: DataFrame, entity_type: str, entity_id: str, bucket_count: int) -> DataFrame:
    """One entity's rows: the bucket is computed from the id, so a table partitioned by
    (entity_type, bucket) is pruned to a single partition before the id filter."""
    from reelhouse.functions.ids import entity_bucket

    bucket = entity_bucket(F.lit(entity_type), F.lit(entity_id), F.lit(bucket_count))
    b = entity_records.sparkSession.range(1).select(bucket.alias("b")).first()["b"]
    return entity_records.where((F.col("entity_type") == entity_type) & (F.col("bucket") == b)
                                & (F.col("entity_id") == entity_id))
