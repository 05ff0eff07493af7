"""Response shapes over entity histories: timelines, portraits, gaps, histograms.

Each shape is a grouped aggregation (partial aggregation before the shuffle)
or a bounded selection by position, so a hot entity never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.instants import millis_between
from reelhouse.operators.sequencing import neighbour, positions


def _order_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def timeline(kept: DataFrame, group_cols: list[str], granularity: str | None = None) -> DataFrame:
    """Events per UTC bucket whose size follows each entity's span (<1h minute, <7d hour, else day),
    or a fixed ``granularity`` (minute, hour or day).

    Rows are first reduced to one row per (entity, minute); the span and the
    roll-up to hours or days then work on that table, whose size is bounded by
    the time range rather than by the number of events.
    """
    minutes = kept.groupBy(*group_cols, F.date_trunc("minute", "kafka_timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("kafka_timestamp").alias("lo"), F.max("kafka_timestamp").alias("hi"),
        F.collect_set("topic").alias("topics"), F.collect_set("message_type").alias("types"))
    span = minutes.groupBy(*group_cols).agg(
        (F.unix_micros(F.max("hi")) - F.unix_micros(F.min("lo"))).alias("span_us"))
    unit = (F.lit(granularity) if granularity else
            F.when(F.col("span_us") < 3_600 * 1_000_000, F.lit("minute"))
            .when(F.col("span_us") < 7 * 86_400 * 1_000_000, F.lit("hour"))
            .otherwise(F.lit("day")))
    m = minutes.join(span.select(*group_cols, unit.alias("granularity")), on=group_cols)
    bucket = (F.when(F.col("granularity") == "minute", F.col("minute"))
              .when(F.col("granularity") == "hour", F.date_trunc("hour", "minute"))
              .otherwise(F.date_trunc("day", "minute")))
    return m.groupBy(*group_cols, "granularity", bucket.alias("bucket_start")).agg(
        F.sum("n").cast("bigint").alias("events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("topics")))).alias("topics"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("types"))


def portrait(kept: DataFrame, group_cols: list[str], order_cols: list[str], newest: int = 3) -> DataFrame:
    """Counts, first/last seen, events per topic and the newest ``newest`` events (newest first)."""
    per_topic = kept.groupBy(*group_cols, "topic").agg(
        F.count(F.lit(1)).alias("n"), F.min(_order_struct(order_cols)).alias("lo"),
        F.max(_order_struct(order_cols)).alias("hi"))
    summary = per_topic.groupBy(*group_cols).agg(
        F.sum("n").cast("bigint").alias("events"),
        F.min("lo")["kafka_timestamp"].alias("first_seen"),
        F.max("hi")["kafka_timestamp"].alias("last_seen"),
        F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias("per_topic"))
    latest = Window.partitionBy(*group_cols).orderBy(*[F.col(c).desc() for c in order_cols])
    tail = kept.withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= newest)
    item = F.struct(F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset"), F.col("kafka_timestamp"),
                    F.col("message_type"))
    last = tail.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_back").alias("b"), item.alias("e")))).alias("_l"))
    last = last.select(*group_cols, F.transform("_l", lambda x: x["e"]).alias("last3"))
    return summary.join(last, on=group_cols)


def event_gaps(kept: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Time from each event to the next event of its entity, in whole milliseconds."""
    ranked = positions(kept, group_cols, order_cols, "pos", start=1)
    nxt = neighbour(ranked, group_cols, "pos", ["kafka_timestamp"], 1, "next_")
    return nxt.withColumn("gap_ms", millis_between("next_kafka_timestamp", "kafka_timestamp")).drop(
        "next_kafka_timestamp")


def top_keys_timeline(df: DataFrame, key: Column, top: int = 12, other: str = "other",
                      unit: str = "hour") -> DataFrame:
    """Counts per (key, time bucket) for the ``top`` busiest keys, the rest folded into ``other``.

    Counts are pre-aggregated per (key, bucket); only the ``top`` key names
    (a fixed-size list) are broadcast back.
    """
    per = df.groupBy(key.alias("group_key"), F.date_trunc(unit, "kafka_timestamp").alias(unit)).agg(
        F.count(F.lit(1)).alias("events"))
    totals = per.groupBy("group_key").agg(F.sum("events").alias("total"))
    leaders = totals.orderBy(F.col("total").desc(), F.col("group_key").asc()).limit(top).select(
        "group_key", F.lit(True).alias("_lead"))
    labelled = per.join(F.broadcast(leaders), on="group_key", how="left").withColumn(
        "group_key", F.when(F.col("_lead"), F.col("group_key")).otherwise(F.lit(other)))
    return labelled.groupBy("group_key", unit).agg(F.sum("events").cast("bigint").alias("events"))


def equal_width_histogram(df: DataFrame, value: Column, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``value`` (last bin closed) plus a row counting missing values."""
    v = df.select(value.alias("v"))
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                  F.count_if(F.col("v").isNull()).alias("missing"))
    lo, hi = v.agg(F.min("v")).scalar(), v.agg(F.max("v")).scalar()
    step = (hi - lo) / F.lit(bins)
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((F.col("v") - lo) / step), F.lit(bins - 1))).cast("int")
    counted = v.where(F.col("v").isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    grid = stats.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).where(
        F.col("lo").isNotNull())
    filled = grid.join(counted, on="bin", how="left").select(
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width + width).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    missing = stats.select(F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("bin_lo"),
                           F.lit(None).cast("double").alias("bin_hi"), F.col("missing").cast("bigint").alias("count"))
    return filled.unionByName(missing)
