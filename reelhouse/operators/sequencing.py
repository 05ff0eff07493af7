"""Per-entity order, positions and scans that stay balanced under key skew.

One entity may hold a large share of all rows (a hot device, a busy user), so
nothing here partitions a window by the entity alone:

* :func:`positions` gives every row its dense rank inside its group.  Groups
  larger than about ``range_rows`` are cut into ranges of their order key: a
  sample chosen by a hash of the row (so it does not depend on row order)
  gives each such group a sorted array of boundaries, and each row finds its range by a fixed-depth
  binary search over its group's array.  Rows are ranked inside each
  (group, range) window, which is at most about ``range_rows`` rows, and a
  table of per-(group, range) counts turns local ranks into group ranks.
  Everything is a deterministic function of the data, so retried tasks and
  separate plan branches always agree, and nothing runs on the driver.
* Scans along a sequence (next / previous matching position, running counts
  and sums) run in blocks of ``block`` consecutive positions, which bounds
  every window partition, plus a carry table with one row per
  (group, block), which is ``block`` times smaller than the data.

Joins against the small per-group, per-range and per-block tables are planned
by adaptive execution, which broadcasts them only when their measured size is
under the broadcast threshold and otherwise uses a shuffle join on keys that
are balanced by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 14
RANGE_ROWS = 1 << 21
SAMPLES_PER_RANGE = 16
_SEARCH_STEPS = 26


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_of(bounds: Column, key: Column) -> Column:
    """How many elements of the sorted array ``bounds`` are <= ``key`` (binary search)."""
    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.get(bounds, mid) <= key
        moved = F.when(go_right, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi")))
        return F.when(acc["lo"] < acc["hi"], moved).otherwise(acc)

    start = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(_SEARCH_STEPS)), start, step, lambda acc: acc["lo"])
    return F.when(bounds.isNull(), F.lit(0)).otherwise(found)


def range_bounds(df: DataFrame, group_cols: list[str], order_cols: list[str], range_rows: int) -> DataFrame:
    """Per group of more than about ``range_rows`` rows: a sorted array of order-key boundaries.

    Rows are sampled at ``SAMPLES_PER_RANGE / range_rows`` by a hash of the full
    key (so the sample does not depend on row order), and every
    ``SAMPLES_PER_RANGE``-th sampled key of a group becomes a boundary: small
    groups get none and stay one range, each range holds about ``range_rows``
    rows, and the sample is that many times smaller than the data.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    scale = 1 << 30
    keep_below = max(1, int(scale * min(1.0, SAMPLES_PER_RANGE / range_rows)))
    pick = F.pmod(F.xxhash64(*group_cols, *order_cols), F.lit(scale)) < F.lit(keep_below)
    sample = df.where(pick).select(*group_cols, order.alias("_k"))
    every = SAMPLES_PER_RANGE
    by_key = Window.partitionBy(*group_cols).orderBy("_k") if group_cols else Window.orderBy("_k")
    ranked = sample.withColumn("_i", F.row_number().over(by_key))
    picked = ranked.where(F.pmod(F.col("_i"), F.lit(every)) == 0)
    return picked.groupBy(*group_cols).agg(F.sort_array(F.collect_list("_k")).alias("_bounds"))


def positions(df: DataFrame, group_cols: list[str], order_cols: list[str], pos_col: str = "pos",
              start: int = 0, range_rows: int | None = None) -> DataFrame:
    """Add ``pos_col``: the dense rank (from ``start``) of each row inside its group.

    ``order_cols`` should give a total order inside a group (rows tied on all
    of them are ranked in an arbitrary order).  Group columns must not be null.
    """
    target = range_rows or int(df.sparkSession.conf.get("reelhouse.positions.rangeRows", str(RANGE_ROWS)))
    order = F.struct(*[F.col(c) for c in order_cols])
    bounds = range_bounds(df, group_cols, order_cols, target)
    if group_cols:
        ranged = df.join(bounds, on=group_cols, how="left")
        ranged = ranged.withColumn("_rng", range_of(F.col("_bounds"), order)).drop("_bounds")
    else:
        # one ordering over the whole frame: its boundary array is a scalar subquery
        ranged = df.withColumn("_bounds", bounds.select("_bounds").scalar())
        ranged = ranged.withColumn("_rng", range_of(F.col("_bounds"), order)).drop("_bounds")
    # Rows joined to their group's bounds may still lie together by group; deal the ranges out.
    ranged = ranged.repartition(*group_cols, "_rng")
    local = Window.partitionBy(*group_cols, "_rng").orderBy(*order_cols)
    ranged = ranged.withColumn("_local", F.row_number().over(local) - 1)
    seg = ranged.groupBy(*group_cols, "_rng").agg(F.count(F.lit(1)).alias("_cnt"))
    before = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_rng").rowsBetween(
        Window.unboundedPreceding, -1)
    seg = seg.select(*group_cols, "_rng", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_base"))
    out = ranged.join(seg, on=[*group_cols, "_rng"])
    return (out.withColumn(pos_col, (F.col("_base") + F.col("_local") + F.lit(start)).cast("bigint"))
            .drop("_rng", "_local", "_base"))


def _by(group_cols: list[str]):
    return Window.partitionBy(*group_cols) if group_cols else Window


def _blocked(df: DataFrame, pos_col: str, block: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(pos_col) / F.lit(block)).cast("bigint"))


def next_position(df: DataFrame, group_cols: list[str], pos_col: str, target: Column, out_col: str,
                  block: int = BLOCK) -> DataFrame:
    """Add ``out_col``: the smallest position after this row whose ``target`` holds, else null."""
    d = _blocked(df, pos_col, block).withColumn("_tgt", F.when(target, F.col(pos_col)))
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(pos_col).rowsBetween(1, Window.unboundedFollowing)
    d = d.withColumn("_in", F.min("_tgt").over(inside))
    carry = d.groupBy(*group_cols, "_blk").agg(F.min("_tgt").alias("_first"))
    later = _by(group_cols).orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)
    carry = carry.select(*group_cols, "_blk", F.min("_first").over(later).alias("_after"))
    d = d.join(carry, on=[*group_cols, "_blk"], how="left")
    return d.withColumn(out_col, F.coalesce("_in", "_after")).drop("_blk", "_tgt", "_in", "_after")


def previous_position(df: DataFrame, group_cols: list[str], pos_col: str, target: Column, out_col: str,
                      block: int = BLOCK) -> DataFrame:
    """Add ``out_col``: the greatest position before this row whose ``target`` holds, else null."""
    d = _blocked(df, pos_col, block).withColumn("_tgt", F.when(target, F.col(pos_col)))
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max("_tgt").over(inside))
    carry = d.groupBy(*group_cols, "_blk").agg(F.max("_tgt").alias("_last"))
    earlier = _by(group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(*group_cols, "_blk", F.max("_last").over(earlier).alias("_before"))
    d = d.join(carry, on=[*group_cols, "_blk"], how="left")
    return d.withColumn(out_col, F.coalesce("_in", "_before")).drop("_blk", "_tgt", "_in", "_before")


def running_count(df: DataFrame, group_cols: list[str], pos_col: str, target: Column, out_col: str,
                  block: int = BLOCK, inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: how many rows up to this one (or before it) satisfy ``target``."""
    d = _blocked(df, pos_col, block).withColumn("_ind", F.when(target, F.lit(1)).otherwise(F.lit(0)))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_in", F.coalesce(F.sum("_ind").over(inside), F.lit(0)))
    carry = d.groupBy(*group_cols, "_blk").agg(F.sum("_ind").alias("_cnt"))
    earlier = _by(group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(*group_cols, "_blk", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_base"))
    d = d.join(carry, on=[*group_cols, "_blk"], how="left")
    return d.withColumn(out_col, (F.col("_base") + F.col("_in")).cast("bigint")).drop("_blk", "_ind", "_in", "_base")


def neighbour(df: DataFrame, group_cols: list[str], pos_col: str, cols: list[str], offset: int,
              prefix: str) -> DataFrame:
    """Attach columns of the row at ``pos + offset`` in the same group (null when absent).

    An equi-join on (group, position): every key is unique, so the join is
    balanced whatever the group sizes.
    """
    other = df.select(*[F.col(c).alias(f"_k_{c}") for c in group_cols],
                      (F.col(pos_col) - F.lit(offset)).alias("_k_pos"),
                      *[F.col(c).alias(prefix + c) for c in cols])
    cond = [df[c] == other[f"_k_{c}"] for c in group_cols] + [df[pos_col] == other["_k_pos"]]
    out = df.join(other, on=cond, how="left")
    return out.drop(*[f"_k_{c}" for c in group_cols], "_k_pos")


def group_sizes(df: DataFrame, group_cols: list[str], out_col: str = "seq_len") -> DataFrame:
    """Add the number of rows of each group (partial aggregation before the shuffle)."""
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(out_col))
    return df.join(sizes, on=group_cols)


def running_sum(df: DataFrame, group_cols: list[str], pos_col: str, value: Column, out_col: str,
                block: int = BLOCK) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows up to and including this one."""
    d = _blocked(df, pos_col, block).withColumn("_val", F.coalesce(value, F.lit(0)))
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum("_val").over(inside))
    carry = d.groupBy(*group_cols, "_blk").agg(F.sum("_val").alias("_tot"))
    earlier = _by(group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(*group_cols, "_blk", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_base"))
    d = d.join(carry, on=[*group_cols, "_blk"], how="left")
    return d.withColumn(out_col, (F.col("_base") + F.col("_in")).cast("bigint")).drop("_blk", "_val", "_in", "_base")
