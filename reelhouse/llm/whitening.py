"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are rounded to a grid, so equal ones can be grouped.  Each distinct
vector then stands for all its copies: it is fitted with their number as its
weight, whitened once and joined back to their rows by a digest.  Tasks add up
weighted products of centred vectors; the driver only sees their totals, whose
size depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import new_folder
from reelhouse.tables import read_table

COMPONENTS = 8
# Steps of the grid in one unit, and what is added to make common coordinates positive.
STEPS = 1024
ORIGIN = 100_000


def on_grid(vector: Column, steps: int = STEPS, origin: int = ORIGIN) -> Column:
    """A vector's coordinates as whole grid steps; null if it is null or has null or non-finite entries."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(good, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + origin))


def _digest(x: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(",", x.cast("array<string>")), 256))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(distinct: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(vectors, weights)`` over all batches, entry by entry."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x")), batch.column("weight").to_numpy()).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    entries = distinct.mapInArrow(scan, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([row[0] for row in entries.groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").select("s").collect()])


def _deviations(x: np.ndarray, sums: np.ndarray, n: int) -> list[int]:
    """For each vector the sum of ``(n * x - sums) ** 2``, in whole numbers of any size."""
    widest = n * max(abs(int(x.max())), abs(int(x.min()))) + int(np.abs(sums).max())
    if widest ** 2 * x.shape[1] >= 1 << 63:
        x, sums = x.astype(object), sums.astype(object)
    return ((n * x - sums) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = True) -> DataFrame:
    """Whiten the ``embedding`` of each row on the grid of :func:`on_grid`.

    Returns ``vec_id`` and, for each row: ``n``, the total weight of the fit;
    ``deviation``, ``n * n`` times the squared distance from the mean, exactly;
    ``whitened``, the vector on the components of largest variance, each
    scaled to unit variance; ``explained``, the share of all variance that
    each component holds; and ``identity_error``, the largest distance of an
    entry of the whitened vectors' covariance from the identity matrix.

    A distinct vector weighs as much as it has rows, or one if not
    ``by_copies``.  Vectors that are null or hold null or non-finite entries
    are left out, and so are those whose length is not the most common one
    (the smallest of several).  Rows that repeat an id or have none are rows
    like others.  Components without variance are left out, so equal vectors
    have empty lists.  Other columns don't matter.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    folder = new_folder(spark, "distinct-vectors")
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    rows.groupBy("x").agg(weight.alias("weight")).write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("d")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), "d").first()
    d, n = lengths or (0, 0)
    distinct = distinct.where(F.size("x") == d)
    if n:
        sums = _total(distinct, lambda x, w: w @ x, "long")
        mean = sums / n

        def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred * w[:, None]).T @ centred

        covariance = _total(distinct, products, "double").reshape(d, d) / n
        values, axes = np.linalg.eigh(covariance)
        best = [k for k in np.argsort(-values) if values[k] > values.max() * d * np.finfo(float).eps][:components]
        scaled = axes[:, best] / np.sqrt(values[best])
        explained = (values[best] / values.sum()).tolist() if best else []

        def spread(x: np.ndarray, w: np.ndarray) -> np.ndarray:
            z = (x - mean) @ scaled
            return (z * w[:, None]).T @ z

        error = float(np.abs(_total(distinct, spread, "double").reshape(len(best), -1) / n - np.eye(len(best))).max()) if best else 0.0
    else:
        sums, mean, scaled, explained, error = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), [], 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                z = (x - mean) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest"), pa.array([Decimal(v) for v in _deviations(x, sums, n)], pa.decimal128(38, 0)),
                     pa.array([*z], pa.list_(pa.float64()))], ["digest", "deviation", "whitened"])

    placed = distinct.select(_digest(F.col("x")).alias("digest"), "x").mapInArrow(
        project, "digest binary, deviation decimal(38,0), whitened array<double>")
    return rows.select("vec_id", _digest(F.col("x")).alias("digest")).join(placed, "digest").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the eight components of largest variance, one row for each component."""
    found = whiten(read_table(spark, root, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("k", "part")
    return found.select("vec_id", "n", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
