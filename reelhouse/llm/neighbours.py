"""Approximate nearest neighbours on a graph built by NN-descent.

Equal vectors are merged into one node, which keeps the ids it stands for.
Nodes first meet in blocks of neighbours along random directions.  Then each
round joins every node with the neighbours of its neighbours: all that name a
common node are compared there, and each keeps its nearest.  Rounds end when
hardly any link is new.  A search starts
at a query's own place in the graph and walks on from the nearest nodes found
so far to their neighbours until it has nothing nearer to visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import shared_folder
from reelhouse.tables import read_table

NEIGHBOURS = 20
DIRECTIONS = 4
# The graph is done when a round renews no more than this share of its links.
SETTLED = 0.001
# Nodes compared at once along a direction, and at a common neighbour.
BLOCK = 1000
MEETING = 64

# Nearest nodes that a search remembers, and those it walks on from in one step.
BEAM = 600
STEP = 100
RESULTS = 10

_LINK = "node long, other long, distance float"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null or zero and has finite components only."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(good & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())


def merged(vectors: DataFrame, keep: int) -> DataFrame:
    """One node for each different vector: ``node`` (its smallest id), ``vector``, ``ids`` (its ``keep`` smallest)."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = vectors.select("embedding", "vec_id").withColumn("k", F.row_number().over(order)).where(F.col("k") <= keep)
    return first.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids")) \
        .select("node", F.col("embedding").alias("vector"), "ids")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def _nearest(x: np.ndarray, nodes: np.ndarray, limits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of a few nodes the nearest others that are nearer than its limit: (node, other, distance)."""
    squares = (x * x).sum(axis=1)
    d = np.maximum(squares[:, None] + squares - 2 * x @ x.T, 0)
    d[nodes[:, None] == nodes] = np.inf
    most = min(most, len(nodes))
    near = np.argpartition(d, most - 1, axis=1)[:, :most]
    rows = np.repeat(np.arange(len(nodes)), most)
    found, near = d[rows, near.ravel()], near.ravel()
    good = found < limits[rows]
    return nodes[rows[good]], nodes[near[good]], found[good]


def _rows(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    parts = [np.concatenate(x) for x in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in parts], ["node", "other", "distance"])


def _along(nodes: DataFrame, directions: int, most: int) -> DataFrame:
    """Links between near nodes within blocks of nodes that follow each other along random directions."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector")) if batch.num_rows else None
            for direction in range(directions if batch.num_rows else 0):
                place = x @ np.random.default_rng(direction).normal(size=x.shape[1]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(place), direction, np.int32)), pa.array(place)],
                    ["node", "vector", "direction", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = np.searchsorted(batch.column("direction").to_numpy(), range(directions + 1)).tolist()
            for start, end in zip(cuts, cuts[1:], strict=False):
                for at in range(start, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at))
                    ids = part.column("node").to_numpy()
                    yield _rows([_nearest(_matrix(part.column("vector")), ids, np.full(len(ids), np.inf, np.float32), most)])

    placed = nodes.select("node", "vector").mapInArrow(project, "node long, vector array<float>, direction int, place float")
    order = ["direction", "place"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _LINK)


def _meet(most: int):
    """Compare the nodes that name a common neighbour; rows are sorted by it.  Groups are cut at batches and ``MEETING``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, nodes = batch.column("common").to_numpy(), batch.column("node").to_numpy()
            limits, x = batch.column("limit").to_numpy(), _matrix(batch.column("vector"))
            cuts = np.append(np.flatnonzero(np.append(True, at[1:] != at[:-1])), len(at)).tolist()
            found = [_nearest(x[a:a + MEETING][:end - a], nodes[a:a + MEETING][:end - a], limits[a:a + MEETING][:end - a], most)
                     for start, end in zip(cuts, cuts[1:], strict=False) for a in range(start, end, MEETING)]
            yield _rows(found)

    return compare


def _keep_nearest(links: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest others of each node; a link is ``fresh`` if it was not there before.

    ``limit`` is the distance of a node's last link.  All of this takes one shuffle, by node.
    """
    node = Window.partitionBy("node")
    once = links.repartition("node").groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    nearest = once.withColumn("k", F.row_number().over(node.orderBy("distance", "other"))).where(F.col("k") <= most).drop("k")
    return nearest.withColumn("limit", F.max("distance").over(node))


def _both_ways(links: DataFrame, *more: str) -> DataFrame:
    """Each link from both of its ends, as ``node`` and ``other``; ``more`` columns are those of its first end."""
    ends = F.array(F.struct("node", "other", *more),
                   F.struct(F.col("other").alias("node"), F.col("node").alias("other"), *(F.lit(None).alias(c) for c in more)))
    return links.select(F.inline(ends)).repartition("node")


def neighbour_graph(nodes: DataFrame, neighbours: int = NEIGHBOURS, directions: int = DIRECTIONS, settled: float = SETTLED) -> DataFrame:
    """The ``neighbours`` nearest nodes found for each node: ``node``, ``other``, ``distance`` (squared)."""
    links = _keep_nearest(_along(nodes, directions, neighbours).withColumn("fresh", F.lit(True)), neighbours).checkpoint()
    while True:
        both = _both_ways(links, "limit").groupBy("node", F.col("other").alias("common")).agg(F.max("limit").alias("limit"))
        met = (both.withColumn("limit", F.max("limit").over(Window.partitionBy("node"))).join(nodes.select("node", "vector"), "node")
               .repartition("common").sortWithinPartitions("common")
               .select("common", "node", "limit", "vector").mapInArrow(_meet(neighbours), _LINK))
        links = _keep_nearest(links.select("node", "other", "distance", F.lit(False).alias("fresh")).unionByName(
            met.withColumn("fresh", F.lit(True))), neighbours).checkpoint()
        total, renewed = links.agg(F.count("*"), F.count_if("fresh")).first()
        if renewed <= settled * total:
            return links.drop("fresh", "limit")


def _distance(a: str, b: str) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") - y.cast("double")), F.lit(0.0),
                              lambda total, x: total + x * x))


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM, step: int = STEP) -> DataFrame:
    """Walk the graph from each query's node: ``query``, ``other``, ``distance`` of the nearest nodes found.

    ``queries`` has ``query`` (an id), ``start`` (its node) and ``target`` (its vector).
    """
    links = _both_ways(graph).distinct().persist()
    vectors = nodes.select(F.col("node").alias("other"), "vector")
    order = Window.partitionBy("query").orderBy("distance", "other")
    turn = Window.partitionBy("query", "visited").orderBy("distance", "other")
    found = queries.select("query", F.col("start").alias("other"), F.lit(0.0).alias("distance"), F.lit(False).alias("visited"),
                           F.lit(True).alias("next"))
    while not found.where("next").isEmpty():
        reached = (found.where("next").select("query", F.col("other").alias("node")).join(links, "node")
                   .select("query", "other").repartition("other").distinct())
        scored = (reached.join(vectors, "other").join(queries, "query")
                  .select("query", "other", _distance("vector", "target").alias("distance"), F.lit(False).alias("visited")))
        found = (found.select("query", "other", "distance", (F.col("visited") | F.col("next")).alias("visited"))
                 .unionByName(scored).repartition("query")
                 .groupBy("query", "other").agg(F.min("distance").alias("distance"), F.max("visited").alias("visited"))
                 .withColumn("k", F.row_number().over(order)).where(F.col("k") <= beam).drop("k")
                 .withColumn("next", ~F.col("visited") & (F.row_number().over(turn) <= step)).checkpoint())
    links.unpersist()
    return found.select("query", "other", "distance")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The nearest vectors found for each query, itself excepted: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are rows of ``vectors`` (``vec_id``, ``embedding``).  Vectors
    that are null, zero or not finite take no part.  Ties go to the smaller
    id; equal vectors are all found.  Fewer candidates than ``results`` give
    fewer rows, and an empty table none.
    """
    shared_folder(vectors.sparkSession)
    # Spark knows the size of tables that it holds, and spares small ones the shuffles of each round and step.
    nodes = merged(usable(vectors), results + 1).checkpoint().persist()
    targets = usable(queries).select(F.col("vec_id").alias("query"), F.col("embedding").alias("target")).distinct()
    starts = targets.join(nodes, F.col("target") == F.col("vector")).select("query", F.col("node").alias("start"), "target").persist()
    nodes.count(), starts.count()
    found = search(nodes, neighbour_graph(nodes), starts)
    order = Window.partitionBy("query").orderBy("distance", "vec_id")
    return (found.join(nodes.select(F.col("node").alias("other"), "ids"), "other")
            .select("query", "distance", F.explode("ids").alias("vec_id")).where("vec_id <> query")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", F.col("distance").alias("score")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
