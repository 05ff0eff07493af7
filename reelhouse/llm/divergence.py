"""How far the sources of a corpus differ in their words.

For each language, every pair of sources is compared over all terms, and each
source is compared with its whole language to show the terms that it favours.

Terms are dealt into blocks of a bounded size.  In a block, each source is a
binary tree over its term counts.  Equal subtrees of any source, at any place,
are one node, so the many terms that two sources use equally rarely are few
nodes.  Two trees are walked together from the root; each pair of nodes that
meets is followed and priced once, however often it occurs.  Spark adds up the
blocks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import new_folder
from reelhouse.tables import read_table

LEAST_DOCUMENTS = 30
TOP_TERMS = 50

# Counts are raised by this before they become shares, and shares are whole numbers of this size.
SMOOTHING = 5
SCALE = 1_000_000_000

# Terms in a block, sources compared in one task, and counts that a task holds before it passes them on.
BLOCK = 4096
TILE = 128
_HELD = 400_000

# Runs of letters; every byte above 0x7F belongs to a character outside ASCII.
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def term_counts(docs: DataFrame) -> DataFrame:
    """For each ``lang``, ``source`` and ``term`` its occurrences ``n`` and documents ``docs``.

    Every group also has one row without a term, with its number of documents.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in found.items():
                terms = [*in_docs]
                size = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array([t and t.decode() for t in terms], pa.string()), pa.array([n[t] for t in terms], pa.int64()),
                     pa.array([in_docs[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
                n, in_docs = found[lang.as_py(), source.as_py()]
                terms = _TERM.findall(text.as_py().encode().lower())
                n.update(terms)
                in_docs.update({None, *terms})
            if sum(len(in_docs) for _, in_docs in found.values()) > _HELD:
                yield from rows()
        yield from rows()

    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return filled.mapInArrow(scan, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms, as a whole number."""
    exact = [c.cast("decimal(20,0)") for c in (n + SMOOTHING, total + SMOOTHING * terms)]
    return 1 + F.call_function("div", exact[0] * F.lit(SCALE).cast("decimal(11,0)"), exact[1])


class Trees:
    """Binary trees over the rows of a matrix of counts, in which equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        # A count of -1 fills the tree up and costs nothing.
        filled = np.full((len(counts), width), -1, np.int64)
        filled[:, :counts.shape[1]] = counts
        self.leaves, ids = np.unique(filled, return_inverse=True)
        ids, size, self.levels = ids.reshape(filled.shape), len(self.leaves), []
        while ids.shape[1] > 1:
            nodes, new = np.unique(ids[:, ::2] * size + ids[:, 1::2], return_inverse=True)
            self.levels.append(np.stack([nodes // size, nodes % size]))
            ids, size = new.reshape(len(counts), -1), len(nodes)
        self.roots = ids[:, 0]

    def price(self, one: int, other: int, cost: np.ndarray, other_cost: np.ndarray) -> int:
        """The sum of ``abs(cost - other_cost)`` over the leaves of two rows, given the costs of all different leaves."""
        a, b, back = self.roots[[one]], self.roots[[other]], []
        for children in reversed(self.levels):
            size = children.max() + 1
            pairs, places = np.unique(children[:, a] * size + children[:, b], return_inverse=True)
            a, b = pairs // size, pairs % size
            back.append(places.reshape(2, -1))
        prices = np.abs(cost[a] - other_cost[b])
        for places in reversed(back):
            prices = prices[places].sum(axis=0)
        return int(prices[0])


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Prices of all pairs of sources in one block of terms that belong to a pair of tiles."""
    groups, used = block[block["term"].isna()], block[block["term"].notna()]
    sources, totals, tiles = (groups[c].tolist() for c in ("source", "total", "tile"))
    row, (term, terms) = pd.Index(sources).get_indexer(used["source"]), pd.factorize(used["term"])
    # Frequent terms come first, so that the rare ones form large subtrees of zeros and ones.
    place = np.empty(len(terms), np.int64)
    place[np.argsort(-np.bincount(term, used["n"], len(terms)), kind="stable")] = np.arange(len(terms))
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[row, place[term]] = used["n"]
    trees = Trees(counts)
    lang, low, high, size = groups.iloc[0][["lang", "low", "high", "terms"]]
    costs = [np.array([0 if n < 0 else 1 + SCALE * (n + SMOOTHING) // (total + SMOOTHING * int(size))
                       for n in trees.leaves.tolist()]) for total in totals]
    rows = [(lang, *sorted((sources[i], sources[j])), trees.price(i, j, costs[i], costs[j]))
            for j in range(len(sources)) for i in range(j) if {tiles[i], tiles[j]} == {low, high}]
    return pd.DataFrame(rows, columns=["lang", "one", "other", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their smoothed shares of its terms.

    Terms are runs of letters, with A-Z in lower case, that stand in at least
    ``least_documents`` documents of the language.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: for part ``pair``
    every other source of the language with the sum of all differences in
    share, the most different first; for part ``term`` the ``top`` terms that
    the source uses more than its language does, with the difference.  Ties
    are ranked by item.

    Null in ``text``, ``lang`` or ``source`` counts as empty, and repeated
    rows as documents of their own.  Sources without terms take part with
    counts of zero.  Other columns don't matter.
    """
    spark = docs.sparkSession
    everything, folder = new_folder(spark, "term-counts"), new_folder(spark, "kept-terms")
    term_counts(docs).write.parquet(everything)
    counts = spark.read.parquet(everything)
    terms = counts.where("term is not null")
    kept = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= least_documents).drop("docs")
    terms.drop("docs").join(kept, ["lang", "term"]).write.parquet(folder)
    used = spark.read.parquet(folder)

    # One row for each source of a language, with the totals that shares need and where its counts are compared.
    langs = used.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = counts.where("term is null").select("lang", "source")
    groups = groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).alias("tiles")), "lang").join(langs, "lang", "left").fillna(
        0, ["total", "terms", "lang_total"]).withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK))).withColumn(
        "tile", F.pmod(F.xxhash64("source"), "tiles"))

    used = used.join(groups, ["lang", "source"])
    own, whole = shares(F.col("n"), F.col("total"), F.col("terms")), shares(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    favoured = used.select("lang", "source", F.col("term").alias("item"), (own - whole).alias("value")).where("value > 0")

    columns = ["lang", "source", "term", "n", "total", "terms", "tile", "tiles", "block"]
    dealt = used.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).select(columns).unionByName(
        groups.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("string").alias("term"),
                      F.lit(0).cast("long").alias("n")).select(columns))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("tiles", "other")
    pairs = met.groupBy("lang", "block", "low", "high").applyInPandas(_compare, "lang string, one string, other string, value long")
    pairs = pairs.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                             F.struct(F.col("other").alias("source"), F.col("one").alias("item")))).alias("pair")
    return _ranked(pairs.select("lang", both, "value").select("lang", "pair.*", "value"), "pair").unionByName(
        _ranked(favoured, "term").where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ from one another, and the terms that each favours."""
    return audit(read_table(spark, root, "documents"))
