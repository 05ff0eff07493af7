"""Text quality by a sparse ensemble of rules over text statistics.

Small trees are grown one after another on a bounded sample of labelled texts.
Every path in them, from the root to any node, is a rule: a conjunction of
limits on statistics.  A logistic regression with a lasso penalty keeps few of
the rules, and those become one Spark column expression, so scoring a corpus
is counting characters and evaluating comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.samples import balanced, crc_of_id
from reelhouse.llm.textscan import BLANKS, LOWER, byte_table, run_hashes, texts, words
from reelhouse.tables import read_table

STATISTICS = ["length", "words", "word_length", "long_words", "distinct_words", "repeated_next", "top_word",
              "capitals", "digits", "symbols", "marked_words", "bare_symbols", "outside_ascii", "lines",
              "line_length", "sentence_ends"]

# Labelled texts of each label that the rules are learned from.
PER_LABEL = 6000
THRESHOLD = 0.3

_WORD = byte_table(BLANKS, True)
_CAPITAL, _DIGIT = byte_table(bytes(range(65, 91)), False), byte_table(b"0123456789", False)
_SYMBOL = byte_table(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"), False)
_LETTER = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()), True)


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of values over consecutive ranges, empty ones included."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[cuts[1:]] - total[cuts[:-1]]).astype(float)


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The statistics of each text of a chunk, one row for each text."""
    found = words(data, offsets, _WORD)
    size, n = np.diff(offsets).astype(float), np.diff(found.first).astype(float)
    some, many, letters = np.maximum(size, 1), np.maximum(n, 1), np.maximum(_sums(_LETTER[data], offsets), 1)
    lengths = found.ends - found.starts
    codes, text = run_hashes(LOWER[data], found.starts, found.ends), found.text_of()
    again = np.append(False, (codes[1:] == codes[:-1]) & (text[1:] == text[:-1]))
    order = np.lexsort((codes, text))
    new = np.ones(len(codes), bool)
    new[1:] = (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])
    at, most = np.flatnonzero(new), np.zeros(len(n))
    np.maximum.at(most, text[order][at], np.diff(np.append(at, len(codes))))
    symbol = _SYMBOL[data]
    lines = _sums(data == 10, offsets) + 1
    columns = [np.log1p(size), np.log1p(n), _sums(lengths, found.first) / many, _sums(lengths > 15, found.first) / many,
               _sums(new, found.first) / many, _sums(again, found.first) / many, most / many,
               _sums(_CAPITAL[data], offsets) / letters, _sums(_DIGIT[data], offsets) / some,
               _sums(symbol, offsets) / some, _sums(symbol[found.ends - 1], found.first) / many,
               _sums(symbol[found.starts] & (lengths == 1), found.first) / many, _sums(data > 127, offsets) / some,
               np.log1p(lines), n / lines, _sums(data[found.ends - 1] == 46, found.first) / many]
    return np.stack(columns, axis=1)


def statistics(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the documents and the array ``statistics`` of their texts; null counts as empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(data, offsets) for _, _, data, offsets in texts(batch.column("text"))]
            flat = np.concatenate(found).ravel() if found else np.zeros(0)
            cuts = np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.ListArray.from_arrays(cuts, flat)],
                                             [*columns, "statistics"])

    return docs.mapInArrow(scan, T.StructType([*docs.select(columns).schema,
                                               T.StructField("statistics", T.ArrayType(T.DoubleType()))]))


# A rule: limits as (statistic, whether it must lie above the limit, limit).
Rule = tuple[tuple[int, bool, float], ...]


@dataclass
class RuleModel:
    """Weighted rules on top of a base score."""

    base: float
    rules: list[tuple[float, Rule]]

    def column(self, values: Column) -> Column:
        """The probability of the good label as an expression over the array of statistics."""
        def holds(rule: Rule) -> Column:
            return reduce(Column.__and__, (values[k] > F.lit(at) if above else values[k] <= F.lit(at)
                                           for k, above, at in rule))

        total = reduce(Column.__add__, (F.when(holds(rule), F.lit(w)).otherwise(F.lit(0.0)) for w, rule in self.rules),
                       F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, cuts: list[np.ndarray], binned: np.ndarray, residual: np.ndarray, rows: np.ndarray,
          depth: int, path: Rule, rules: dict[Rule, None], output: np.ndarray) -> None:
    """Split rows where the residuals differ most, note each node's path and write the leaves' means."""
    if path:
        rules[path] = None
    best = (1e-9, 0, 0)
    total, n = residual[rows].sum(), len(rows)
    if depth and n >= 40:
        for k, limits in enumerate(cuts):
            if not len(limits):
                continue
            count = np.cumsum(np.bincount(binned[rows, k], minlength=len(limits) + 1))[:-1]
            left = np.cumsum(np.bincount(binned[rows, k], residual[rows], len(limits) + 1))[:-1]
            fits = (count >= 10) & (n - count >= 10)
            gain = np.where(fits, left**2 / np.maximum(count, 1) + (total - left)**2 / np.maximum(n - count, 1), 0)
            gain = gain - total**2 / n
            at = int(gain.argmax())
            if fits[at] and gain[at] > best[0]:
                best = (float(gain[at]), k, at)
    if best[0] <= 1e-9:
        output[rows] = total / n
        return
    _, k, at = best
    above = binned[rows, k] > at
    for side in (False, True):
        _grow(x, cuts, binned, residual, rows[above == side], depth - 1, (*path, (k, side, float(cuts[k][at]))), rules, output)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 2e-4) -> RuleModel:
    """Learn rules for labels 0 and 1.  With one label only, the model is that label's constant score."""
    random, n = np.random.default_rng(3), len(y)
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    if n < 40 or y.min() == y.max():
        return RuleModel(base, [])
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, 60)))[:-1] for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
    score, rules = np.full(n, base), {}
    for _ in range(trees):
        residual, output = y - 1 / (1 + np.exp(-score)), np.zeros(n)
        rows = np.sort(random.choice(n, max(40, n // 2), replace=False))
        _grow(x, cuts, binned, residual, rows, depth, (), rules, output)
        score += 2 * output
    names = [*rules]
    holds = np.stack([np.logical_and.reduce([(x[:, k] > at) == above for k, above, at in rule]) for rule in names], axis=1)
    spread = np.maximum(holds.std(axis=0), 0.02)
    z = (holds / spread).astype(np.float32)
    # Accelerated proximal gradient steps: a logistic step, then the lasso's shrinking towards zero.
    step = 4 / float(np.linalg.norm(z.T @ z / n, 2))
    w, ahead, momentum, free = np.zeros(len(names)), np.zeros(len(names)), 1.0, base
    for _ in range(600):
        error = 1 / (1 + np.exp(-(z @ ahead + free))) - y
        new = ahead - step * (z.T @ error / n)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        free -= error.mean()
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / after * (new - w), new, after
    return RuleModel(float(free), [(float(a / s), rule) for a, s, rule in zip(w, spread, names, strict=True) if abs(a) > 1e-6])


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> RuleModel:
    """Fit the rules to ``labels`` (``doc_id``, ``quality`` 0 or 1), about ``per_label`` texts of each."""
    chosen = balanced(labels.where("doc_id is not null and quality in (0, 1)").dropDuplicates(["doc_id"]), "quality", per_label)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    rows = statistics(marked, ["quality"]).collect()
    return fit(np.array([r["statistics"] for r in rows]).reshape(-1, len(STATISTICS)), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: RuleModel, columns: list[str]) -> DataFrame:
    """``columns`` of the documents with ``quality_score``, the probability that a text is good."""
    return statistics(docs, columns).select(*columns, model.column(F.col("statistics")).alias("quality_score"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, by rules that have not seen the labels of a fifth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", crc_of_id(5) == 0)
    model = learn_quality(docs, read_table(spark, root, "labels").where(crc_of_id(5) != 0))
    scored = score_quality(docs, model, ["doc_id", "held_out"]).withColumnRenamed("quality_score", "score")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
