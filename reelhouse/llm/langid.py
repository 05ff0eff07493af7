"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords, all runs of two to
four bytes, hashed into a fixed number of buckets; a linear softmax on top
gives the language.  The model is fitted by stochastic gradient descent on a
bounded sample, and part of the sample calibrates it: a temperature makes the
scores probabilities, and a limit says below which score a text is rejected.

Once fitted, embedding and softmax are one table with a row for each bucket,
so a whole text of any length is scored by look-ups and one sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.columns import set_aside
from reelhouse.llm.samples import balanced, crc_of_id
from reelhouse.llm.textscan import texts
from reelhouse.tables import read_table

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
DIMENSIONS = 16

# Texts of each language that the model is fitted on.
PER_LANGUAGE = 700

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size`` bytes from each position on, capitals as small letters."""
    data = _SMALL[data].astype(np.uint32)
    code = data[:len(data) - size + 1].copy() if len(data) >= size else data[:0].copy()
    for k in range(1, size):
        code = code * np.uint32(0x01000193) ^ data[k:len(data) - size + 1 + k]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _average(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their shares of its subwords."""
    data = np.frombuffer(text.encode(), np.uint8)
    buckets, counts = np.unique(np.concatenate([subwords(data, size) for size in SIZES]), return_counts=True)
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


def _dense(averages: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    out = np.zeros((len(averages), BUCKETS), np.float32)
    for row, (buckets, shares) in zip(out, averages, strict=True):
        row[buckets] = shares
    return out


@dataclass
class LanguageModel:
    """A score for each bucket and language, and where the model starts to guess."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of each language for the texts of a chunk."""
        n = len(offsets) - 1
        sums, count = np.zeros((n, len(self.languages))), np.zeros(n)
        for size in SIZES:
            codes = subwords(data, size)
            length = np.maximum(np.diff(offsets) - size + 1, 0)
            count += length
            some = np.flatnonzero(length)
            if not len(some):
                continue
            # Sums run from the start of a text to its last subword; what lies between texts is cut off.
            bounds = np.stack([offsets[some], offsets[some] + length[some]], axis=1).ravel()
            bounds = bounds[:-1] if bounds[-1] == len(codes) else bounds
            for k in range(len(self.languages)):
                sums[some, k] += np.add.reduceat(self.table[k][codes], bounds)[::2]
        return _softmax(sums / np.maximum(count, 1)[:, None] + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(samples: list[tuple[str, str]], epochs: int = 12, rate: float = 60.0) -> LanguageModel:
    """Fit a model to (text, language) pairs; every fifth pair only calibrates it."""
    languages = sorted({lang for _, lang in samples})
    random = np.random.default_rng(1)
    samples = [samples[k] for k in random.permutation(len(samples))]
    x = [_average(text) for text, _ in samples]
    y = np.eye(len(languages), dtype=np.float32)[[languages.index(lang) for _, lang in samples]]
    aside = np.arange(len(samples)) % 5 == 4
    learn = np.flatnonzero(~aside)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.5, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(learn), max(1, len(learn) // 32)):
            some = _dense([x[k] for k in rows])
            hidden = some @ embedding
            error = (_softmax(hidden @ weights + bias) - y[rows]) / len(rows)
            step = rate * (1 - epoch / epochs)
            embedding -= step * (some.T @ (error @ weights.T))
            weights -= step / 50 * (hidden.T @ error)
            bias -= step / 500 * error.sum(axis=0)
    held = np.flatnonzero(aside) if aside.any() else learn
    scores = np.stack([(shares @ embedding[buckets]) @ weights + bias for buckets, shares in (x[k] for k in held)])
    truth = y[held].astype(bool)
    heat = min(np.geomspace(0.1, 10, 41), key=lambda t: -np.log(_softmax(scores / t)[truth] + 1e-12).mean())
    best = _softmax(scores / heat).max(axis=1)
    right = best[scores.argmax(axis=1) == truth.argmax(axis=1)]
    # One in a thousand texts whose language is found may be rejected, and none that is likelier right than wrong.
    limit = min(0.5, float(np.quantile(right, 0.001))) if len(right) else 0.5
    return LanguageModel(languages, np.ascontiguousarray((embedding @ weights / heat).T), bias / heat, limit)


def learn_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model to the ``text`` and ``lang`` of about ``per_language`` documents of each language."""
    labelled = docs.where("lang is not null and text is not null")
    rows = (balanced(labelled, "lang", per_language)
            .where(F.col("text").rlike(r"\p{L}")).select("text", "lang").collect())
    return fit([(row[0], row[1]) for row in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to the documents, or to ``columns`` of them.

    A text that is null or has no letter is ``und`` with score 0 and rejected,
    and so is every text where there was nothing to learn from.  Columns named
    as the new ones are replaced.
    """
    added = ["lang_pred", "lang_score", "lang_rejected"]
    columns = [c for c in (docs.columns if columns is None else columns) if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            letters = np.array([bool(text and _LETTER.search(text)) for text in batch.column("text").to_pylist()], bool)
            names, scores = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
            if model is not None:
                for at, to, data, offsets in texts(batch.column("text")):
                    found = model.probabilities(data, offsets)
                    names[at:to] = np.array(model.languages, object)[found.argmax(axis=1)]
                    scores[at:to] = found.max(axis=1)
                names[~letters], scores[~letters] = UNKNOWN, 0.0
            rejected = (names == UNKNOWN) | (scores < (model.reject_below if model else 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(names, pa.string()),
                                              pa.array(scores), pa.array(rejected.astype(bool))], [*columns, *added])

    return docs.mapInArrow(scan, T.StructType([
        *docs.select(columns).schema, T.StructField("lang_pred", T.StringType()),
        T.StructField("lang_score", T.DoubleType()), T.StructField("lang_rejected", T.BooleanType())]))


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Keep the documents whose language the model recognises, with their columns as they are."""
    docs, restore = set_aside(docs, ["lang_pred", "lang_score", "lang_rejected"])
    return restore(identify(docs, model).where("not lang_rejected"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model that has not seen a third of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", crc_of_id(3) == 1)
    found = identify(docs.select("doc_id", "held_out", "text"), learn_languages(docs.where("not held_out")),
                     ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
