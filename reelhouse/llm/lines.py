"""Reversible removal of lines that many documents share.

The index of lines is cut into shards by the hash of the line.  A shard is one
row: a cuckoo filter over all its lines, and the exact table behind it with
the number of documents that hold each line and the last of them.  Documents
are added in batches of any size.  A line that the filter does not hold is new
and is appended; only the others are looked up in the table.  Documents can be
taken out again: counts go down, and a line that no document holds any more
leaves the filter and the table.

Lines are counted within each batch of rows before they are shuffled, so a
line that a third of all documents hold is a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.columns import set_aside
from reelhouse.llm.cuckoo import CuckooFilter
from reelhouse.llm.textscan import BLANKS
from reelhouse.session import shared_folder
from reelhouse.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Text whose lines one shard holds, in bytes.
SHARD_BYTES = 64 << 20

INDEX = "shard int, filter binary, lines binary, counts binary, lasts binary"
_BLANK_CHARS = BLANKS.decode()


def line_keys(text: str, min_chars: int) -> list[int | None]:
    """For each line, the hash of its trimmed and lower-cased form, or None if that is shorter than ``min_chars``."""
    out = []
    for line in text.split("\n"):
        line = line.strip(_BLANK_CHARS)
        out.append(xxhash.xxh3_64_intdigest(line.encode().lower()) if len(line) >= min_chars else None)
    return out


def _count_lines(min_chars: int, shards: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = {*line_keys(text or "", min_chars)} - {None}
                keys.extend(found)
                ids.extend([doc_id] * len(found))
            keys, counts, lasts = _summed(np.array(keys, np.uint64), np.ones(len(keys), np.int64), np.array(ids, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array((keys % np.uint64(shards)).astype(np.int32)), pa.array(keys.view(np.int64)),
                 pa.array(counts), pa.array(lasts)], ["shard", "line", "n", "last"])

    return scan


def _summed(keys: np.ndarray, counts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts, lasts
    order = np.argsort(keys)
    keys, counts, lasts = keys[order], counts[order], lasts[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(counts, at), np.maximum.reduceat(lasts, at)


def _update(key: tuple, held: pa.Table, changes: pa.Table, sign: int) -> pa.Table:
    """Apply the counted lines of a batch to one shard."""
    lines, counts, lasts = _summed(changes.column("line").to_numpy().view(np.uint64),
                                   changes.column("n").to_numpy(), changes.column("last").to_numpy())
    if held.num_rows:
        row = held.to_pylist()[0]
        known, n, last = (np.frombuffer(row[c], t).copy() for c, t in
                          (("lines", np.uint64), ("counts", np.int64), ("lasts", np.int64)))
        seen = CuckooFilter.from_bytes(row["filter"])
    else:
        known, n, last = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        seen = CuckooFilter(len(lines))
    maybe = np.flatnonzero(seen.holds(lines))
    at = np.searchsorted(known, lines[maybe])
    there = (at < len(known)) & (known[np.minimum(at, len(known) - 1)] == lines[maybe]) if len(known) else at < 0
    at, old = at[there], maybe[there]
    n[at] += sign * counts[old]
    if sign > 0:
        last[at] = np.maximum(last[at], lasts[old])
        new = np.delete(np.arange(len(lines)), old)
        known, n, last = (np.concatenate(x) for x in ((known, lines[new]), (n, counts[new]), (last, lasts[new])))
        order = np.argsort(known)
        known, n, last = known[order], n[order], last[order]
        if len(known) > seen.tags.size * 0.9:
            seen, new = CuckooFilter(2 * len(known)), slice(0)
            seen.add(known)
        seen.add(lines[new])
    else:
        seen.remove(known[n <= 0])
        known, last, n = known[n > 0], last[n > 0], n[n > 0]
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": [seen.to_bytes()],
                     "lines": [known.tobytes()], "counts": [n.tobytes()], "lasts": [last.tobytes()]})


def _changed(index: DataFrame, docs: DataFrame, shards: int, min_chars: int, sign: int) -> DataFrame:
    counted = (docs.where("doc_id is not null").select("doc_id", "text")
               .mapInArrow(_count_lines(min_chars, shards), "shard int, line long, n long, last long"))
    return (index.groupBy("shard").cogroup(counted.groupBy("shard"))
            .applyInArrow(lambda key, held, changes: _update(key, held, changes, sign), INDEX))


def index_lines(docs: DataFrame, min_chars: int = MIN_CHARS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """A new index of the documents' lines; store it as a table to keep it.

    The number of shards follows from the size of the texts and stays for the
    life of the index; give a small ``shard_bytes`` to one that is to grow.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    empty = docs.sparkSession.range(size // shard_bytes + 1).selectExpr(
        "cast(id as int) shard", "cast(null as binary) filter", *(f"cast('' as binary) {c}" for c in ("lines", "counts", "lasts")))
    empty = empty.withColumn("filter", F.lit(CuckooFilter(0).to_bytes()))
    return _changed(empty, docs, size // shard_bytes + 1, min_chars, 1)


def add_documents(index: DataFrame, docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The index with more documents in it."""
    return _changed(index, docs, index.count(), min_chars, 1)


def remove_documents(index: DataFrame, docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The index without documents that were added before.

    The last document that holds a line is known from the lines added; where
    it is removed itself, run :func:`repeated_lines` with ``holders``.
    """
    return _changed(index, docs, index.count(), min_chars, -1)


def repeated_lines(index: DataFrame, min_documents: int = MIN_DOCUMENTS, holders: DataFrame | None = None,
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines in at least ``min_documents`` documents: ``line`` (hash), ``last`` (the largest ``doc_id`` with it).

    After removals, give the remaining documents as ``holders``: the last one
    is then taken from them.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines, counts, lasts in zip(*(batch.column(c).to_pylist() for c in ("lines", "counts", "lasts")), strict=True):
                often = np.frombuffer(counts, np.int64) >= min_documents
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)[often]) for x in (lines, lasts)],
                                                 ["line", "last"])

    found = index.select("lines", "counts", "lasts").mapInArrow(unpack, "line long, last long")
    if holders is None:
        return found
    held = _lines_of(holders, min_chars).join(found.select("line"), "line")
    return held.groupBy("line").agg(F.max("doc_id").alias("last"))


def _lines_of(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each document and line hash."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[*({*line_keys(text or "", min_chars)} - {None})] for text in batch.column("text").to_pylist()]
            lines = np.array([k for keys in found for k in keys], np.uint64).view(np.int64)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(x) for x in found])), pa.array(lines)],
                                             ["doc_id", "line"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(scan, "doc_id long, line long")


def _mark_lines(docs: DataFrame, repeated: DataFrame, min_chars: int) -> DataFrame:
    """Add ``dropped_lines`` to each document: hashes of the lines it loses."""
    lost = (_lines_of(docs, min_chars).join(repeated, "line").where("doc_id <> last")
            .groupBy("doc_id").agg(F.collect_set("line").alias("dropped_lines")))
    return docs.join(lost, "doc_id", "left")


def _kept_lines(text: str, dropped: list[int] | None, min_chars: int) -> tuple[int, list[str]]:
    lines = text.split("\n")
    if not dropped:
        return len(lines), lines
    gone = {k % (1 << 64) for k in dropped}
    return len(lines), [line for line, key in zip(lines, line_keys(text, min_chars), strict=True) if key not in gone]


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Take lines that at least ``min_documents`` documents hold out of all of them but the last.

    Lines count as equal if they are so when trimmed and lower-cased in ASCII;
    shorter ones than ``min_chars`` always stay.  Other columns and unchanged
    texts stay as they are, null texts included, and a document may end up
    empty.  Rows without a ``doc_id`` are neither counted nor changed; rows that
    repeat one count each, and keep or lose a line together.
    """
    docs, restore = set_aside(docs, ["dropped_lines"])
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if not dropped else "\n".join(_kept_lines(text, dropped, min_chars)[1]) for text, dropped in
                     zip(batch.column("text").to_pylist(), batch.column("dropped_lines").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c)
                                              for c in columns], columns)

    shared_folder(docs.sparkSession)
    repeated = repeated_lines(index_lines(docs, min_chars), min_documents).checkpoint()
    return restore(_mark_lines(docs, repeated, min_chars).mapInArrow(cut, docs.schema))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many lines it loses because later documents hold them too, and a digest of the rest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lost in zip(batch.column("text").to_pylist(), batch.column("dropped_lines").to_pylist(), strict=True):
                n, left = _kept_lines(text or "", lost, MIN_CHARS)
                rows.append((n, n - len(left), sha256("\n".join(left).encode()).hexdigest()))
            n, dropped, digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(digests, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    shared_folder(spark)
    repeated = repeated_lines(index_lines(docs)).checkpoint()
    return _mark_lines(docs, repeated, MIN_CHARS).mapInArrow(
        digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
