"""Exact removal of repeated passages by relative Lempel-Ziv parsing.

The corpus itself is the reference.  Its phrases, all windows of a fixed
number of words, are indexed in blocks; each document is parsed against every
block.  While the windows from a position on occur earlier in the corpus the
current factor grows, and where one does not, the factor ends.  Each window is
looked up on its own, those that straddle the boundary of two factors as well,
so a factor is at least one window long and no repeated window is missed.  The
words of factors are duplicates.

A window goes to the block that its rarest-looking phrase names: the smallest
hash among the shorter phrases inside it.  Neighbouring windows mostly share
it, so they travel together and cost little more than their hashes.  A task
first settles repeats among its own documents and sends each window once, so a
passage that many documents share stays small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import keep_small, sparing
from reelhouse.llm.textscan import BLANKS, EXACT, byte_table, covered, run_hashes, texts, words
from reelhouse.tables import read_table

WORD_BYTES = byte_table(BLANKS, True)

WINDOW_WORDS = 20
# Text whose windows one block of the index holds, in bytes.
BLOCK_BYTES = 6 << 20
# Bytes of an average word, windows that a task compares at once, and the part of the texts that is one in so many.
_WORD_BYTES = 6
_HELD = 500_000
_SAMPLED = 64

_RANGES = "part int, ids array<long>, marks array<int>, spans array<array<int>>"
_SENT = "block int, windows binary, " + _RANGES


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each value, byte by byte, so that leading zeros lie together and compress."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _from_planes(raw: memoryview, n: int, size: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :size] = np.frombuffer(raw, np.uint8).reshape(size, n).T
    return out.view("<u8").ravel()


def _deltas(values: np.ndarray) -> np.ndarray:
    return np.diff(values.astype(np.int64), prepend=0).view(np.uint64)


# Each window is its document, the document's mark, its first word and its hash, in bytes.
_FIELDS = (8, 4, 4, 7)


def _pack(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> bytes:
    return b"".join(_planes(v, size) for v, size in
                    zip((_deltas(ids), _deltas(marks), _deltas(starts), hashes), _FIELDS, strict=True))


def _unpack(raw: bytes) -> list[np.ndarray]:
    n, at, out = len(raw) // sum(_FIELDS), 0, []
    for size in _FIELDS:
        out.append(_from_planes(memoryview(raw)[at:at + n * size], n, size))
        at += n * size
    ids = np.cumsum(out[0].view(np.int64))
    marks, starts = (np.cumsum(x.astype(np.uint32), dtype=np.uint32).view(np.int32) for x in out[1:3])
    return [ids, marks, starts, out[3]]


def repeated(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows also start earlier: in a smaller document, or before in the same one."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.zeros(len(hashes), bool)
    shared[1:] |= same
    shared[:-1] |= same
    order = order[shared]
    order = order[np.lexsort((starts[order], ids[order], hashes[order]))]
    out = np.zeros(len(hashes), bool)
    if len(order):
        h, i, s = hashes[order], ids[order], starts[order]
        new = np.ones(len(order), bool)
        new[1:] = h[1:] != h[:-1]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        out[order] = (i != i[first]) | (s != s[first])
    return out


def _ranges(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
    """Runs of consecutive windows for each document, as (id, mark, [first, end, first, end ...])."""
    order = np.lexsort((starts, marks, ids))
    ids, marks, starts = ids[order], marks[order], starts[order]
    if not len(ids):
        return
    text = np.ones(len(ids), bool)
    text[1:] = (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])
    run = text.copy()
    run[1:] |= starts[1:] > starts[:-1] + 1
    begin = np.flatnonzero(run)
    spans = np.stack([starts[begin], starts[np.append(begin[1:], len(ids)) - 1] + 1], axis=1)
    cuts = np.append(np.searchsorted(begin, np.flatnonzero(text)), len(begin))
    for k, at in enumerate(np.flatnonzero(text)):
        yield int(ids[at]), int(marks[at]), spans[cuts[k]:cuts[k + 1]].ravel().tolist()


def _by_part(found: Iterator[tuple[int, int, list[int]]], parts: int, names: list[str]) -> pa.RecordBatch:
    """Ranges of windows as one row for each part of the corpus that holds their documents."""
    rows: dict = defaultdict(lambda: ([], [], []))
    for doc_id, mark, spans in found:
        for held, value in zip(rows[(doc_id ^ mark) % parts], (doc_id, mark, spans), strict=True):
            held.append(value)
    ids, marks, spans = zip(*rows.values(), strict=True) if rows else ((), (), ())
    columns = {"part": pa.array([*rows], pa.int32()), "ids": pa.array(ids, pa.list_(pa.int64())),
               "marks": pa.array(marks, pa.list_(pa.int32())), "spans": pa.array(spans, pa.list_(pa.list_(pa.int32())))}
    empty = {"block": pa.nulls(len(rows), pa.int32()), "windows": pa.nulls(len(rows), pa.binary())}
    return pa.RecordBatch.from_arrays([(columns | empty)[c] for c in names], names)


def _smallest_inside(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum over ``size`` consecutive values, from each position on."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def _windows(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """All windows of a column of texts, chunk by chunk: row, first word, hash, and hash of the rarest-looking phrase."""
    inner = (size * 3 + 4) // 5
    for at, _, data, offsets in texts(column):
        found = words(data, offsets, WORD_BYTES)
        begin = found.window_starts(size)
        if len(begin):
            codes = run_hashes(EXACT[data], found.starts, found.ends)
            phrases = np.arange(len(codes) - inner + 1)
            anchors = _smallest_inside(run_hashes(codes, phrases, phrases + inner), size - inner + 1)[begin]
            text = np.searchsorted(found.first, begin, "right") - 1
            yield text + at, begin - found.first[text], run_hashes(codes, begin, begin + size), anchors


def _common_phrases(docs: DataFrame, size: int, block_windows: int) -> np.ndarray:
    """Phrases that by themselves would fill much of a block, judged by a sample of the texts.

    Their windows are dealt out one by one, which changes where they are
    compared but not the result.  There are at most a few for each block.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, anchors in _windows(batch.column("text"), size):
                phrases, n = np.unique(anchors, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(n)], ["phrase", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "mark"), F.lit(_SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") * _SAMPLED * 4 > block_windows).select("phrase").collect()
    return np.array(sorted(row[0] for row in common), np.int64).view(np.uint64)


def _send_windows(size: int, blocks: int, common: np.ndarray):
    names = ["block", "windows", "part", "ids", "marks", "spans"]

    def settle(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """Report the repeats among a few texts and send each of their different windows to its block."""
        ids, marks, starts, hashes, block = (np.concatenate(x) for x in zip(*parts, strict=True))
        again = repeated(hashes, ids, starts)
        yield _by_part(_ranges(ids[again], marks[again], starts[again]), blocks, names)
        new = np.flatnonzero(~again)
        new = new[np.argsort(block[new], kind="stable")]
        cuts = np.flatnonzero(np.diff(block[new], prepend=-1))
        packed = [_pack(ids[k], marks[k], starts[k], hashes[k]) for k in np.split(new, cuts[1:])]
        unknown = [pa.nulls(len(packed), column.type) for column in _by_part(iter(()), blocks, names[2:]).columns]
        yield pa.RecordBatch.from_arrays([pa.array(block[new[cuts]]), pa.array(packed, pa.binary()), *unknown], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "mark"))
            for row, starts, hashes, anchors in _windows(batch.column("text"), size):
                block = np.where(np.isin(anchors, common), hashes, anchors) % np.uint64(blocks)
                parts.append((ids[row], marks[row], starts, hashes, block.astype(np.int32)))
                held += len(row)
                if held > _HELD:
                    yield from settle(parts)
                    parts, held = [], 0
        if parts:
            yield from settle(parts)

    return scan


def _compare_block(parts: int):
    names = ["part", "ids", "marks", "spans"]

    def compare(rows: pa.Table) -> pa.Table:
        packed = [_unpack(raw) for raw in rows.column("windows").to_pylist() if raw is not None]
        known = rows.filter(rows.column("part").is_valid()).select(names)
        if not packed:
            return known
        ids, marks, starts, hashes = (np.concatenate(x) for x in zip(*packed, strict=True))
        again = repeated(hashes, ids, starts)
        found = _by_part(_ranges(ids[again], marks[again], starts[again]), parts, names)
        return pa.concat_tables([known, pa.Table.from_batches([found]).cast(known.schema)])

    return compare


def _repeats(docs: DataFrame, window_words: int, block_bytes: int) -> tuple[DataFrame, int]:
    """Ranges of repeated windows, gathered by the part of the corpus that holds their documents, and the number of parts."""
    keep_small(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", "text", _mark())
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    common = _common_phrases(docs, window_words, block_bytes // _WORD_BYTES)
    sent = docs.mapInArrow(_send_windows(window_words, parts, common), _SENT)
    # Ranges that a task has settled itself only pass through.
    return sent.groupBy(F.coalesce("block", "part").alias("place")).applyInArrow(_compare_block(parts), _RANGES), parts


def repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Ranges of window starts that repeat earlier text: ``doc_id``, ``mark``, ``spans`` (first, end, first, end ...).

    ``mark`` tells texts apart that share a ``doc_id``: it is a hash of the text.
    """
    found = _repeats(docs, window_words, block_bytes)[0].select(F.explode(F.arrays_zip("ids", "marks", "spans")).alias("r"))
    return found.select(F.col("r.ids").alias("doc_id"), F.col("r.marks").alias("mark"), "r.spans")


def _mark():
    return F.hash("text").alias("mark")


def mark_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``repeats`` to each document: the ranges of its repeated windows (first, end, first, end ...), null if none.

    Documents and ranges meet part by part; a part holds about ``block_bytes`` of text.
    """
    found, parts = _repeats(docs, window_words, block_bytes)
    docs = docs.drop("repeats")
    names, schema = [*docs.columns, "repeats"], docs.withColumn("repeats", F.lit(None).cast("array<int>")).schema

    def attach(texts: pa.Table, ranges: pa.Table) -> pa.Table:
        held = defaultdict(list)
        for ids, marks, spans in zip(*(ranges.column(c).to_pylist() for c in ("ids", "marks", "spans")), strict=True):
            for doc_id, mark, span in zip(ids, marks, spans, strict=True):
                held[doc_id, mark] += span
        keys = zip(texts.column("_id").to_pylist(), texts.column("_mark").to_pylist(), strict=True)
        repeats = pa.array([held.get(key) for key in keys], pa.list_(pa.int32()))
        return pa.table([*texts.columns[:len(names) - 1], repeats], names)

    part = F.pmod(F.coalesce("doc_id", F.lit(0)).bitwiseXOR(F.hash("text").cast("long")), F.lit(parts)).cast("int")
    marked = docs.select("*", F.col("doc_id").alias("_id"), F.hash("text").alias("_mark"), part.alias("_part"))
    return marked.groupBy("_part").cogroup(found.groupBy("part")).applyInArrow(attach, schema)


def _kept_words(text: bytes, spans: list[int] | None, size: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those that no repeated window covers."""
    found = text.split()
    if not spans:
        return len(found), found
    first, end = np.array(spans[::2]), np.array(spans[1::2])
    gone = covered(first, end - first + size - 1, len(found))
    return len(found), [*compress(found, (~gone).tolist())]


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Take every passage out of the texts that repeats earlier text.

    A word goes if it lies in a window of ``window_words`` words that also
    starts in a document with a smaller ``doc_id``, or earlier in the same
    document; windows are judged on the texts as given.  Changed texts are
    their remaining words, one space apart; others stay as they are.  ``n_words``
    and ``n_removed`` are added.  Null and empty texts have no words, and rows
    without a ``doc_id`` are returned untouched and never count as a source.
    Rows that repeat a ``doc_id`` count as the same document, so equal
    positions in them do not remove each other.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(columns).withColumnsRenamed({"repeats": "_own_repeats"})
    names = [*docs.columns, "n_words", "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], batch.column("text").to_pylist()
            for k, spans in enumerate(batch.column("repeats").to_pylist()):
                n, left = _kept_words((kept[k] or "").encode(), spans, window_words)
                total.append(n)
                removed.append(n - len(left))
                if n > len(left):
                    kept[k] = b" ".join(left).decode()
            new = {"text": pa.array(kept, pa.string()), "n_words": pa.array(total, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names)

    schema = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    return mark_repeats(docs, window_words).mapInArrow(cut, schema).withColumnsRenamed({"_own_repeats": "repeats"})


@sparing
def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many words repeat earlier passages of twenty words, and a digest of the rest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist(), strict=True):
                n, left = _kept_words((text or "").encode(), spans, WINDOW_WORDS)
                rows.append((n, n - len(left), sha256(b" ".join(left)).hexdigest()))
            n, removed, digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    marked = mark_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return marked.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
