"""Benchmark decontamination: find benchmark passages inside training documents.

The benchmark is cut into windows of consecutive normalised words.  Their
hashes travel to every task as a broadcast set; each task slides the same
windows over its documents, looks the hashes up and compares the words of each
hit.  Documents are read once and never shuffled.

A benchmark of any size works: it is cut into blocks of a fixed number of
words, and the documents pass one block after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.columns import set_aside
from reelhouse.llm.textscan import LOWER, byte_table, run_hashes, texts, words
from reelhouse.tables import read_table

# Letters a-z after lower-casing, digits, and everything outside ASCII.
WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), True)

WINDOW_WORDS = 10
# Words of benchmark text in one broadcast block: about 200 MB in a task.
BLOCK_WORDS = 2_000_000
_SLOTS = 1 << 22

_FOUND = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class WindowIndex:
    """The windows of one block of benchmark items, by hash."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.size = size
        self.sources: dict[int, dict[bytes, set[str]]] = {}
        self.lengths: dict[int, np.ndarray] = {}
        by_length: dict[int, set[int]] = {}
        column = pa.array([text for _, text in items], pa.string())
        for at, _, data, offsets in texts(column):
            found = words(data, offsets, WORD_BYTES)
            codes = run_hashes(LOWER[data], found.starts, found.ends)
            lowered = data.tobytes().lower()
            for k, (lo, hi) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
                length = min(size, hi - lo)
                if not length:
                    continue
                starts = np.arange(lo, hi - length + 1)
                for start, code in zip(starts, run_hashes(codes, starts, starts + length).tolist(), strict=True):
                    phrase = b" ".join(lowered[found.starts[w]:found.ends[w]] for w in range(start, start + length))
                    names = self.sources.setdefault(code, {}).setdefault(phrase, set())
                    if items[at + k][0] is not None:
                        names.add(items[at + k][0])
                    by_length.setdefault(int(length), set()).add(code)
        for length, codes in by_length.items():
            self.lengths[length] = np.array(sorted(codes), np.uint64)

    def hits(self, data: np.ndarray, found, codes: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, words, items) of each place where a window occurs."""
        lowered = None
        for length, known in self.lengths.items():
            starts = found.window_starts(length)
            hashes = run_hashes(codes, starts, starts + length)
            seen = np.zeros(_SLOTS, bool)
            seen[known & np.uint64(_SLOTS - 1)] = True
            maybe = np.flatnonzero(seen[hashes & np.uint64(_SLOTS - 1)])
            maybe = maybe[np.isin(hashes[maybe], known)]
            for start, code in zip(starts[maybe].tolist(), hashes[maybe].tolist(), strict=True):
                lowered = lowered or data.tobytes().lower()
                phrase = b" ".join(lowered[found.starts[w]:found.ends[w]] for w in range(start, start + length))
                names = self.sources[code].get(phrase)
                if names is not None:
                    yield start, length, names


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in blocks of about ``block_words`` words, held one at a time."""
    block, size = [], 0
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text) // 5 + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  block_words: int = BLOCK_WORDS, columns: list[str] | None = None) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    Adds ``benchmark_words`` (number of words), ``benchmark_hits`` (array of
    word ranges ``start``, ``end`` that lie in a window of the benchmark) and
    ``benchmark_items`` (sorted ids of the items those windows come from).  An
    item of fewer than ``window_words`` words is one window.  Null and empty
    texts have no words; an item without words matches nothing, and one
    without an id still counts as a hit.  Repeated rows are kept as they are,
    and so is every other column, or only ``columns`` where given; columns
    named as the new ones are replaced.
    """
    added = ["benchmark_words", "benchmark_hits", "benchmark_items"]
    out = (docs.drop(*added).withColumn(added[0], F.lit(0).cast("long")).withColumn(added[1], F.lit(None).cast(_FOUND))
           .withColumn(added[2], F.lit(None).cast("array<string>")))
    blocks = [docs.sparkSession.sparkContext.broadcast(WindowIndex(block, window_words))
              for block in benchmark_blocks(benchmark, block_words)]
    for index in blocks or [docs.sparkSession.sparkContext.broadcast(WindowIndex([], window_words))]:
        last = index is blocks[-1] if blocks else True
        out = _scan_block(out, index, [*columns, *added] if last and columns is not None else out.columns)
    return out


def _scan_block(docs: DataFrame, index, columns: list[str]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits, items = [], [], []
            before = batch.column("benchmark_hits").to_pylist(), batch.column("benchmark_items").to_pylist()
            for at, to, data, offsets in texts(batch.column("text")):
                found = words(data, offsets, WORD_BYTES)
                codes = run_hashes(LOWER[data], found.starts, found.ends)
                n_words.extend(np.diff(found.first).tolist())
                ranges = [[(x["start"], x["end"]) for x in old or ()] for old in before[0][at:to]]
                names = [set(old or ()) for old in before[1][at:to]]
                for start, length, sources in index.value.hits(data, found, codes):
                    k = int(np.searchsorted(found.first, start, "right")) - 1
                    ranges[k].append((start - int(found.first[k]), start - int(found.first[k]) + length))
                    names[k] |= sources
                hits.extend(_merged(r) for r in ranges)
                items.extend(sorted(n) for n in names)
            new = {"benchmark_words": pa.array(n_words, pa.int64()),
                   "benchmark_hits": pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   "benchmark_items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in columns], columns)

    return docs.mapInArrow(scan, docs.select(columns).schema)


def _merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5,
                    window_words: int = WINDOW_WORDS) -> DataFrame:
    """Take benchmark passages out of the documents' texts.

    The words of a hit go, with the characters between them; a document of
    which more than ``max_share`` of the words are hit goes as a whole.
    Documents without a hit stay as they are.
    """
    docs, restore = set_aside(docs, ["benchmark_words", "benchmark_hits", "benchmark_items"])
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("benchmark_hits").to_pylist()
            kept = batch.column("text").to_pylist()
            for k in (k for k, h in enumerate(hits) if h):
                for _, _, data, offsets in texts(batch.column("text").slice(k, 1)):
                    found, raw, at, parts = words(data, offsets, WORD_BYTES), data.tobytes(), 0, []
                    for hit in hits[k]:
                        parts.append(raw[at:found.starts[hit["start"]]])
                        at = found.ends[hit["end"] - 1]
                    kept[k] = b"".join([*parts, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.string()) if c == "text" else batch.column(c) for c in columns], columns)

    found = find_passages(docs, benchmark, window_words)
    n_hit = F.aggregate("benchmark_hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return restore(found.where(n_hit <= F.col("benchmark_words") * max_share).mapInArrow(cut, docs.schema))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many of its words lie in windows of ten benchmark words, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark"), columns=["doc_id"])
    n_hit = F.aggregate("benchmark_hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id", F.col("benchmark_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "benchmark_items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), F.col("benchmark_hits").alias("hits"))
