"""Pack tokenised documents into as few training sequences as possible.

Documents are tokenised once, and only their lengths decide the packing.
There are no more different lengths than a sequence has tokens, so the packing
problem is a short list of counts.  Islands, one task each, evolve packings of
it and pass their best ones round between epochs.  The winner says how many
sequences are filled in which way; documents then take the places for their
length in order, each task on its own.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from unicodedata import category, normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.grouping import Packing, cost, evolve, fewest
from reelhouse.llm.textscan import texts
from reelhouse.session import shared_folder
from reelhouse.tables import read_table

SEQUENCE_TOKENS = 2048
END = 0
TOKENIZER = "word_bpe_49k.json"

ISLANDS = 4
EPOCHS = 3

# Words whose ids a Python worker remembers: about 100 MB.
_REMEMBERED = 400_000
# How this kind of tokenizer parts a text before it looks at its vocabulary.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds:
    """Token ids of texts, looked up word by word; the tokenizer itself only sees words that are new."""

    def __init__(self, vocabulary: bytes):
        self.tokenizer, self.known = Tokenizer.from_buffer(vocabulary), {}
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for word, i in self.tokenizer.get_vocab().items() if word.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and part the ids after each token that ends a word.

        Where the tokenizer parts the words further, they are learned in halves,
        and a single such word has no ids: its texts are encoded whole.
        """
        ids = self._ids(" ".join(words))
        raw, cuts = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(cuts) == len(words):
            self.known.update(zip(words, (raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)), strict=True))
        elif len(words) == 1:
            self.known[words[0]] = None
        else:
            self._learn(words[:len(words) // 2])
            self._learn(words[len(words) // 2:])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as 32-bit numbers."""
        # Capital sigma has two small forms, of which the tokenizer always takes this one.
        parted = [_WORD.findall(normalize("NFC", text).replace("\u03a3", "\u03c3").lower()) for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = set().union(*parted).difference(self.known)
        # The tokenizer and this pattern may take a character of a later Unicode version for different things.
        recent = {word for word in new if not word.isascii() and "Cn" in map(category, word)}
        self.known.update(dict.fromkeys(recent))
        if len(new) > len(recent):
            self._learn([*(new - recent)])
        for text, words in zip(texts, parted, strict=True):
            found = [*map(self.known.__getitem__, words)]
            if "<|" in text or None in found:  # may name a special token, or parts in another way
                yield self._ids(text).tobytes()
            else:
                yield b"".join(found)


# One for each vocabulary, kept while the Python worker lives.
_encoders: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise documents, end each with id 0 and cut those longer than ``size`` tokens.

    One row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, the ``ids`` themselves if asked for, and the place of the
    piece among those of its length in its task (``task``, ``nth``).  Null and
    empty texts are the end id alone.  ``tokenizer`` is a file of the
    tokenizers library that the driver can read.
    """
    with open(tokenizer, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordIds(shared.value))
        for batch in batches:
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            for at, _, data, offsets in texts(batch.column("text")):
                raw, cuts = data.tobytes(), offsets.tolist()
                found = encoder.encode([raw[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False)])
                for k, ids in enumerate(found):
                    ids += END.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids) // 4, size)):
                        part = ids[4 * start:4 * (start + size)]
                        n = len(part) // 4
                        rows.append((doc_ids[at + k], piece, start, n, zlib.crc32(part), task, seen[n],
                                     *([np.frombuffer(part, "<i4")] if with_ids else [])))
                        seen[n] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * with_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            columns = [*zip(*rows, strict=True)] or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names)

    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select("doc_id", "text").mapInArrow(scan, kinds + ", ids array<int>" * with_ids)


def pack_lengths(spark: SparkSession, counts: Counter[int], capacity: int, islands: int = ISLANDS, epochs: int = EPOCHS) -> Packing:
    """The packing with the fewest sequences that the islands find."""
    if not counts:
        return {}
    elites: list[Packing] = []
    before = None
    for epoch in range(epochs):
        def live(frames: Iterator[pd.DataFrame], epoch=epoch, elites=elites) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for island in frame["id"]:
                    # The island's own best, and its neighbour's.
                    start = [elites[k % len(elites)] for k in (island, island + 1)] if elites else []
                    best = evolve(counts, capacity, int(epoch * islands + island), start)
                    yield pd.DataFrame({"island": [island], "packing": [json.dumps([*best.items()])]})

        found = spark.range(0, islands, 1, islands).mapInPandas(live, "island long, packing string").orderBy("island").collect()
        elites = [{tuple(map(tuple, pattern)): times for pattern, times in json.loads(row["packing"])} for row in found]
        now = min(cost(p, capacity)[0] for p in elites)
        if now <= fewest(counts, capacity) or now == before:
            break
        before = now
    return min(elites, key=lambda p: cost(p, capacity))


def _places(packing: Packing) -> tuple[np.ndarray, np.ndarray]:
    """Where the items of each length go: sort keys (length, first item), and (first item, first bin, offset, items a bin)."""
    taken, bins, rows = Counter(), 0, []
    for pattern, times in packing.items():
        offset = 0
        for length, n in pattern:
            rows.append((length, taken[length], bins, offset, n))
            taken[length] += n * times
            offset += length * n
        bins += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return (table[:, 0] << 48) | table[:, 1], table[:, 1:]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece of :func:`token_pieces` a ``sequence_id`` and its ``offset`` there."""
    spark = pieces.sparkSession
    shared_folder(spark)
    pieces = pieces.checkpoint()
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = Counter({row[0]: row[1] for row in by_task.groupBy("length").agg(F.sum("n")).collect()})
    shared = spark.sparkContext.broadcast(_places(pack_lengths(spark, counts, capacity)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    names = [c for c in pieces.columns if c not in ("task", "nth")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, table = shared.value
        for batch in batches:
            length, item = (batch.column(c).to_numpy() for c in ("length", "item"))
            first, bins, offset, n = table[np.searchsorted(keys, (length << 48) | item, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(bins + (item - first) // n),
                 pa.array(offset + (item - first) % n * length)], [*names, "sequence_id", "offset"])

    numbered = pieces.join(before, ["task", "length"]).select(*names, (F.col("before") + F.col("nth")).alias("item"))
    schema = numbered.select(*names, F.col("item").alias("sequence_id"), F.col("item").alias("offset")).schema
    return numbered.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each piece of each document, the training sequence that holds it and its place there."""
    docs = read_table(spark, root, "documents")
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
