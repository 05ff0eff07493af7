"""Byte-pair encoding and decoding of texts with a SentencePiece model.

Texts are cut where no piece of the vocabulary can reach across, and words
that a Python worker has met before are looked up.  All new words are merged
together: their symbols lie one after another in a flat array, each round
finds the best pair of every word at once and merges it, and finished words
leave the array.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from reelhouse.llm.textscan import texts
from reelhouse.tables import read_table

MODEL = "piece_bpe_32k.model"

SPACE = "▁"
# Letters or other characters, each with the spaces before them; a cut depends on the two characters beside it alone.
WORD = rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}]+|{SPACE}+"
# Characters of words that a Python worker remembers.
_REMEMBERED = 8_000_000
_NEVER = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """The tables of a model: what a character is, what a pair becomes and how early, and what an id says."""

    word: str                 # pattern of the parts that are merged on their own
    chars: np.ndarray         # id of each character's own piece, by code point, or -1
    pairs: np.ndarray         # left id * size + right id, sorted
    merged: np.ndarray        # the id that each pair becomes
    rank: np.ndarray          # by id: lower merges first; the last entry stands for no pair
    eager: np.ndarray         # by id: the new symbol may at once be part of a better or equal pair
    ties: int                 # the last rank if several pieces share it, else -1
    reach: int                # characters of the longest piece
    byte_ids: np.ndarray      # id that stands for each byte
    said: bytes               # what the pieces say, one after another
    ends: np.ndarray          # where each piece's text ends there
    silent: np.ndarray        # ids that say nothing
    spaced: np.ndarray        # ids that begin with a space

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """Read a model file of the library; its texts must be taken as they are, with one space put before them."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kind = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if (proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("this model changes texts before it encodes them, or does not merge pairs")
        pieces = proto.pieces
        if {p.type for p in pieces} - {kind.NORMAL, kind.BYTE, kind.CONTROL, kind.UNKNOWN}:
            raise ValueError("this model has pieces of kinds that are not supported")
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == kind.NORMAL}
        byte_ids = np.array([i for _, i in sorted((p.piece, i) for i, p in enumerate(pieces) if p.type == kind.BYTE)], np.int32)
        if len(byte_ids) != 256 or not {*chain(*normal)} <= {*normal}:
            raise ValueError("this model lacks a piece for a byte or for a character of another piece")
        scores = np.array([-p.score for p in pieces])
        order = np.unique(scores[[*normal.values()]])
        rank = np.append(np.searchsorted(order, scores), _NEVER).astype(np.int32)
        eager, table = np.zeros(len(pieces) + 1, bool), {}
        for piece, whole in normal.items():
            for cut in range(1, len(piece)):
                left, right = normal.get(piece[:cut]), normal.get(piece[cut:])
                if left is not None and right is not None:
                    table[left * len(pieces) + right] = whole
                    for part in (left, right):
                        eager[part] |= rank[part] >= rank[whole]
        pairs = np.array(sorted(table), np.int64)
        chars = np.full(0x110000, -1, np.int32)
        single = [p for p in normal if len(p) == 1]
        chars[[ord(p) for p in single]] = [normal[p] for p in single]
        texts = [bytes([int(p.piece[1:-1], 16)]) if p.type == kind.BYTE else
                 proto.trainer_spec.unk_surface.encode() if p.type == kind.UNKNOWN else
                 b"" if p.type == kind.CONTROL else p.piece.replace(SPACE, " ").encode() for p in pieces]
        apart = all(len(regex.findall(WORD, p)) == 1 for p in normal)
        last = rank[[i for p, i in normal.items() if len(p) > 1]]
        return cls(
            WORD if apart else r"(?s:.+)", chars, pairs, np.array([table[p] for p in pairs.tolist()], np.int32), rank, eager,
            int(last.max()) if (last == last.max()).sum() > 1 else -1, max(map(len, normal)), byte_ids, b"".join(texts),
            np.cumsum([len(t) for t in texts]), np.array([not t for t in texts]),
            np.array([p.type == kind.NORMAL and p.piece[0] == SPACE for p in pieces]))

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that pairs of symbols become, or -1."""
        key = left.astype(np.int64) * len(self.ends) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], -1)


def _best_pairs(v: Vocabulary, pair: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places where the pair of each word that comes first merges, in words that have one.

    One place after another is taken where the new symbol could be part of a
    pair that comes even earlier, unless they are too far apart to meet.
    """
    rank = v.rank[pair]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = np.minimum.reduceat(rank, first)
    found = np.flatnonzero((rank == np.repeat(best, np.diff(first, append=len(word)))) & (rank < _NEVER))
    if not len(found):
        return found
    new = np.diff(word[found], prepend=-1) != 0
    # Pairs that share a symbol: every other one merges, from the left.
    run = new | (np.diff(found, prepend=-2) > 1)
    since = np.arange(len(found)) - np.maximum.accumulate(np.where(run, np.arange(len(found)), 0))
    far = np.diff(at[found], prepend=0) > 2 * v.reach
    return found[np.where(v.eager[pair[found]], new | far, since % 2 == 0)]


def _tied(v: Vocabulary, symbols: list[int]) -> list[int]:
    """Merge symbols whose pairs all come equally late: from the left, each as far as it goes."""
    known, out = {}, []
    for symbol in symbols:
        while out:
            pair = (out[-1], symbol)
            if pair not in known:
                known[pair] = int(v.joined(np.array(pair[:1]), np.array(pair[1:]))[0])
            if known[pair] < 0:
                break
            symbol = known[pair]
            out.pop()
        out.append(symbol)
    return out


def merge_words(v: Vocabulary, words: list[str]) -> list[bytes]:
    """The ids of each word, as 32-bit numbers."""
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    size = np.fromiter(map(len, words), np.int64, len(words))
    symbol, word, at = v.chars[code], np.repeat(np.arange(len(words)), size), np.arange(len(code))

    def pairs(k: np.ndarray) -> np.ndarray:
        """What the symbols at ``k`` become with their right neighbours."""
        nxt = np.minimum(k + 1, len(symbol) - 1)
        return np.where((word[k] == word[nxt]) & (nxt > k), v.joined(symbol[k], symbol[nxt]), -1)

    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    pair = pairs(np.arange(len(symbol)))
    while len(symbol):
        found = _best_pairs(v, pair, word, at)
        going = np.zeros(len(words), bool)
        going[word[found]] = True
        if v.ties >= 0:
            tied = np.unique(word[found[v.rank[pair[found]] == v.ties]])
            for k in tied.tolist():
                a, b = np.searchsorted(word, [k, k + 1])
                ids = _tied(v, symbol[a:b].tolist())
                # Single characters without a piece never merge, so their places are kept in order.
                lone = at[a:b][symbol[a:b] < 0]
                place = np.zeros(len(ids), np.int64)
                place[np.array(ids) < 0] = lone
                done.append((np.array(ids, np.int32), np.full(len(ids), k), place))
            going[tied] = False
            ended = ~going[word] & ~np.isin(word, tied)
            found = found[going[word[found]]]
        else:
            ended = ~going[word]
        done.append((symbol[ended], word[ended], at[ended]))
        symbol[found] = pair[found]
        stays = going[word]
        stays[found + 1] = False
        moved = np.cumsum(stays)[found] - 1
        symbol, word, at, pair = symbol[stays], word[stays], at[stays], pair[stays]
        near = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
        pair[near] = pairs(near)
    if not done:
        return []
    symbol, word, at = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    symbol, word, at = symbol[order], word[order], at[order]
    lone = np.flatnonzero(symbol < 0)
    if len(lone):  # characters without a piece are spelt in bytes
        spelt = [v.byte_ids[[*chr(c).encode()]] for c in code[at[lone]].tolist()]
        times = np.ones(len(symbol), np.int64)
        times[lone] = [len(s) for s in spelt]
        where = np.repeat(symbol < 0, times)
        symbol, word = np.repeat(symbol, times), np.repeat(word, times)
        symbol[where] = np.concatenate(spelt)
    ends = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
    raw = symbol.astype("<i4").tobytes()
    return [raw[a:b] for a, b in zip(ends, ends[1:], strict=False)]


@dataclass
class Encoder:
    """Encodes texts word by word and remembers the words it has met."""

    vocabulary: Vocabulary
    known: dict[str, bytes] = field(default_factory=dict)
    size: int = 0

    def encode(self, found: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers."""
        part = regex.compile(self.vocabulary.word).findall
        parted = [part(SPACE + text.replace(" ", SPACE)) if text else [] for text in found]
        if self.size > _REMEMBERED:
            self.known.clear()
            self.size = 0
        new = [*set().union(*parted).difference(self.known)]
        self.size += sum(map(len, new))
        self.known.update(zip(new, merge_words(self.vocabulary, new), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in parted]


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("reelhouse.each_byte", _each_byte)


def say(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The text of each run of ids; bytes that are no UTF-8 become U+FFFD one by one."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < len(v.ends):
        raise ValueError("an id is not in the vocabulary")
    size = np.diff(v.ends, prepend=0)
    begin, length = (v.ends - size)[ids], size[ids]
    # The space that encoding puts before a text goes again.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    loud = np.flatnonzero(~v.silent[ids])
    first = loud[np.diff(row[loud], prepend=-1) != 0]
    first = first[v.spaced[ids[first]]]
    begin[first] += 1
    length[first] -= 1
    ends = np.append(0, np.cumsum(length))
    source = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], length)
    raw, cuts = np.frombuffer(v.said, np.uint8)[source].tobytes(), ends[offsets].tolist()
    return [raw[a:b].decode("utf-8", "reelhouse.each_byte") for a, b in zip(cuts, cuts[1:], strict=False)]


# One for each model, kept while the Python worker lives.
_encoders: dict[str, Encoder] = {}


def _vocabulary(spark: SparkSession, model: str):
    with open(model, "rb") as file:
        return spark.sparkContext.broadcast(Vocabulary.load(file.read()))


def _with(docs: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType, list[str]]:
    """The documents without their column ``name``, and the schema and names with a new one at the end."""
    docs = docs.drop(name)
    return docs, T.StructType([*docs.schema.fields, T.StructField(name, kind)]), [*docs.columns, name]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, to the documents.

    Ids are those of the library without begin or end ids.  Null and empty
    texts have none.  Rows are encoded each on its own, so repeated ids or
    texts don't matter; a column that is called ``ids`` already is replaced.
    ``model`` is a file that the driver can read.
    """
    shared = _vocabulary(docs.sparkSession, model)
    docs, schema, names = _with(docs, "ids", T.ArrayType(T.IntegerType()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(model) or _encoders.setdefault(model, Encoder(shared.value))
        for batch in batches:
            for at, to, data, offsets in texts(batch.column("text")):
                raw, cuts = data.tobytes(), offsets.tolist()
                found = encoder.encode([raw[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False)])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, ids], names)

    return docs.mapInArrow(scan, schema)


def decode(docs: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for.

    Null or no ids, and null among them, say nothing; an id outside the
    vocabulary is an error.  A column that is called ``decoded`` already is
    replaced.
    """
    shared = _vocabulary(docs.sparkSession, model)
    docs, schema, names = _with(docs, "decoded", T.StringType())
    docs = docs.withColumn("_said", F.coalesce(F.array_compact("ids"), F.array().cast("array<int>")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("_said")
                offsets = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
                decoded = say(shared.value, ids.flatten().to_numpy(), offsets)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(decoded, pa.string())], names)

    return docs.mapInArrow(scan, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document its number of tokens, and digests of their ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = decode(encode(read_table(spark, root, "documents").select("doc_id", "text"), model).drop("text"), model)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
