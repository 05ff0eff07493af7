"""Near-duplicate detection by SimHash fingerprints with pigeonring filtering.

A fingerprint has 64 bits.  Two documents are linked if theirs differ in at
most ``max_bits`` bits.  The bits form a ring of ``m`` segments.  If the
difference over the whole ring is within the limit, then from some segment on
the difference summed over 1, 2, ... m segments stays within 1/m, 2/m, ... of
the limit all the way round.  With ``m`` chosen so that the first segment of
such a chain differs in at most one bit, fingerprints can only link if they
agree on that segment with one bit blotted out, which makes an equality key.
Candidates that share a key are pruned by the rest of the chain before their
full distance counts.

Equal fingerprints are merged first, so a large group of copies is one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.columns import set_aside
from reelhouse.llm.components import components
from reelhouse.llm.textscan import texts
from reelhouse.session import shared_folder
from reelhouse.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Entries of one key compared in one task; a larger key is dealt out as pairs of tiles.
TILE = 20_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: each bit is the majority over the hashes of its word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle_words:
        starts, ends = starts[:1 - shingle_words], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)],
                      np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, columns: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (a signed 64-bit number) to the documents, or to ``columns`` of them."""
    columns = [c for c in (docs.columns if columns is None else columns) if c != "fingerprint"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in texts(batch.column("text")):
                raw, cuts = data.tobytes(), offsets.tolist()
                found.extend(fingerprint(raw[a:b], shingle_words) for a, b in zip(cuts, cuts[1:], strict=False))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, pa.int64())],
                                             [*columns, "fingerprint"])

    return docs.mapInArrow(scan, T.StructType([*docs.select(columns).schema,
                                               T.StructField("fingerprint", T.LongType())]))


class Ring:
    """The segments of the ring, the keys they give and the budgets of the chains that start at them."""

    def __init__(self, max_bits: int):
        self.max_bits, m = max_bits, max_bits // 2 + 1
        cuts = [64 * k // m for k in range(m + 1)]
        segments = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:], strict=False)]
        self.budgets = [max_bits * (k + 1) // m for k in range(m)]
        # One key for each bit: its segment, with that bit blotted out.
        self.masks, chains = [], []
        for k, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False)):
            chain = np.bitwise_or.accumulate(np.array(segments[k:] + segments[:k], np.uint64))
            for bit in range(lo, hi):
                self.masks.append(segments[k] & ~(1 << bit))
                chains.append(chain)
        self.chains = np.array(chains)

    def near(self, slots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs pass every step of the chain from their key's segment, the full distance last."""
        differ, left = a ^ b, np.arange(len(a))
        for step, budget in enumerate(self.budgets):
            within = np.bitwise_count(differ[left] & self.chains[slots[left], step]) <= budget
            left = left[within]
        out = np.zeros(len(a), bool)
        out[left] = True
        return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bucket_links(ring: Ring, slot: int, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of one large bucket as all their links would.

    Each fingerprint is compared with those not reached yet, so a dense group
    is used up after a few comparisons and yields one link for each member.
    """
    out, rest, reached = [], np.unique(prints), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        near = ring.near(np.full(len(rest), slot), rest, np.full(len(rest), at, np.uint64))
        if near.any():
            out.append((np.full(int(near.sum()), at, np.uint64), rest[near]))
            reached.extend(rest[near])
            rest = rest[~near]
    return out


_FOUND = "a long, b long, slot int, value long"


def _links(ring: Ring, most: int | None):
    """Links within each key, for rows sorted by key.  Keys of over ``most`` rows are passed on, not compared."""

    def batch_of(a, b, slot=None, value=None) -> pa.RecordBatch:
        none = lambda kind: pa.nulls(len(a), kind)
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), none(pa.int64()) if b is None else pa.array(b.view(np.int64)),
             none(pa.int32()) if slot is None else pa.array(slot, pa.int32()),
             none(pa.int64()) if value is None else pa.array(value)], ["a", "b", "slot", "value"])

    def compare(slots, values, prints, group) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(np.append(group, len(prints)))
        ids, pairs = np.repeat(np.arange(len(group)), sizes), []
        small = np.repeat(sizes <= 32, sizes)
        for gap in range(1, min(32, int(sizes.max(initial=0)))):
            i = np.flatnonzero((ids[:-gap] == ids[gap:]) & small[gap:])
            i = i[ring.near(slots[i], prints[i], prints[i + gap])]
            pairs.append((prints[i], prints[i + gap]))
        for g in np.flatnonzero(sizes > 32):
            pairs.extend(_bucket_links(ring, int(slots[group[g]]), prints[group[g]:group[g] + sizes[g]]))
        if pairs:
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            links = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            yield batch_of(np.ascontiguousarray(links[:, 0]), np.ascontiguousarray(links[:, 1]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = None, None
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(batch.num_columns)]
            columns[-1] = columns[-1].view(np.uint64)
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns, strict=True)]
            if not len(columns[-1]):
                continue
            *keys, prints = columns
            new = np.ones(len(prints), bool)
            new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
            group = np.flatnonzero(new)
            if passing is not None and passing == tuple(k[0] for k in keys):
                end = int(group[1]) if len(group) > 1 else len(prints)
                yield batch_of(prints[:end], None, keys[0][:end], keys[1][:end])
                columns, group = [c[end:] for c in columns], group[1:] - end
                *keys, prints = columns
                if not len(prints):
                    held = None
                    continue
            last = int(group[-1])
            yield from compare(keys[0][:last], keys[1][:last], prints[:last], group[:-1])
            held, passing = [c[last:] for c in columns], None
            if most is not None and len(held[-1]) > most:
                passing = tuple(k[0] for k in held[:-1])
                yield batch_of(held[-1], None, held[0], held[1])
                held = None
        if held is not None:
            yield from compare(held[0], held[1], held[-1], np.zeros(1, np.int64))

    return scan


def links(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that join distinct fingerprints into the groups that all links within ``max_bits`` form."""
    ring = Ring(max_bits)
    fp = F.col("fingerprint")
    keyed = prints.select(fp, F.explode(F.array(*(
        F.struct(F.lit(k).alias("slot"), fp.bitwiseAND(F.lit(_signed(mask))).alias("value"))
        for k, mask in enumerate(ring.masks)))).alias("key")).select("key.slot", "key.value", "fingerprint")
    found = (keyed.repartition("slot", "value").sortWithinPartitions("slot", "value")
             .mapInArrow(_links(ring, tile), _FOUND).checkpoint())
    # Keys that are too large for one task: cut into tiles, each pair of tiles compared on its own.
    large = found.where("b is null").select("slot", "value", F.col("a").alias("fingerprint"))
    tiles = large.groupBy("slot", "value").agg(F.ceil(F.count("*") / (tile // 2)).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n")).cast("int")
    paired = (large.join(tiles, ["slot", "value"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .select("slot", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "fingerprint"))
    keys = ["slot", "value", "i", "j"]
    more = paired.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(ring, None), _FOUND)
    return found.where("b is not null").select("a", "b").unionByName(more.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are joined by differences of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed number), ``component``, the
    smallest fingerprint of the group, and ``component_id``, its smallest
    ``doc_id``, for every row.  Texts that are null or hold no word have
    fingerprint zero and are linked like any other.  Rows without a ``doc_id``
    take part; a group of such rows alone has no ``component_id``.  An empty
    table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    marked = fingerprints(docs.select("doc_id", "text"), shingle_words, ["doc_id"]).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = components(links(groups.select("fingerprint"), max_bits))
    labelled = (groups.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    names = labelled.join(least, "component").select("fingerprint", "component", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates, with all its columns.

    Of rows that repeat both ``doc_id`` and fingerprint one stays, and of a
    group without any ``doc_id`` one row of its smallest fingerprint.
    """
    grouped = near_duplicates(docs, shingle_words, max_bits)
    firsts = (grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("component", "component_id").agg(F.min("fingerprint").alias("_print")))
    docs, restore = set_aside(docs, ["fingerprint", "component_id", "_print"])
    marked = fingerprints(docs, shingle_words)
    kept = marked.join(firsts, marked["doc_id"].eqNullSafe(firsts["component_id"])
                       & (marked["fingerprint"] == firsts["_print"]), "left_semi")
    return restore(kept.dropDuplicates(["doc_id", "fingerprint"]))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each document its fingerprint and the smallest document reachable over near duplicates."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
