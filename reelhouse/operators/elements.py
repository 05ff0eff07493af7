"""General element patterns of bounded length, matched exactly on every sequence.

A pattern is a list of elements; an element accepts events by name
(alternatives), by exclusion, or any event (wildcard), a number of times
between ``lo`` and ``hi``.  The first and last elements take as many events
as they can, middle elements as few; the first start (left to right) where
the whole pattern fits wins.  Optional anchors require the match to start at
the first event or end at the last one.  Tags name the element spans.

Because every element has a finite maximum, a match is at most ``L`` events
long.  Each sequence is cut into blocks of ``block`` positions; a block's
string holds one symbol per event of the block plus the next ``L`` events, so
every match starting in the block lies inside it, and each string is bounded
by ``block + L`` whatever the sequence length.  One regular expression per
pattern (one character per name used, one for all other names, elements as
capture groups, greedy edges and lazy middles, an atomic group before the end
anchor) is evaluated by Spark's regex functions on these strings; leftmost
search order equals the first-start rule.  Patterns with open-ended repetition are
matched by :mod:`reelhouse.operators.journeys`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.patterns import Sequences

SENTINEL = "#"
OTHER = "_"
BLOCK = 4096


@dataclass(frozen=True)
class Element:
    names: tuple = ()
    excluded: tuple = ()
    wildcard: bool = False
    lo: int = 1
    hi: int | None = 1  # None: any number
    tag: str | None = None


@dataclass
class ElementPattern:
    elements: list
    at_start: bool = False
    at_end: bool = False
    alphabet: dict = field(default_factory=dict)

    def __post_init__(self):
        names = sorted({n for e in self.elements for n in (*e.names, *e.excluded)})
        if len(names) > 60:
            raise ValueError("too many distinct names in one pattern")
        self.alphabet = {n: chr(ord("A") + i) if i < 26 else chr(ord("a") + i - 26) for i, n in enumerate(names)}

    @property
    def max_length(self) -> int:
        """The most events that a match can have; patterns with open-ended elements have no such number."""
        if any(e.hi is None for e in self.elements):
            raise NotImplementedError("open-ended elements are matched by reelhouse.operators.journeys")
        return sum(e.hi for e in self.elements)

    def _class(self, e: Element) -> str:
        if e.wildcard:
            return f"[^{SENTINEL}]"
        if e.names:
            chars = [self.alphabet[n] for n in e.names if n not in e.excluded]
            return "[" + "".join(chars) + "]" if chars else "(?!)"
        ex = "".join(self.alphabet[n] for n in e.excluded)
        return f"[^{ex}{SENTINEL}]"

    def regex(self) -> str:
        parts = []
        last = len(self.elements) - 1
        for i, e in enumerate(self.elements):
            edge = i == 0 or i == last
            parts.append(f"({self._class(e)}{{{e.lo},{e.hi}}}{'' if edge else '?'})")
        body = "".join(parts)
        body = f"(?>{body})\\z" if self.at_end else body
        return ("^" if self.at_start else "") + body

    def symbol(self, name: Column) -> Column:
        out = F.lit(OTHER)
        for n, ch in self.alphabet.items():
            out = F.when(name == n, F.lit(ch)).otherwise(out)
        return out

    def tag_names(self) -> list:
        out = []
        for i, e in enumerate(self.elements):
            if e.tag:
                out.append((i, e.tag, True))
            elif len(e.names) == 1 and not e.excluded and not e.wildcard:
                out.append((i, e.names[0], False))
        return out


def match_first(seqs: Sequences, pattern: ElementPattern, block: int = BLOCK) -> DataFrame:
    """First occurrence of ``pattern`` in every sequence.

    Rows: keys, seq_len, matched, match_from, match_to and, per tag, ``<tag>_from`` /
    ``<tag>_to`` (null when unmatched, or for an implicit name tag that took no event).
    """
    k = seqs.keys
    L = pattern.max_length
    if L <= 0:
        raise ValueError("a pattern must be able to consume events")
    if L > 100_000:
        raise NotImplementedError("pattern too long for block matching")
    lengths = seqs.lengths()
    ev = seqs.events.select(*k, "pos", pattern.symbol(F.col("name")).alias("sym"))
    # every event belongs to its own block and to the halos of the blocks before it within L
    first_blk = F.greatest(F.floor((F.col("pos") - F.lit(L)) / F.lit(block)), F.lit(0)).cast("bigint")
    own_blk = F.floor(F.col("pos") / F.lit(block)).cast("bigint")
    ev = ev.withColumn("blk", F.explode(F.sequence(first_blk, own_blk)))
    if pattern.at_start:
        ev = ev.where(F.col("blk") == 0)
    blocks = ev.groupBy(*k, "blk").agg(
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("pos", "sym"))), lambda x: x["sym"])).alias("s"))
    blocks = blocks.join(lengths, on=k)
    reaches_end = (F.col("blk") + 1) * F.lit(block) + F.lit(L) >= F.col("seq_len")
    blocks = blocks.withColumn("s", F.when(reaches_end, F.col("s")).otherwise(F.concat(F.col("s"), F.lit(SENTINEL))))
    rx = pattern.regex()
    at = F.regexp_instr(F.col("s"), F.lit(rx))
    hit = blocks.withColumn("_at", at - 1).where((F.col("_at") >= 0) & (F.col("_at") < F.lit(block)))
    groups = [F.length(F.regexp_extract(F.col("s"), rx, i + 1)) for i in range(len(pattern.elements))]
    hit = hit.select(*k, (F.col("blk") * F.lit(block) + F.col("_at")).alias("start"),
                     F.array(*groups).alias("lens"))
    first = hit.groupBy(*k).agg(F.min(F.struct("start", "lens")).alias("m"))
    out = lengths.join(first, on=k, how="left")
    cols = [*k, "seq_len", F.col("m").isNotNull().alias("matched"), F.col("m.start").cast("int").alias("match_from"),
            (F.col("m.start") + F.aggregate(F.col("m.lens"), F.lit(0), lambda a, x: a + x)).cast("int").alias("match_to")]
    offsets = []
    acc = F.col("m.start")
    for i in range(len(pattern.elements)):
        offsets.append(acc)
        acc = acc + F.col("m.lens")[i]
    for i, tag, explicit in pattern.tag_names():
        lo = offsets[i]
        hi = offsets[i] + F.col("m.lens")[i]
        keep = F.lit(True) if explicit else (F.col("m.lens")[i] > 0)
        cols += [F.when(keep, lo).cast("int").alias(f"{tag.lower()}_from"),
                 F.when(keep, hi).cast("int").alias(f"{tag.lower()}_to")]
    return out.select(*cols)


def element(spec: str, tag: str | None = None) -> Element:
    """Element from a short form: ``name``, ``(a|b)``, ``(^a|b)`` (exclusion), ``*`` (any),
    each optionally followed by ``?``, ``+``, ``{n}``, ``{n,m}``, ``{,m}`` or ``{n,}``."""
    m = re.fullmatch(r"(\*|\(\^?[^)]*\)|[^{?()+]+)(\?|\+|\{\d*,?\d*\})?", spec.strip())
    if not m:
        raise ValueError(f"cannot read element {spec!r}")
    body, q = m.group(1), m.group(2)
    lo = hi = 1
    if q == "?":
        lo, hi = 0, 1
    elif q == "+":
        hi = None
    elif q:
        inner = q[1:-1]
        if "," in inner:
            a, b = inner.split(",")
            lo, hi = int(a or 0), int(b) if b else None
        else:
            lo = hi = int(inner)
    if body == "*":
        return Element(wildcard=True, lo=lo, hi=hi, tag=tag)
    if body.startswith("(^"):
        return Element(excluded=tuple(x.strip() for x in body[2:-1].split("|")), lo=lo, hi=hi, tag=tag)
    if body.startswith("("):
        return Element(names=tuple(x.strip() for x in body[1:-1].split("|")), lo=lo, hi=hi, tag=tag)
    return Element(names=(body.strip(),), lo=lo, hi=hi, tag=tag)


def match_first_where(seqs: Sequences, pattern: ElementPattern, condition, block: int = BLOCK) -> DataFrame:
    """First start where ``pattern`` matches and ``condition`` holds on its tags.

    For each start only the pattern's own match at that start is checked; if
    it is missing or fails ``condition``, the next start is tried.  Every
    candidate start is one row: an anchored regex on its block's string gives
    the tag spans, and the timestamps at tag boundaries come from an
    equi-join on (sequence, position).  ``condition(tags)`` receives, per
    element tag, a dict with ``from``, ``to``, ``first_ts`` and ``last_ts``
    Columns and returns a boolean Column.

    Rows: keys, seq_len, matched, match_from, match_to and ``<tag>_from`` /
    ``<tag>_to`` per tag.
    """
    k = seqs.keys
    L = pattern.max_length
    lengths = seqs.lengths()
    ev = seqs.events.select(*k, "pos", pattern.symbol(F.col("name")).alias("sym"))
    first_blk = F.greatest(F.floor((F.col("pos") - F.lit(L)) / F.lit(block)), F.lit(0)).cast("bigint")
    own_blk = F.floor(F.col("pos") / F.lit(block)).cast("bigint")
    blocks = ev.withColumn("blk", F.explode(F.sequence(first_blk, own_blk))).groupBy(*k, "blk").agg(
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("pos", "sym"))), lambda x: x["sym"])).alias("s"))
    blocks = blocks.join(lengths, on=k)
    reaches_end = (F.col("blk") + 1) * F.lit(block) + F.lit(L) >= F.col("seq_len")
    blocks = blocks.withColumn("s", F.when(reaches_end, F.col("s")).otherwise(F.concat(F.col("s"), F.lit(SENTINEL))))
    own = F.least(F.lit(block), F.col("seq_len") - F.col("blk") * F.lit(block))
    cands = blocks.select(*k, "blk", "s", "seq_len", F.explode(F.sequence(F.lit(0), own - 1)).alias("off"))
    if pattern.at_start:
        cands = cands.where((F.col("blk") == 0) & (F.col("off") == 0))
    body = pattern.regex()
    anchored = body if body.startswith("^") else "^" + body
    rest = F.expr("substring(s, off + 1)")
    cands = cands.withColumn("_rest", rest).where(F.col("_rest").rlike(anchored))
    n_el = len(pattern.elements)
    lens = [F.length(F.regexp_extract(F.col("_rest"), anchored, i + 1)) for i in range(n_el)]
    cands = cands.select(*k, "seq_len", (F.col("blk") * F.lit(block) + F.col("off")).alias("start"),
                         F.array(*lens).alias("lens"))
    offs, acc = [], F.col("start")
    for i in range(n_el):
        offs.append(acc)
        acc = acc + F.col("lens")[i]
    tags = {}
    ts = seqs.events.select(*[F.col(c).alias(f"_t_{c}") for c in k], F.col("pos").alias("_t_pos"),
                            F.col("kafka_timestamp").alias("_t_ts"))
    for i, tag, _ in pattern.tag_names():
        lo, hi = offs[i], offs[i] + F.col("lens")[i]
        t = tag.lower()
        cands = cands.withColumn(f"{t}_from", lo.cast("int")).withColumn(f"{t}_to", hi.cast("int"))
        for edge, at in (("first_ts", F.col(f"{t}_from")), ("last_ts", F.col(f"{t}_to") - 1)):
            cond = [cands[c] == ts[f"_t_{c}"] for c in k] + [at == ts["_t_pos"]]
            cands = cands.join(ts, on=cond, how="left").drop(*[f"_t_{c}" for c in k], "_t_pos") \
                .withColumnRenamed("_t_ts", f"{t}_{edge}")
        tags[tag] = {"from": F.col(f"{t}_from"), "to": F.col(f"{t}_to"), "first_ts": F.col(f"{t}_first_ts"),
                     "last_ts": F.col(f"{t}_last_ts")}
    ok = cands.where(F.coalesce(condition(tags), F.lit(False)))
    tag_cols = [f"{t.lower()}_{e}" for _, t, _ in pattern.tag_names() for e in ("from", "to")]
    best = ok.groupBy(*k).agg(F.min(F.struct("start", "lens", *tag_cols)).alias("m"))
    out = lengths.join(best, on=k, how="left")
    return out.select(*k, "seq_len", F.col("m").isNotNull().alias("matched"),
                      F.col("m.start").cast("int").alias("match_from"),
                      (F.col("m.start") + F.aggregate(F.col("m.lens"), F.lit(0), lambda a, x: a + x)).cast("int")
                      .alias("match_to"),
                      *[F.col(f"m.{c}").alias(c) for c in tag_cols])
