"""Every occurrence of patterns with open-ended repetition, in sequences of any length.

How a match goes on from an event depends only on the element it is in and on
the events that follow.  So a sequence is read once from its end: at each event
a small table says, for every state of the pattern, where a match in that state
will end.  The entry for a new match is then the match that starts there.

Sequences are cut into blocks, which are read in parallel.  A block of a longer
sequence is first read with an unknown table at its end; the result maps any
such table to the one at its start, and these maps are applied one after
another, from the last block to the first.  Which matches are occurrences, from
left to right without overlap, is settled in the same way: a block says where
the search leaves it for each place where it can enter.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.elements import ElementPattern
from reelhouse.operators.folds import stream_groups
from reelhouse.operators.patterns import Sequences
from reelhouse.session import shared_folder

BLOCK = 1 << 14

_TAKE, _PASS, _END = range(3)

# A match from some state on: the positions where its elements end, the time of its last event, and the state
# at the end of the block in which it goes on (-1 if it ends before).
Entry = tuple[tuple, int | None, int]


class Automaton:
    """One pattern as states (element, events taken), read backwards over events."""

    def __init__(self, pattern: ElementPattern, codes: dict[str, int]):
        self.elements, self.at_end, self.at_start = pattern.elements, pattern.at_end, pattern.at_start
        self.accepts = []
        for e in self.elements:
            named = {codes[n] for n in e.names} or {0, *codes.values()}
            self.accepts.append(named - {codes[n] for n in e.excluded})
        # The last element comes first, as earlier elements look at later ones.
        self.states = [(k, n) for k in reversed(range(len(self.elements))) for n in range(self._most(k) + 1)]
        self.number = {state: q for q, state in enumerate(self.states)}
        self.start, self.symbols, self.known = self.number[0, 0], {0, *codes.values()}, {}

    def _most(self, k: int) -> int:
        """Counts of an element that need telling apart."""
        return self.elements[k].lo if self.elements[k].hi is None else self.elements[k].hi

    def _steps(self, symbol: int | None, mask: int) -> tuple[list[tuple[int, int, int]], int]:
        """What each state does with an event, if a match is possible after it from the states in ``mask``."""
        if (symbol, mask) not in self.known:
            steps, alive, last = [], 0, len(self.elements) - 1
            for q, (k, n) in enumerate(self.states):
                e, choices = self.elements[k], []
                if symbol in self.accepts[k] and (e.hi is None or n < e.hi):
                    after = self.number[k, min(n + 1, self._most(k))]
                    if mask >> after & 1:
                        choices.append((q, _TAKE, after))
                if n >= e.lo:
                    if k == last:
                        if symbol is None or not self.at_end:
                            choices.append((q, _END, 0))
                    elif alive >> self.number[k + 1, 0] & 1:
                        choices.append((q, _PASS, self.number[k + 1, 0]))
                if choices:
                    # The first and last elements take what they can, the others no more than they must.
                    steps.append(choices[0 if k in (0, last) else -1])
                    alive |= 1 << q
            self.known[symbol, mask] = steps, alive
        return self.known[symbol, mask]

    def _table(self, symbol: int | None, mask: int, later: list, at: int, time: int | None) -> tuple[int, list]:
        steps, alive = self._steps(symbol, mask)
        table: list = [None] * len(self.states)
        for q, step, source in steps:
            if step == _TAKE:
                entry = later[source]
                table[q] = entry if entry[1] is not None else (entry[0], time, entry[2])
            elif step == _PASS:
                cuts, last, further = table[source]
                table[q] = ((at, *cuts), last, further)
            else:
                table[q] = ((at,), None, -1)
        return alive, table

    def closing(self, length: int) -> list:
        """The table after the last event of a sequence."""
        return self._table(None, 0, [], length, None)[1]

    def read(self, symbols: list[int], times: list[int], first: int, table: list) -> tuple[list, list[tuple[int, tuple, int]]]:
        """Read a block from its end: the table at its start, and each match as (start, cuts, time between its ends)."""
        mask, found = sum(1 << q for q, entry in enumerate(table) if entry), []
        for k in range(len(symbols) - 1, -1, -1):
            mask, table = self._table(symbols[k], mask, table, first + k, times[k])
            entry = table[self.start]
            if entry and entry[2] < 0 and entry[0][-1] > first + k and not (self.at_start and first + k):
                found.append((first + k, entry[0], entry[1] - times[k]))
        return table, found[::-1]

    def masks(self) -> list[int]:
        """All sets of states from which a match may be possible at the end of a block."""
        todo = [self._steps(None, 0)[1]]
        seen = {*todo}
        while todo:
            mask = todo.pop()
            new = {self._steps(symbol, mask)[1] for symbol in self.symbols} - seen
            seen |= new
            todo += new
        return sorted(seen)

    def summary(self, symbols: list[int], times: list[int], first: int) -> dict[int, list]:
        """The table at the start of a block for each set of states that may go on after it."""
        return {mask: self.read(symbols, times, first, [((), None, q) if mask >> q & 1 else None for q in range(len(self.states))])[0]
                for mask in self.masks()}


def _follow(summary: dict[str, list], table: list) -> list:
    """The table at the start of a block, given its summary and the table at its end."""
    out = []
    for entry in summary[str(sum(1 << q for q, e in enumerate(table) if e))]:
        if entry and entry[2] >= 0:
            cuts, last, _ = table[entry[2]]
            entry = [[*entry[0], *cuts], entry[1] if last is None else last, -1]
        out.append(entry)
    return out


def _exits(starts: list[int], ends: list[int], after: int) -> list[list[int]]:
    """Where the search leaves a block: (last start, place), for each run of starts that lead to the same place."""
    places, runs = [after] * (len(starts) + 1), []
    for k in range(len(starts) - 1, -1, -1):
        places[k] = ends[k] if ends[k] >= after else places[bisect_left(starts, ends[k])]
        if k == len(starts) - 1 or places[k] != places[k + 1]:
            runs.append([starts[k], places[k]])
    return runs[::-1]


def _blocks(seqs: Sequences, codes: dict[str, int], block: int) -> DataFrame:
    """One row for each block of a sequence: its number, that of the last one, and the codes and times of its events."""
    code = F.lit(0)
    for name, c in codes.items():
        code = F.when(F.col("name") == name, F.lit(c)).otherwise(code)
    event = F.struct("pos", code.alias("code"), F.unix_micros("kafka_timestamp").alias("time"))
    rows = seqs.events.groupBy(*seqs.keys, F.floor(F.col("pos") / block).alias("block")).agg(
        F.sort_array(F.collect_list(event)).alias("events"))
    last = rows.groupBy(*seqs.keys).agg(F.max("block").alias("last"))
    return rows.join(last, seqs.keys).select(*seqs.keys, "block", "last", F.col("events.code").alias("codes"),
                                             F.col("events.time").alias("times"))


def occurrences(seqs: Sequences, patterns: dict[str, ElementPattern], within: dict[str, int] | None = None,
                block: int = BLOCK) -> DataFrame:
    """All occurrences of each pattern in each sequence, from left to right and without overlap.

    At a given start the first element takes as many events as still let the
    rest match, then each middle element as few, then the last as many.
    ``within`` gives patterns a longest time between first and last event, in
    microseconds; it is tested on that match alone, and if it fails the next
    start is tried.  The search goes on where an occurrence ends.  A match
    without events is none.

    Returns ``pattern``, the keys of the sequence, ``from_pos``, ``to_pos`` and
    ``cuts``, the positions where the pattern's elements end.
    """
    spark, keys, within = seqs.events.sparkSession, seqs.keys, within or {}
    names = sorted({n for p in patterns.values() for e in p.elements for n in (*e.names, *e.excluded)})
    codes = {n: k for k, n in enumerate(names, 1)}
    automata = {name: Automaton(p, codes) for name, p in patterns.items()}
    shared_folder(spark)
    blocks = _blocks(seqs, codes, block).checkpoint()
    key_fields = [blocks.schema[k] for k in keys]

    def summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.to_dict("records"):
                base = [row[k] for k in keys]
                for name, a in automata.items():
                    if row["block"] == row["last"]:
                        first = row["block"] * block
                        text = a.read(row["codes"].tolist(), row["times"].tolist(), first, a.closing(first + len(row["codes"])))[0]
                    else:
                        text = a.summary(row["codes"].tolist(), row["times"].tolist(), row["block"] * block)
                    out.append([*base, name, -row["block"], json.dumps(text)])
            yield pd.DataFrame(out, columns=[*keys, "pattern", "back", "summary"])

    def table_after(state, piece):
        rows = []
        for back, text in zip(piece["back"], piece["summary"], strict=True):
            found = json.loads(text)
            if state["table"] is not None:
                rows.append([*state["keys"], -int(back), json.dumps(state["table"])])
                found = _follow(found, state["table"])
            state["table"] = found
        return state, rows

    def begin(piece):
        return {"keys": [piece[k].iloc[0] for k in [*keys, "pattern"]], "table": None, "at": 0}

    by_pattern = [*key_fields, T.StructField("pattern", T.StringType())]
    parts = blocks.where("last > 0").mapInPandas(summaries, T.StructType(
        [*by_pattern, T.StructField("back", T.LongType()), T.StructField("summary", T.StringType())]))
    tables = stream_groups(parts, [*keys, "pattern"], ["back"], begin, table_after, lambda state: [], T.StructType(
        [*by_pattern, T.StructField("block", T.LongType()), T.StructField("after", T.StringType())]))
    tables = tables.groupBy(*keys, "block").agg(F.map_from_entries(F.collect_list(F.struct("pattern", "after"))).alias("after"))

    def matches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.to_dict("records"):
                first, after = row["block"] * block, dict(row["after"] or {})
                for name, a in automata.items():
                    table = json.loads(after[name]) if name in after else a.closing(first + len(row["codes"]))
                    found = a.read(row["codes"].tolist(), row["times"].tolist(), first, table)[1]
                    found = [(s, [*cuts]) for s, cuts, time in found if name not in within or time <= within[name]]
                    if found:
                        starts, cuts = zip(*found, strict=True)
                        exits = _exits(starts, [c[-1] for c in cuts], first + block) if row["last"] else None
                        out.append([*(row[k] for k in keys), name, row["block"], row["last"], starts, cuts, exits])
            yield pd.DataFrame(out, columns=[*keys, "pattern", "block", "last", "starts", "cuts", "exits"])

    many = T.ArrayType(T.ArrayType(T.IntegerType()))
    found = blocks.join(tables, [*keys, "block"], "left").mapInPandas(matches, T.StructType(
        [*by_pattern, T.StructField("block", T.LongType()), T.StructField("last", T.LongType()),
         T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("cuts", many), T.StructField("exits", many)])).checkpoint()

    def enter(state, piece):
        rows = []
        for number, exits in zip(piece["block"], piece["exits"], strict=True):
            after = (int(number) + 1) * block
            if state["at"] < after:
                rows.append([*state["keys"], int(number), state["at"]])
                k = bisect_left([run[0] for run in exits], state["at"])
                state["at"] = int(exits[k][1]) if k < len(exits) else after
        return state, rows

    entered = stream_groups(found.where("last > 0").select(*keys, "pattern", "block", "exits"), [*keys, "pattern"], ["block"],
                            begin, enter, lambda state: [],
                            T.StructType([*by_pattern, T.StructField("block", T.LongType()), T.StructField("at", T.LongType())]))

    def chosen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.to_dict("records"):
                starts, k = row["starts"].tolist(), bisect_left(row["starts"], row["at"])
                while k < len(starts):
                    cuts = row["cuts"][k].tolist()
                    out.append([row["pattern"], *(row[c] for c in keys), starts[k], cuts[-1], cuts])
                    k = bisect_left(starts, cuts[-1])
            yield pd.DataFrame(out, columns=["pattern", *keys, "from_pos", "to_pos", "cuts"])

    ready = found.where("last = 0").withColumn("at", F.lit(0).cast("long")).unionByName(
        found.where("last > 0").join(entered, [*keys, "pattern", "block"]))
    return ready.drop("exits").mapInPandas(chosen, T.StructType(
        [by_pattern[-1], *key_fields, T.StructField("from_pos", T.IntegerType()), T.StructField("to_pos", T.IntegerType()),
         T.StructField("cuts", T.ArrayType(T.IntegerType()))]))


def first_match(seqs: Sequences, pattern: ElementPattern, block: int = BLOCK) -> DataFrame:
    """The first occurrence in each sequence, with the columns of :func:`reelhouse.operators.elements.match_first`."""
    found = occurrences(seqs, {"": pattern}, block=block).groupBy(*seqs.keys).agg(
        F.min(F.struct("from_pos", "to_pos", "cuts")).alias("m"))
    columns = [F.col("m").isNotNull().alias("matched"), F.col("m.from_pos").alias("match_from"), F.col("m.to_pos").alias("match_to")]
    for k, tag, explicit in pattern.tag_names():
        begin, end = F.col("m.cuts")[k - 1] if k else F.col("m.from_pos"), F.col("m.cuts")[k]
        keep = F.lit(True) if explicit else end > begin
        columns += [F.when(keep, begin).alias(f"{tag.lower()}_from"), F.when(keep, end).alias(f"{tag.lower()}_to")]
    return seqs.lengths().join(found, seqs.keys, "left").select(*seqs.keys, "seq_len", *columns)
