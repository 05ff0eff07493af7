"""Ordered-pattern queries over event sequences, for every sequence in one job.

A sequence is the ordered event history of one key (an entity, a topic
partition).  Events are held in long form -- one row per event with its
sequence key, dense position ``pos`` (0-based), ``name`` and timestamp -- and
patterns are evaluated with per-sequence aggregates, scans along positions
(:mod:`reelhouse.operators.sequencing`) and equi-joins on
(sequence, position).  No sequence is ever gathered into a single row or
task, so a sequence holding a large share of all events stays balanced.

Tags are half-open position ranges ``[from, to)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.instants import at_most, millis_between
from reelhouse.operators.sequencing import neighbour, next_position, positions, previous_position, running_count


@dataclass
class Sequences:
    """Long-form events: ``keys`` identify a sequence, ``pos`` orders it, ``name`` labels events."""

    events: DataFrame
    keys: list

    @classmethod
    def build(cls, df: DataFrame, keys: list[str], order_cols: list[str], name: Column,
              materialize: bool = True) -> "Sequences":
        """Rank rows inside each sequence and attach the event name.

        With ``materialize`` the ranked events are checkpointed to the shared
        folder, which cuts the lineage: pattern operators read the events in
        several branches, and each would otherwise repeat the dedup, the range
        sort and the joins that ranking needs.
        """
        ranked = positions(df.withColumn("name", name), keys, order_cols, "pos")
        ranked = ranked.withColumn("pos", F.col("pos").cast("int"))
        if materialize:
            from reelhouse.session import shared_folder

            shared_folder(df.sparkSession)
            ranked = ranked.checkpoint(eager=True)
        return cls(ranked, list(keys))

    def lengths(self) -> DataFrame:
        return self.events.groupBy(*self.keys).agg(F.count(F.lit(1)).cast("int").alias("seq_len"))


def run_then_target(seqs: Sequences, run: str, target: str) -> DataFrame:
    """First occurrence of ``run+`` (greedy), then any events (lazy), then one ``target``.

    One row per sequence: seq_len, matched, and tags A (the run), G (the gap)
    and R (the target) as ``a_from, a_to, g_from, g_to, r_from, r_to``.  The
    smallest start with a target after it is the first ``run`` event if the
    last ``target`` comes after it; the run then extends over consecutive
    ``run`` events and R is the first ``target`` after the start.
    """
    e = seqs.events
    k = seqs.keys
    first = e.groupBy(*k).agg(
        F.count(F.lit(1)).cast("int").alias("seq_len"),
        F.min(F.when(F.col("name") == run, F.col("pos"))).alias("s"),
        F.max(F.when(F.col("name") == target, F.col("pos"))).alias("last_t"))
    first = first.withColumn("matched", F.coalesce(F.col("s") < F.col("last_t"), F.lit(False)))
    starts = first.where("matched").select(*k, "s")
    after = e.join(starts, on=k).where(F.col("pos") > F.col("s")).groupBy(*k).agg(
        F.min(F.when(F.col("name") != run, F.col("pos"))).alias("a_to"),
        F.min(F.when(F.col("name") == target, F.col("pos"))).alias("r_from"))
    out = first.join(after, on=k, how="left")
    m = F.col("matched")
    return out.select(
        *k, "seq_len", "matched",
        F.when(m, F.col("s")).cast("int").alias("a_from"), F.when(m, F.col("a_to")).cast("int").alias("a_to"),
        F.when(m, F.col("a_to")).cast("int").alias("g_from"), F.when(m, F.col("r_from")).cast("int").alias("g_to"),
        F.when(m, F.col("r_from")).cast("int").alias("r_from"),
        F.when(m, F.col("r_from") + 1).cast("int").alias("r_to"))


def tag_of_position(tags: DataFrame, names: list[str]) -> Column:
    """Which of the tags (by name, with ``<t>_from``/``<t>_to`` columns) holds ``pos``, else null."""
    out = F.lit(None).cast("string")
    for t in reversed(names):
        lo, hi = F.col(f"{t.lower()}_from"), F.col(f"{t.lower()}_to")
        out = F.when((F.col("pos") >= lo) & (F.col("pos") < hi), F.lit(t)).otherwise(out)
    return out


def _has_border(pattern: list[str]) -> bool:
    return any(pattern[:i] == pattern[-i:] for i in range(1, len(pattern)))


def occurrences(seqs: Sequences, pattern: list[str]) -> DataFrame:
    """Non-overlapping left-to-right occurrences of consecutive event names.

    Rows: keys, ``start``, ``end`` (exclusive), ``k`` (0-based index) and
    ``prev_end`` (end of occurrence k-1, null for the first).  Index and
    previous end come from block scans over the events, so no second ranking
    is needed.  Patterns whose prefix equals their suffix could overlap
    themselves, so their occurrences are chosen by a scan from the left.
    """
    if _has_border(pattern):
        return _scanned_occurrences(seqs, pattern)
    e = seqs.events.select(*seqs.keys, "pos", "name")
    cond = F.col("name") == pattern[0]
    for i, name in enumerate(pattern[1:], start=1):
        e = neighbour(e, seqs.keys, "pos", ["name"], i, f"_n{i}_")
        cond = cond & F.coalesce(F.col(f"_n{i}_name") == name, F.lit(False))
    e = e.select(*seqs.keys, "pos", cond.alias("_start"))
    e = running_count(e, seqs.keys, "pos", F.col("_start"), "k", inclusive=False)
    e = previous_position(e, seqs.keys, "pos", F.col("_start"), "_prev")
    return e.where("_start").select(
        *seqs.keys, F.col("pos").alias("start"), (F.col("pos") + len(pattern)).alias("end"),
        F.col("k").cast("int").alias("k"), (F.col("_prev") + len(pattern)).alias("prev_end"))


def _scanned_occurrences(seqs: Sequences, pattern: list[str]) -> DataFrame:
    from reelhouse.operators import elements, journeys

    names = elements.ElementPattern([elements.Element((name,)) for name in pattern])
    found = journeys.occurrences(seqs, {"names": names}).select(*seqs.keys, "from_pos", "to_pos")
    found = neighbour(positions(found, seqs.keys, ["from_pos"], "k"), seqs.keys, "k", ["to_pos"], -1, "_prev_")
    return found.select(*seqs.keys, F.col("from_pos").alias("start"), F.col("to_pos").alias("end"), F.col("k").cast("int"),
                        F.col("_prev_to_pos").alias("prev_end"))


def split_parts(seqs: Sequences, pattern: list[str]) -> DataFrame:
    """Cut each sequence at every occurrence into before / match / tail parts.

    Rows: keys, part_from, part_to, kind, split_index, split_count.  A
    sequence without an occurrence gives one 'whole' part.
    """
    k = seqs.keys
    occ = occurrences(seqs, pattern)
    counts = occ.groupBy(*k).agg(F.count(F.lit(1)).cast("int").alias("split_count"),
                                 F.max("end").alias("last_end"))
    occ = occ.join(counts, on=k)
    prev_end = F.coalesce(F.col("prev_end"), F.lit(0))
    before = occ.where(F.col("start") > prev_end).select(
        *k, prev_end.alias("part_from"), F.col("start").alias("part_to"), F.lit("before").alias("kind"),
        F.col("k").alias("split_index"), "split_count")
    match = occ.select(*k, F.col("start").alias("part_from"), F.col("end").alias("part_to"),
                       F.lit("match").alias("kind"), F.col("k").alias("split_index"), "split_count")
    lengths = seqs.lengths()
    tails = counts.join(lengths, on=k).where(F.col("seq_len") > F.col("last_end")).select(
        *k, F.col("last_end").alias("part_from"), F.col("seq_len").alias("part_to"), F.lit("tail").alias("kind"),
        F.col("split_count").alias("split_index"), "split_count")
    whole = lengths.join(counts.select(*k), on=k, how="left_anti").select(
        *k, F.lit(0).alias("part_from"), F.col("seq_len").alias("part_to"), F.lit("whole").alias("kind"),
        F.lit(None).cast("int").alias("split_index"), F.lit(None).cast("int").alias("split_count"))
    parts = before.unionByName(match).unionByName(tails).unionByName(whole)
    return parts.select(*k, F.col("part_from").cast("int"), F.col("part_to").cast("int"), "kind",
                        F.col("split_index").cast("int"), F.col("split_count").cast("int"))


def first_with_condition(seqs: Sequences, start: str, then: str, within_ms: int) -> DataFrame:
    """First ``start`` event whose next ``then`` event follows within ``within_ms``.

    Starts are tried left to right; for each only its candidate (the first
    ``then`` after it) is checked.  One row per sequence: matched, a_pos,
    c_pos, duration_ms.
    """
    k = seqs.keys
    e = next_position(seqs.events.select(*k, "pos", "name", "kafka_timestamp"), k, "pos",
                      F.col("name") == then, "cand")
    cands = e.where(F.col("name") == start).select(*k, "pos", "cand", "kafka_timestamp")
    at = seqs.events.select(*[F.col(c).alias(f"_c_{c}") for c in k], F.col("pos").alias("_c_pos"),
                            F.col("kafka_timestamp").alias("cand_ts"))
    joined = cands.join(at, on=[cands[c] == at[f"_c_{c}"] for c in k] + [cands["cand"] == at["_c_pos"]], how="left")
    joined = joined.withColumn("duration_ms", millis_between("cand_ts", "kafka_timestamp"))
    ok = joined.where(F.col("cand").isNotNull() & at_most("cand_ts", "kafka_timestamp", within_ms))
    best = ok.groupBy(*k).agg(F.min(F.struct("pos", "cand", "duration_ms")).alias("b"))
    lengths = seqs.lengths()
    out = lengths.join(best, on=k, how="left")
    return out.select(*k, F.col("b").isNotNull().alias("matched"), F.col("b.pos").cast("int").alias("a_pos"),
                      F.col("b.cand").cast("int").alias("c_pos"), F.col("b.duration_ms").alias("duration_ms"))


def collapse_first_run(seqs: Sequences, run: str, new_name: str) -> DataFrame:
    """Replace the first run of ``run`` events by one ``new_name`` event stamped with the run's first time.

    Positions are renumbered arithmetically (no re-sort).  Rows: keys, pos,
    name, kafka_timestamp, burst_len (null for untouched events).
    """
    k = seqs.keys
    e = seqs.events
    s = e.groupBy(*k).agg(F.min(F.when(F.col("name") == run, F.col("pos"))).alias("s"))
    end = (e.join(s.where(F.col("s").isNotNull()), on=k).where(F.col("pos") > F.col("s"))
           .groupBy(*k).agg(F.min(F.when(F.col("name") != run, F.col("pos"))).alias("e")))
    spans = s.join(end, on=k, how="left").join(seqs.lengths(), on=k)
    spans = spans.withColumn("e", F.when(F.col("s").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("e"), F.col("seq_len"))))
    x = e.join(spans.select(*k, "s", "e"), on=k)
    untouched = x.where(F.col("s").isNull() | (F.col("pos") < F.col("s")) | (F.col("pos") >= F.col("e")))
    shift = F.when(F.col("s").isNotNull() & (F.col("pos") >= F.col("e")), F.col("e") - F.col("s") - 1).otherwise(0)
    kept = untouched.select(*k, (F.col("pos") - shift).cast("int").alias("pos"), "name", "kafka_timestamp",
                            F.lit(None).cast("int").alias("burst_len"))
    burst = x.where(F.col("pos") == F.col("s")).select(
        *k, F.col("s").cast("int").alias("pos"), F.lit(new_name).alias("name"), "kafka_timestamp",
        (F.col("e") - F.col("s")).cast("int").alias("burst_len"))
    return kept.unionByName(burst)


def combine_parts_with(seqs: Sequences, separator: str, required: str) -> DataFrame:
    """Split at every ``separator`` event, keep parts holding ``required``, combine kept parts per sequence.

    Each separator is its own part; the events between separators form the
    other parts.  Rows: keys, parts, events, names (in order), first_ts, last_ts.
    """
    k = seqs.keys
    e = running_count(seqs.events, k, "pos", F.col("name") == separator, "_seps", inclusive=False)
    e = e.withColumn("_part", F.concat(F.when(F.col("name") == separator, F.lit("m")).otherwise(F.lit("b")),
                                       F.col("_seps").cast("string")))
    keep = e.groupBy(*k, "_part").agg(F.max(F.col("name") == required).alias("_keep")).where("_keep")
    kept = e.join(keep.select(*k, "_part"), on=[*k, "_part"], how="left_semi")
    return kept.groupBy(*k).agg(
        F.count_distinct("_part").cast("int").alias("parts"),
        F.count(F.lit(1)).cast("int").alias("events"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda x: x["name"]).alias("names"),
        F.min_by("kafka_timestamp", "pos").alias("first_ts"),
        F.max_by("kafka_timestamp", "pos").alias("last_ts"))


def consecutive_runs(seqs: Sequences, name: str, min_len: int) -> DataFrame:
    """First run of at least ``min_len`` consecutive ``name`` events (greedy), per sequence.

    Runs are islands of consecutive positions: ``pos - rank among name events``
    is constant inside a run.  Rows: keys, seq_len, matched, s_from, s_to.
    """
    k = seqs.keys
    hits = positions(seqs.events.where(F.col("name") == name).select(*k, "pos"), k, ["pos"], "_r")
    runs = hits.groupBy(*k, (F.col("pos") - F.col("_r")).alias("_island")).agg(
        F.min("pos").alias("lo"), F.count(F.lit(1)).alias("n"))
    first = runs.where(F.col("n") >= min_len).groupBy(*k).agg(F.min(F.struct("lo", "n")).alias("b"))
    out = seqs.events.groupBy(*k).agg(F.count(F.lit(1)).alias("seq_len")).join(first, on=k, how="left")
    return out.select(*k, F.col("seq_len").cast("bigint"), F.col("b").isNotNull().alias("matched"),
                      F.col("b.lo").cast("bigint").alias("s_from"),
                      (F.col("b.lo") + F.col("b.n")).cast("bigint").alias("s_to"))


def first_names(seqs: Sequences, depth: int) -> DataFrame:
    """The first ``depth`` event names of each sequence, as an array (bounded by ``depth``)."""
    head = seqs.events.where(F.col("pos") < depth)
    return head.groupBy(*seqs.keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda x: x["name"]).alias("names"))


def prefix_tree(paths: DataFrame, depth: int) -> DataFrame:
    """Prefix tree of name lists: every prefix with its entity count, endings, parent and sibling rank."""
    prefixes = paths.select("names", F.explode(F.sequence(F.lit(1), F.size("names"))).alias("depth")).select(
        F.slice("names", 1, F.col("depth")).alias("path"), "depth",
        (F.size("names") == F.col("depth")).alias("_ends"))
    nodes = prefixes.groupBy("path", "depth").agg(
        F.count(F.lit(1)).alias("entities"), F.count_if("_ends").cast("bigint").alias("ending"))
    nodes = nodes.withColumn("parent", F.slice("path", 1, F.col("depth") - 1))
    siblings = Window.partitionBy("parent").orderBy(F.col("entities").desc(), F.element_at("path", -1).asc())
    return nodes.select("path", F.col("depth").cast("int"), "parent", "entities", "ending",
                        F.row_number().over(siblings).cast("int").alias("rank"))


def step_runs(seqs: Sequences, steps: list[str]) -> DataFrame:
    """Runs of a step funnel: every event matching step 1 opens a run; a run waiting for step k
    advances at the first later event matching step k.

    Rows: keys, one ``p1 .. pN`` position column per step (null once a run
    stops), ``t1 .. tN`` their timestamps.  Each step is a ``next_position``
    scan plus an equi-join on (sequence, position).
    """
    k = seqs.keys
    base = seqs.events.select(*k, "pos", "name", "kafka_timestamp")
    scanned = base
    for i, name in enumerate(steps[1:], start=2):
        scanned = next_position(scanned, k, "pos", F.col("name") == name, f"_next{i}")
    runs = scanned.where(F.col("name") == steps[0]).select(
        *k, F.col("pos").alias("p1"), F.col("kafka_timestamp").alias("t1"),
        *[F.col(f"_next{i}") for i in range(2, len(steps) + 1)])
    runs = runs.withColumn("p2", F.col("_next2")) if len(steps) > 1 else runs
    lookup_cols = [f"_next{i}" for i in range(3, len(steps) + 1)]
    for i in range(2, len(steps) + 1):
        at = scanned.select(*[F.col(c).alias(f"_a_{c}") for c in k], F.col("pos").alias("_a_pos"),
                            F.col("kafka_timestamp").alias(f"t{i}"),
                            *[F.col(c).alias(f"_a{c}") for c in lookup_cols])
        cond = [runs[c] == at[f"_a_{c}"] for c in k] + [runs[f"p{i}"] == at["_a_pos"]]
        runs = runs.join(at, on=cond, how="left").drop(*[f"_a_{c}" for c in k], "_a_pos")
        if i < len(steps):
            runs = runs.withColumn(f"p{i + 1}", F.col(f"_a_next{i + 1}"))
        runs = runs.drop(*[f"_a{c}" for c in lookup_cols])
    return runs.drop(*[f"_next{i}" for i in range(2, len(steps) + 1)])


def anchored_fragments(seqs: Sequences, start: str, end: str, max_ms: int) -> DataFrame:
    """Fragments from a ``start`` event to the next ``end`` event lasting at most ``max_ms``.

    Searching left to right (a fragment starts at the first ``start`` after the
    previous fragment, a too-long candidate resumes after its start), every
    block of ``start`` events sharing the same next ``end`` is entered at its
    first event, and its fragment starts at the first ``start`` event close
    enough to that ``end``.  Times are non-decreasing along positions, so this
    is a minimum per (sequence, end position).
    """
    k = seqs.keys
    e = next_position(seqs.events.select(*k, "pos", "name", "kafka_timestamp"), k, "pos",
                      F.col("name") == end, "_b")
    starts = e.where((F.col("name") == start) & F.col("_b").isNotNull())
    at = seqs.events.select(*[F.col(c).alias(f"_e_{c}") for c in k], F.col("pos").alias("_e_pos"),
                            F.col("kafka_timestamp").alias("end_ts"))
    joined = starts.join(at, on=[starts[c] == at[f"_e_{c}"] for c in k] + [starts["_b"] == at["_e_pos"]])
    joined = joined.withColumn("duration_ms", millis_between("end_ts", "kafka_timestamp"))
    ok = joined.where(at_most("end_ts", "kafka_timestamp", max_ms))
    frag = ok.groupBy(*k, "_b").agg(F.min(F.struct("pos", "kafka_timestamp", "end_ts", "duration_ms")).alias("f"))
    return frag.select(*k, F.col("f.pos").cast("int").alias("start_pos"), F.col("f.kafka_timestamp").alias("start_ts"),
                       F.col("f.end_ts").alias("end_ts"), (F.col("_b") - F.col("f.pos") + 1).cast("bigint").alias("events"),
                       F.col("f.duration_ms").alias("duration_ms"))


def split_where(seqs: Sequences, starts: Column, part_col: str = "part") -> Sequences:
    """Number parts inside each sequence: a new part begins at every event where ``starts`` holds.

    The part index is a running count along positions (block scans), so a
    long sequence needs no range join between events and parts.
    """
    e = running_count(seqs.events.withColumn("_starts", F.coalesce(starts, F.lit(False))), seqs.keys, "pos",
                      F.col("_starts"), part_col)
    return Sequences(e.drop("_starts"), seqs.keys)


def keep_parts(seqs: Sequences, keep: Column, part_col: str = "part") -> Sequences:
    """Keep the parts for which the aggregate condition ``keep`` holds (e.g. ``F.max(name == 'purchase')``)."""
    k = seqs.keys
    kept = seqs.events.groupBy(*k, part_col).agg(keep.alias("_keep")).where("_keep").select(*k, part_col)
    return Sequences(seqs.events.join(kept, on=[*k, part_col], how="left_semi"), k)


def agreed(value: Column) -> Column:
    """Aggregate: the value if it is equal in all rows, else null; null equals only null."""
    same = (F.count(value) == F.count(F.lit(1))) & (F.min(value) == F.max(value))
    return F.when(same, F.min(value))


def combine(seqs: Sequences, aggregates: list[Column] | None = None, part_col: str = "part") -> tuple[Sequences, DataFrame]:
    """Merge the remaining parts of each sequence back in order.

    Returns the events renumbered 0.. (positions re-ranked per sequence) and
    one row per sequence with ``parts``, ``events`` and the given aggregates.
    """
    k = seqs.keys
    renumbered = positions(seqs.events.withColumnRenamed("pos", "_old"), k, ["_old"], "pos")
    renumbered = renumbered.withColumn("pos", F.col("pos").cast("int")).drop("_old")
    summary = seqs.events.groupBy(*k).agg(F.count_distinct(part_col).cast("int").alias("parts"),
                                         F.count(F.lit(1)).cast("int").alias("events"), *(aggregates or []))
    return Sequences(renumbered, k), summary


def keep_sequences(seqs: Sequences, tags: DataFrame, condition: Column) -> Sequences:
    """Keep the events of the sequences whose tag-table row satisfies ``condition``."""
    chosen = tags.where(condition).select(*seqs.keys)
    return Sequences(seqs.events.join(chosen, on=seqs.keys, how="left_semi"), seqs.keys)
