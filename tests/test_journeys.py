"""Open-ended patterns against Python's regular expressions on whole sequences."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import journeys, patterns
from reelhouse.operators.elements import ElementPattern, element
from reelhouse.plans import sequences
from reelhouse.tables import read_table

NAMES = {"a": "a", "b": "b", "c": "c", "x": "(a|b)", "n": "(^a)", ".": "*"}
CLASSES = {"a": "a", "b": "b", "c": "c", "x": "[ab]", "n": "[^a]", ".": "."}


def _sequential(text, regex, times=None, within=None):
    """Occurrences from left to right; a start whose match lasts too long is passed over."""
    at, out, compiled = 0, [], re.compile(regex)
    while at < len(text):
        m = compiled.match(text, at)
        if m and m.end() > at and (within is None or times[m.end() - 1] - times[at] <= within):
            out.append((at, m.end()))
            at = m.end()
        else:
            at += 1
    return out


def _random_pattern(r):
    elements = [(r.choice([*NAMES]), r.choice(["", "+", "{0,}", "{2,}", "{1,2}", "?"])) for _ in range(r.randrange(1, 5))]
    regex = "".join(f"{CLASSES[c]}{q}" + ("?" if 0 < k < len(elements) - 1 and q else "") for k, (c, q) in enumerate(elements))
    return ElementPattern([element(NAMES[c] + q) for c, q in elements]), regex


@pytest.mark.parametrize("block", [7, 1000])
def test_random_patterns_match_a_sequential_matcher(spark, block):
    r = random.Random(block)
    texts = {k: "".join(r.choice("aabcd") for _ in range(r.choice([1, 5, 20, 90]))) for k in range(40)}
    times = {k: sorted(r.randrange(1000) for _ in t) for k, t in texts.items()}
    rows = [(k, pos, name, times[k][pos]) for k, t in texts.items() for pos, name in enumerate(t)]
    events = spark.createDataFrame(rows, "k int, pos int, name string, s long").withColumn("kafka_timestamp", F.timestamp_seconds("s"))
    seqs = patterns.Sequences(events.drop("s"), ["k"])
    made = {f"p{i}": _random_pattern(r) for i in range(25)}
    within = {name: 200 for name in [*made][::2]}
    got = defaultdict(list)
    for row in journeys.occurrences(seqs, {n: p for n, (p, _) in made.items()}, {n: t * 1_000_000 for n, t in within.items()}, block).collect():
        got[row["pattern"], row["k"]].append((row["from_pos"], row["to_pos"]))
    for name, (_, regex) in made.items():
        for k, text in texts.items():
            assert sorted(got[name, k]) == _sequential(text, regex, times[k], within.get(name)), (regex, text)


def test_first_match_names_its_elements(spark):
    events = spark.createDataFrame([(1, k, n) for k, n in enumerate("zaabzc")] + [(2, 0, "z")], "k int, pos int, name string")
    seqs = patterns.Sequences(events.withColumn("kafka_timestamp", F.timestamp_seconds("pos")), ["k"])
    pattern = ElementPattern([element("a+", "A"), element("*{0,}", "G"), element("c")])
    rows = {row["k"]: tuple(row)[1:] for row in journeys.first_match(seqs, pattern, block=2).collect()}
    assert rows == {1: (6, True, 1, 6, 1, 3, 3, 5, 5, 6), 2: (1, False, *[None] * 8)}


def test_patterns_that_overlap_themselves_split_from_the_left(spark):
    events = spark.createDataFrame([(1, k, n) for k, n in enumerate("ababababa")], "user int, pos int, name string")
    seqs = patterns.Sequences(events.withColumn("kafka_timestamp", F.timestamp_seconds("pos")), ["user"])
    rows = sorted(tuple(row)[1:] for row in patterns.occurrences(seqs, ["a", "b", "a"]).collect())
    assert rows == [(0, 3, 0, None), (4, 7, 1, 3)]


def test_journeys_of_users(spark, data_root):
    codes = {"page_view": "v", "search": "s", "add_to_cart": "a", "checkout": "c", "purchase": "p", "logout": "l"}
    regexes = {"engaged": "[vs]+a+?.*?p", "abandoned": "a{2,}[^cp]*?l", "repeat_search": "sv*?s", "quick": "a+.*?p"}
    kept = {}
    for row in read_table(spark, data_root, "entity_records").where("entity_type = 'user'").select(
            "entity_id", "topic", "kafka_partition", "kafka_offset", "recorded_at", "kafka_timestamp", "message_type").collect():
        key = row[:4]
        kept[key] = max(kept.get(key, row), row, key=lambda x: x["recorded_at"])
    users = defaultdict(list)
    for row in kept.values():
        users[row["entity_id"]].append((row["kafka_timestamp"], row["recorded_at"], *row[1:4], codes.get(row["message_type"], "o")))
    want = []
    for user, events in users.items():
        events.sort()
        text, times = "".join(e[-1] for e in events), [e[0].timestamp() for e in events]
        want += [(name, user, *span) for name, regex in regexes.items()
                 for span in _sequential(text, regex, times, 1800 if name == "quick" else None)]
    assert sorted(map(tuple, sequences.journey_patterns(spark, data_root).collect())) == sorted(want) and len(want) > 100
