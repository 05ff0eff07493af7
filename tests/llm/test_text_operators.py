"""Operators on texts against plain Python versions, on small rows made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, lines, pii, simhash, substrings

SCHEMA = "doc_id long, text string, lang string, mark string, repeats string, fingerprint string, dropped_lines string"


def table(spark, texts, first=0):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + k, t, "en", "m", "r", "f", "d") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta,", "épsilon", "zeta.", "eta", "42", "theta-9", "ß"]
    passage = " ".join(r.choice(words) for _ in range(40))
    out = [None, "", " \n\t ", "one", "word " * 3000]
    for k in range(60):
        own = [r.choice(words) + (str(r.randrange(50)) if r.random() < 0.5 else "") for _ in range(r.randrange(5, 120))]
        if k % 3 == 0:
            own[len(own) // 2:len(own) // 2] = passage.split()
        out.append(" ".join(own).replace("zeta. ", "zeta.\n"))
    return out + out[10:20]


def test_repeated_passages_match_a_set_of_windows(spark, texts):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[k] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    docs = table(spark, texts).repartition(5)
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for k, (n, removed, kept) in expected.items():
        assert (found[k]["n_words"], found[k]["n_removed"]) == (n, removed)
        assert (found[k]["text"] or "").split() == kept
        assert removed or found[k]["text"] == texts[k]
    small = substrings.repeated_windows(docs, block_bytes=2000)
    assert small.select("doc_id").distinct().count() == sum(r[1] > 0 for r in expected.values())


def test_benchmark_passages_match_a_set_of_phrases(spark, texts):
    items = [(1, texts[8]), (2, "One"), (3, None), (4, "?!"), (None, "eta 42"), (1, texts[8])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).update({str(item)} if item else ())
    for block_words in (10, 2_000_000):
        found = decontamination.find_passages(table(spark, texts), benchmark, block_words=block_words).collect()
        for row in found:
            words, hit, names = split(row["text"]), set(), set()
            for window, items_of in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        names |= items_of
            assert row["benchmark_words"] == len(words)
            assert {i for h in row["benchmark_hits"] for i in range(h["start"], h["end"])} == hit
            assert row["benchmark_items"] == sorted(names)
    kept = decontamination.remove_passages(table(spark, ["", None, "nothing here", "one"]), benchmark).collect()
    assert [r["text"] for r in kept] == ["", None, "nothing here"]


def test_repeated_lines_stay_in_the_last_document(spark):
    common = "  A line that many documents hold\t"
    docs = table(spark, [common, f"x\n{common.lower()}", None, f"{common}\nown", "short\nshort", f"{common}\n{common}", "", "short"])
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.first()["dropped_lines"] == "d"
    found = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert found == {0: "", 1: "x", 2: None, 3: "own", 4: "short\nshort", 5: f"{common}\n{common}", 6: "", 7: "short"}


def test_line_index_is_reversible(spark, texts):
    first, second = table(spark, texts[:40]), table(spark, texts[40:], 40)
    held = lambda index: {k: tuple(v) for k, *v in (
        (r["line"], r["last"]) for r in lines.repeated_lines(index, 1).collect())}
    before = lines.index_lines(first, shard_bytes=2000).checkpoint()
    both = lines.add_documents(before, second).checkpoint()
    assert held(both) == held(lines.index_lines(first.unionByName(second), shard_bytes=2000))
    again = lines.remove_documents(both, second)
    assert held(again).keys() == held(before).keys()
    assert {r["line"]: r["last"] for r in lines.repeated_lines(again, 1, holders=first).collect()} == {
        k: v[0] for k, v in held(before).items()}


def test_near_duplicates_match_all_pairs(spark):
    r = random.Random(2)
    base = [f"w{r.randrange(500)}" for _ in range(300)]
    texts = [None, "", "a b", "A  b"]
    for _ in range(150):
        words = base[:] if r.random() < 0.7 else [f"v{r.randrange(500)}" for _ in range(300)]
        words[r.randrange(300)] = "changed"
        texts.append(" ".join(words))
    prints = [simhash.fingerprint((t or "").encode(), 4) % (1 << 64) for t in texts]
    group = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {x["doc_id"]: x for x in simhash.near_duplicates(table(spark, texts)).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == group
    assert [found[k]["fingerprint"] % (1 << 64) for k in range(len(texts))] == prints
    distinct = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in set(prints)], "fingerprint long")
    for tile in (4, 20_000):
        joined = simhash.components(simhash.links(distinct, tile=tile))
        assert joined.select("component").distinct().count() == len({g for g in group if group.count(g) > 1 and len(
            {prints[k] for k in range(len(texts)) if group[k] == g}) > 1})
    assert {x["doc_id"] for x in simhash.keep_one_of_each(table(spark, texts)).collect()} == set(group)


def test_one_of_each_group_stays_without_or_with_repeated_ids(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(80))
    rows = [(None, text("a")), (None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("d"))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [
        (0, text("a")), (0, text("b")), (7, text("c")), (7, text("d"))]


def test_personal_data_by_form_and_context(spark):
    # Made-up identifiers.
    known = [f"é please mail to user{k}@host{k}.example" for k in range(8)]
    texts = [None, "", "a@b.c_x@d.e 1.2.3.4 1.2.3.400 +1 (222) 333-4444 and 4539 1488 0343 6467", "please mail to agent-007007",
             "9" * 20000 + "a" * 20000, "nothing"]
    found = {r["doc_id"]: r for r in pii.find_personal_data(table(spark, texts + known)).collect()}
    spans = lambda k, kind: [(s["start"], s["end"]) for s in found[k][kind]]
    assert spans(2, "email") == [(0, 5), (5, 11)] and spans(2, "ip") == [(12, 19)]
    assert spans(2, "phone") == [(30, 47)] and spans(2, "card") == [(52, 71)]
    assert [(s["start"], s["end"], s["kind"]) for s in found[3]["learned"]] == [(15, 27, "email")]
    assert not any(found[k][kind] for k in (0, 1, 4, 5) for kind in [*pii.KINDS, "learned"])
    assert spans(6, "email") == [(17, len(known[0]))]


def test_patterns_are_learned_from_discovered_identifiers_only(spark):
    # Made-up identifiers and order numbers.
    texts = [f"please mail to user{k}@host.example" for k in range(120)]
    texts += [f"please mail to agent-{k}0000" for k in range(9)] + [f"our contact is agent-{k}0000" for k in range(9)]
    texts += ["our contact is agent-990000"]
    texts += [f"see order number x{k}@host.example" for k in range(6)] + [f"see order number {k}77777" for k in range(6)]
    found = [r["learned"] for r in sorted(pii.find_personal_data(table(spark, texts)).collect(), key=lambda r: r["doc_id"])]
    assert [(s["start"], s["end"], s["kind"]) for s in found[138]] == [(15, 27, "email")]
    assert all(found[120:139]) and not any(found[139:])


def test_empty_tables(spark):
    none = table(spark, ["x"]).where(F.lit(False))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (substrings.remove_repeats(none), decontamination.remove_passages(none, benchmark),
                   lines.drop_repeated_lines(none), simhash.keep_one_of_each(none), pii.find_personal_data(none)):
        assert result.count() == 0
