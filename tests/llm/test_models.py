"""Packing, web pages, neighbours and the learned models, on small rows made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import grouping, langid, neighbours, packing, pages, quality
from reelhouse.llm.cuckoo import CuckooFilter

DOCS = "doc_id long, text string, lang string"


def test_packing_holds_every_token_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    r = random.Random(1)
    texts = [None, "", "It's <|endoftext|> ΣΑΣ İ x²½, don't!", "long " * 5000, *(
        " ".join(r.choice(["One", "two.", "thrée", "4,5"]) for _ in range(r.randrange(900))) for _ in range(60))]
    rows = packing.pack(packing.token_pieces(spark.createDataFrame(
        [(k, t, None) for k, t in enumerate(texts)], DOCS).repartition(3), file)).collect()
    tokenizer, expected = Tokenizer.from_file(file), set()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(k, n, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                     for n, at in enumerate(range(0, len(ids), 2048))}
    assert {tuple(row[:5]) for row in rows} == expected and len(rows) == len(expected)
    end = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == end.get(row["sequence_id"], 0)
        end[row["sequence_id"]] = row["offset"] + row["length"]
    # No more sequences than the usual rule needs: longest first, each into the fullest that has room.
    bins = []
    for length in sorted((row["length"] for row in rows), reverse=True):
        room = [k for k, n in enumerate(bins) if n + length <= 2048]
        if room:
            bins[max(room, key=bins.__getitem__)] += length
        else:
            bins.append(length)
    assert max(end.values()) <= 2048 and len(end) <= len(bins)


def test_words_have_the_tokens_of_their_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encoder = packing.WordIds(open(file, "rb").read())
    # Every character of the first planes, and some that only later versions of Unicode know.
    codes = [c for c in (*range(1, 0xD800), *range(0xE000, 0x14000)) if c != 0xFFFE]
    texts = [form.format(chr(c)) for form in ("a{0}b", ".{0}.", "1{0}1 x") for c in codes]
    for at in range(0, len(texts), 20_000):
        part = texts[at:at + 20_000]
        want = encoder.tokenizer.encode_batch_fast(part, add_special_tokens=False)
        assert [*encoder.encode(part)] == [np.array(w.ids, "<u4").tobytes() for w in want]


def test_packed_corpus_holds_its_tokens(spark):
    texts = ["One two.", "thrée " * 3000, None]
    rows = corpus_pipeline.packed(spark, spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCS), "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for k, text in enumerate(texts):
        pieces = sorted((r["piece"], r["ids"]) for r in rows if r["doc_id"] == k)
        assert sum((ids for _, ids in pieces), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_crossing_keeps_all_items():
    r = random.Random(4)
    counts = Counter(r.randrange(1, 101) for _ in range(500))
    one, other = (grouping.best_fit(Counter(counts), 100, r, loose) for loose in (0.0, 0.5))
    for packing_ in (one, other, grouping.cross(one, other, counts, 100, r), grouping.evolve(counts, 100, 1, [one])):
        held = Counter()
        for pattern, times in packing_.items():
            assert grouping.fill(pattern) <= 100
            held.update({length: n * times for length, n in pattern})
        assert held == counts


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    held = CuckooFilter(3000)
    held.add(keys)
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.holds(keys).all()
    held.remove(keys[:2500])
    assert held.holds(keys[2500:]).all() and held.holds(keys[:2500]).mean() < 0.01


def test_main_text_leaves_out_the_template(spark):
    page = ("<html><head><title>t</title><style>p{{}}</style></head><body><ul class='menu'><li>Home<li>News</ul>"
            "<div id=main><h1>Title {0}</h1><p>First &amp; {0}<br>line<p>Read our terms<p>Second {0}</div>"
            "<aside>Related</aside><div class='comments'>I agree {0}</div><script>var a='</p>'</script></body>")
    rows = [(k, f"https://site.example/{k}", page.format(k)) for k in range(25)]
    rows += [(90, None, None), (91, "https://other.example", ""), (92, "https://other.example", page.format("x"))]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Title 7\nFirst & 7 line\nSecond 7"
    assert (found[90], found[91]) == ("", "") and "Read our terms" in found[92]


def test_main_text_of_plain_pages_fills_a_slot(spark):
    # Adverts and comments vary, notices are on some pages only, and no element is named after what it holds.
    r, rows, stories = random.Random(5), [], []
    words = lambda n: " ".join(r.choice(["red", "green", "blue", "seven", "stone", "river"]) + str(r.randrange(99)) for _ in range(n))
    for k in range(60):
        story = [words(30) for _ in range(r.randrange(1, 5))]
        stories.append("\n".join([f"Title {k}", *story]))
        notice = "<div><div><b>We moved</b></div></div>" if k % 2 else ""
        comments = "".join(f"<div><h4>{words(1)}</h4><p>{words(60)}</p><h5>Reply</h5></div>" for _ in range(r.randrange(4)))
        rows.append((k, "https://plain.example/", f"<body><div>Plain site</div><div>{words(5)}</div><div><h1>Title {k}</h1>"
                     f"{''.join(f'<p>{p}</p>' for p in story)}{notice}</div>{comments}<div>All rights reserved</div></body>"))
    found = {row["page_id"]: row["text"] for row in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(60)] == stories


def test_copies_and_empty_pages_make_no_template(spark):
    page = "<body><!-- {0} --><p>Read our terms</p><p>Story {1}</p></body>"
    rows = [(k, "https://copies.example/", page.format(k, "")) for k in range(30)]
    rows += [(100 + k, "https://site.example/", page.format(k, k)) for k in range(30)]
    rows += [(200, "https://site.example/", None), (201, "https://site.example/", "<p></p>")]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == "Read our terms\nStory" and found[100 + k] == f"Story {k}" for k in range(30))


def test_language_of_unseen_texts(spark):
    r = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["schö", "ung", "ein", "ich"]}
    text = lambda lang: " ".join("".join(r.choices(parts[lang], k=2)) for _ in range(30))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    model = langid.learn_languages(spark.createDataFrame(rows, DOCS))
    odd = [(500, None, None), (501, "12 ! ½ ²", None), (502, "", None)]
    found = langid.identify(spark.createDataFrame([(k + 200, text(lang), lang) for k, _, lang in rows] + odd, DOCS), model).collect()
    assert all(r["lang_pred"] == r["lang"] and r["lang_score"] > 0.5 for r in found if r["doc_id"] < 500)
    assert all((r["lang_pred"], r["lang_score"], r["lang_rejected"]) == ("und", 0.0, True) for r in found if r["doc_id"] >= 500)
    assert langid.keep_identified(spark.createDataFrame(odd, DOCS), None).count() == 0


def test_language_of_long_texts_only(spark):
    rows = [(k, ("the other thing " if k % 2 else "schöne Zeitung ") * 5000, "ab"[k % 2]) for k in range(20)]
    docs = spark.createDataFrame(rows, DOCS)
    found = langid.identify(docs, langid.learn_languages(docs)).collect()
    assert len(found) == 20 and all(r["lang_pred"] == r["lang"] for r in found)


def test_quality_rules_separate_unseen_texts(spark):
    r = random.Random(3)
    text = lambda good: " ".join("".join(r.choices("abcdefgh", k=5)) + ("" if good else "###") for _ in range(40))
    docs = spark.createDataFrame([(k, text(k % 2), None) for k in range(400)] + [(900, None, None)], DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    found = quality.score_quality(docs, quality.learn_quality(docs, labels), ["doc_id"]).collect()
    assert all((r["quality_score"] > 0.5) == bool(r["doc_id"] % 2) for r in found if 200 <= r["doc_id"] < 900)
    assert all(0 <= r["quality_score"] <= 1 for r in found) and len(found) == 401


def test_neighbours_of_a_small_table_are_exact(spark):
    x = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    x[200:260] = x[5]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    right = 0
    for query in (0, 100, 200):
        d = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(300), d)) if k != query][:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert all(abs(score - d[k]) < 1e-9 for _, k, score in mine)
        right += len({k for _, k, _ in mine} & {*best})
    assert right >= 27 and len(found) == 30


def test_neighbour_search_goes_on_until_nothing_nearer_is_left(spark):
    # A chain of nodes, each linked to the next ones only: the nearest of a far target are many steps away.
    n = 60
    nodes = spark.createDataFrame([(k, [float(k)]) for k in range(n)], "node long, vector array<float>")
    graph = spark.createDataFrame([(k, k + 1) for k in range(n - 1)], "node long, other long")
    queries = spark.createDataFrame([(0, 0, [12.0])], "query long, start long, target array<float>")
    found = neighbours.search(nodes, graph, queries, beam=5, step=5).collect()
    assert {r["other"] for r in found} >= {11, 12, 13}


def test_nearest_links_are_kept_in_one_shuffle(spark):
    links = spark.createDataFrame([(1, 2, 0.5, True), (1, 2, 0.5, False), (1, 3, 0.2, True), (1, 4, 0.9, True), (2, 1, 0.5, True)],
                                  "node long, other long, distance float, fresh boolean")
    kept = neighbours._keep_nearest(links, 2)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r)[:2] + (r["fresh"],) for r in kept.collect()} == {(1, 3, True), (1, 2, False), (2, 1, True)}
