"""Subword encoding, whitening and the comparison of sources, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from reelhouse.llm import divergence, subwords, whitening

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Writes a table for a job that takes a folder."""
    def write(name, rows, schema):
        root = str(tmp_path_factory.mktemp("tables"))
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
        return root
    return write


def test_subwords_are_those_of_the_library(spark, folder):
    model = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    library, r = SentencePieceProcessor(model_file=model), random.Random(3)
    # Invented texts of letters, marks, spaces, line breaks and names of special pieces.
    parts = ["a", "b", "e", "t", "the", "ing", " ", "  ", "     ", "\n", "▁", "é", "漢", "字", "😀", "12", ".", "==", "$('#", "\0", "का", "<s>", "<0x0A>"]
    texts = [None, "", " ", "a" * 10_000, " " * 5001, "thequickbrownfox" * 500, "long words " * 30_000,
             *("".join(r.choice(parts) for _ in range(r.randrange(60))) for _ in range(2000))]
    root = folder("documents", [(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    rows = {row["doc_id"]: tuple(row)[1:] for row in subwords.encoded_documents(spark, root).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[k] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                           hashlib.sha256(library.decode(ids).encode()).hexdigest())


def test_any_ids_decode(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    library, r = SentencePieceProcessor(model_file=model), random.Random(5)
    runs = [None, [], *([r.randrange(r.choice([300, 32_000])) for _ in range(r.randrange(9))] for _ in range(3000))]
    rows = subwords.decode(spark.createDataFrame([*enumerate(runs)], "k int, ids array<int>"), model).collect()
    assert all(row["decoded"] == library.decode(row["ids"] or []) for row in rows) and len(rows) == len(runs)


def test_encoding_keeps_other_columns(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    docs = spark.createDataFrame([("x", "one two", None)], "ids string, text string, _said long")
    assert subwords.encode(docs, model).columns == ["text", "_said", "ids"]
    assert subwords.encode(docs.limit(0), model).count() == 0


VECTORS = "vec_id long, embedding array<float>, n long"


def test_whitening_matches_numpy(spark, folder):
    r = np.random.default_rng(2)
    vectors = (r.normal(size=(300, 12)) @ r.normal(size=(12, 12))).astype(np.float32).tolist()
    rows = [(k, v, None) for k, v in enumerate(vectors + [vectors[0]] * 150)]
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0], []]
    root = folder("embeddings", rows + [(1000 + k, v, 7) for k, v in enumerate(odd)], VECTORS)
    found = whitening.whitened_embeddings(spark, root).collect()
    x = np.floor(1024 * np.array([v for _, v, _ in rows], np.float64)).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 8 * n and {row["n"] for row in found} == {n}
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = np.zeros((n, 8))
    for row in found:
        got[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["deviation"] == deviation[row["vec_id"]] and row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(values[row["component"] - 1] / values.sum(), rel=1e-9)
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    assert np.allclose(got, want * np.sign((got * want).sum(axis=0)), atol=1e-6)


def test_whitening_by_distinct_vectors(spark):
    rows = [(k, [float(k % 3), float(k % 2)], None) for k in range(6)] * 2 + [(None, [0.0, 0.0], None)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), by_copies=False).collect()
    assert len(found) == 13 and {row["n"] for row in found} == {6}
    z = np.array([row["whitened"] for row in {tuple(row["whitened"]): row for row in found}.values()])
    assert np.allclose(z.T @ z / 6, np.eye(2))


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], None)] * 3, [(1, None, None)]])
def test_whitening_without_variance(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert [row["whitened"] for row in found] == [[]] * sum(v is not None for _, v, _ in rows)


def test_deviations_of_any_size():
    x, n = np.array([[1 << 40, 3], [5, 1 << 41]]), 1 << 30
    assert whitening._deviations(x, np.array([7, 9]), n) == [sum((n * v - s) ** 2 for v, s in zip(row, (7, 9))) for row in x.tolist()]


def _differences(rows, least, top):
    """The comparison of sources by its definition, in plain Python."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update({*terms})
    out = []
    for lang, docs in in_docs.items():
        kept = [t for t, n in docs.items() if n >= least]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        mine = {s: c for (l, s), c in counts.items() if l == lang}
        p, q = {s: share(c) for s, c in mine.items()}, share(sum(mine.values(), Counter()))
        for s in mine:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in mine if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if mine[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(sorted(items)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [128, 2])
def test_sources_are_compared_exactly(spark, monkeypatch, tile):
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "BLOCK", 50)
    monkeypatch.setattr(divergence, "_HELD", 100)
    r = random.Random(8)
    words = ["The", "the", "ÉTÉ", "été", "x" * 3000, *("".join(r.choice("abcD") for _ in range(4)) for _ in range(200))]
    rows = [(k, " ".join(r.choice(words[r.choice([0, 100]):]) for _ in range(r.randrange(80))), r.choice(["en", "fr", None]),
             r.choice(["a", "b", "é", "z", "", None])) for k in range(400)]
    rows += [(1, None, "en", "silent"), (2, "-- 7", "de", "a"), (3, "only", "de", "b"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("doc_id", "total").repartition(3)
    assert sorted(map(tuple, divergence.audit(docs, 20, 10).collect())) == _differences(rows, 20, 10)


def test_no_documents_no_differences(spark):
    assert divergence.audit(spark.createDataFrame([], DOCS)).count() == 0
