"""Ranked search, whitening and license scans against plain versions. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from servicelens.llm import lexical_search, license_scan, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, words string, row long, id string"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    vocabulary = ["the", "The", "license", "apache", "MIT", "cc", "by", "été", "Été", "x1", "Key"] + [
        "".join(r.choices("abcdef", k=r.randint(1, 4))) for _ in range(60)]
    out = ["".join(w + r.choice((" ", ", ", "\n", "_")) for w in r.choices(vocabulary, k=r.randint(1, 120))) for _ in range(300)]
    return out + [out[0], out[0], None, "", " .,\t", "the", "cc-by", "CC by cc BY", " ".join(r.choices(vocabulary, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1, "clash") for i, t in enumerate(texts)], DOCS)


def test_search_finds_the_best_documents(spark, docs, texts):
    items = [(1, "the license, x1 abc"), (2, None), (3, "zzz"), (4, texts[5]), (4, texts[6]), (None, "été cc"), (5, texts[-1])]
    table = spark.createDataFrame(items, "item_id long, text string")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = [(i, Counter(terms(t))) for i, t in enumerate(texts)]
    held = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    often = Counter(t for _, c in held for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    want = {}
    for item, wanted in asked.items():
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * often[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            scored += [(-score, i)] if score else []
        want |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scored)[:7], 1)}
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in lexical_search.search(docs, table, k=7).collect()}
    assert got == want
    assert lexical_search.search(docs.limit(0), table).count() == lexical_search.search(docs, table.limit(0)).count() == 0


def test_items_are_searched_in_several_passes(docs, spark, monkeypatch):
    table = spark.createDataFrame([(i, f"the license x{i}") for i in range(5)], "item_id long, text string")
    whole = lexical_search.search(docs, table, k=5).collect()
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 7)
    assert sorted(lexical_search.search(docs, table, k=5).collect()) == sorted(whole)


def test_masks_are_skipped_once_no_other_can_win():
    """One document holds all terms; the others hold only the weakest."""
    scores = np.zeros((3, 1000), np.int64)
    scores[0], scores[:, 700] = 1, (1, 50, 60)
    best = lexical_search.BestList(1)
    assert lexical_search.evaluate_masks(scores, scores.max(axis=1), np.arange(1000), best) == 1
    assert (best.ids.tolist(), best.scores.tolist()) == ([700], [111])


@pytest.mark.parametrize("size, wanted, values", [
    (150, 6, "close"), (64, 16, "close"), (40, 3, "halving"), (5, 16, "close"), (30, 4, "equal")])
def test_eigenpairs(size, wanted, values):
    r = np.random.default_rng(size)
    turn = np.linalg.qr(r.normal(size=(size, size)))[0]
    spectrum = {"close": 1 + r.random(size), "halving": 2.0 ** -np.arange(size), "equal": np.ones(size)}[values]
    matrix = turn * spectrum @ turn.T
    found, vectors = whitening.largest_eigenpairs(lambda v: matrix @ v, size, wanted)
    assert np.allclose(found, np.sort(spectrum)[::-1][:wanted], rtol=0, atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitening(spark):
    r = np.random.default_rng(2)
    rows = [(i, [float(c) for c in r.normal(size=6) * (5, 4, 3, 2, 1, 0)]) for i in range(80)]
    odd = [(80, rows[0][1]), (81, None), (82, [1.0] * 5), (83, [math.nan] + [0.0] * 5), (84, [None] + [0.0] * 5),
           (85, [math.inf] + [0.0] * 5), (86, []), (None, rows[1][1])]
    schema = "vec_id long, embedding array<float>, x string"
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], schema)
    got = sorted((r.vec_id if r.vec_id is not None else 99, r.component, r) for r in whitening.whiten(table, 16).collect())
    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 80)
    want = centred @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    assert len(got) == 82 * 5 and {r.n for *_, r in got} == {80}
    for vec_id, component, row in got:
        source = {80: 0, 99: 1}.get(vec_id, vec_id)
        assert abs(row.whitened) == pytest.approx(abs(want[source, component - 1]), abs=1e-9)
        assert int(row.deviation) == int(((80 * x[source] - x.sum(axis=0)) ** 2).sum())
        assert row.explained == pytest.approx(values[-component] / values.sum()) and row.identity_error < 1e-12
    for few in (table.limit(0), table.limit(1), table.filter("vec_id in (0, 80)")):
        assert whitening.whiten(few).count() == 0


def test_licenses(spark, docs, texts):
    """Phrases at every place, and notices in every block that holds enough of their words."""
    notice = "the license of x1 may be given by the été office"
    quoted = "a " * 17 + notice.upper().replace("ÉTÉ", "été").replace("GIVEN", "sold") + " b" * 30
    table = docs.unionByName(spark.createDataFrame([(None, quoted, "", 1, "")], DOCS))
    phrases = (("mit", "mit license"), ("cc", "cc by"), ("twice", "the the"))
    found = license_scan.find_licenses(table, phrases, (("own", notice),), share=0.8).collect()
    assert len(found) == len(texts) + 1
    step = len(notice.split())
    wanted = set(notice.split())
    for row in found:
        text = quoted if row.doc_id is None else texts[row.doc_id]
        words = re.findall(license_scan.WORD_PATTERN, (text or "").translate(LOWER))
        places = [(i, label) for label, phrase in phrases for i in range(len(words)) if words[i:i + 2] == phrase.split()]
        blocks = [(at, len(wanted & set(words[at:at + 2 * step])) / len(wanted)) for at in range(0, len(words), step)]
        assert (row.n_words, [tuple(p) for p in row.places]) == (len(words), sorted(places))
        assert [(b.start, b.share) for b in row.notices] == [b for b in blocks if b[1] >= 0.8]
    assert any(r.doc_id is None and r.notices for r in found)
    assert license_scan.find_licenses(docs.limit(0)).count() == 0
