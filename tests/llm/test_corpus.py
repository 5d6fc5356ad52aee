"""Corpus operators against plain versions, on small tables with odd rows. All texts are made up."""

import os
import random

import numpy as np
import pytest

from servicelens.llm import byte_bpe, chat_windows, exact_dedup, fuse_filter, mixing, near_dedup
from servicelens.llm import partition_search, passage_dedup, private_data, quality_rules, token_files
from servicelens.llm.components import components
from tests.llm import plain

DOCS = "doc_id long, text string, source string, id string"


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, shared passages, one very long text, and texts without words."""
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(30, 90))) for _ in range(25)]
    passage = " ".join(r.choices(vocabulary, k=45))
    texts += [texts[0], texts[0].upper(), texts[1].replace(" ", "\n"), f"{texts[2]} {passage} end", f"start {passage}"]
    for share in (0.02, 0.05, 0.1, 0.2):
        texts += [" ".join(w if r.random() > share else r.choice(vocabulary) for w in texts[3].split()) for _ in range(6)]
    texts += [None, "", " \t\n", "one", "One", "\u00a0", "x y " * 60, " ".join(r.choices(vocabulary, k=20_000)), "🙂 don't  go"]
    return [(i, t, ("b", "a", None, "c")[i % 4], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, rows, none):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, words_each=2).collect()}
    assert got == plain.near_groups([r[:2] for r in rows], 2, 80)
    assert near_dedup.near_duplicates(none).count() == 0


def test_large_group_around_the_limit(spark):
    """Edited copies of one text, most of them just below or above the similarity that links them."""
    r = random.Random(11)
    original = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(260):
        copy = list(original)
        for _ in range(r.randint(4, 15)):
            at = r.randrange(len(copy))
            copy[at:at + r.choice((0, 1, 1, 1))] = [r.choice((f"n{r.randrange(4000)}", f"m{r.randrange(6)}"))]
        texts.append(copy)
        if i % 9 == 0:
            texts.append([w if r.random() > 0.02 else "z" for w in copy])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    want = plain.near_groups(rows, 2, 80)
    assert len({c for _, c in want.values()}) > 20
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words_each=2).collect()
    assert {g.doc_id: (g.n_shingles, g.component_id) for g in got} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(50, 50), (51, 50)}


def test_exact_duplicates(docs, rows, none):
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == plain.exact_groups([r[:2] for r in rows])
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_fuse_filter_has_no_false_negatives():
    for n in (1, 2, 50, 20_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**62, n))
        built = fuse_filter.build(keys)
        assert fuse_filter.may_hold(built, keys).all()
        assert fuse_filter.may_hold(built, keys + 1).mean() < 0.01 or n < 100


def test_repeated_passages(docs, rows, none):
    for span in (35, 50):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text.decode())
               for r in passage_dedup.remove_repeated_passages(docs, span).collect()}
        assert got == plain.without_repeats([r[:2] for r in rows], span)
    assert passage_dedup.remove_repeated_passages(none).count() == 0


def test_source_mix(docs, rows, none):
    sizes, taken, source = {}, {}, {r[0]: r[2] for r in rows}
    for _, text, name, _ in rows:
        sizes[name] = sizes.get(name, 0) + len(plain.words(text))
    got = mixing.mix(docs).collect()
    want = plain.targets(sizes)
    for r in got:
        name = source[r.doc_id]
        assert r.target == pytest.approx(want[name]) and r.repeats <= 3
        taken[name] = taken.get(name, 0) + r.size * r.repeats
    largest = {s: max(len(plain.words(r[1])) for r in rows if r[2] == s) for s in sizes}
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 for s in sizes)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(3)).collect())
    assert mixing.mix(none).count() == 0


def test_prefix_tokens_append_and_edit():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pairs = byte_bpe.BytePairs(ranks)
    tokens = byte_bpe.PrefixTokens(pairs, b"international")
    tokens.append(b"isation" * 60)
    assert tokens.ids() == byte_bpe.PrefixTokens(pairs, tokens.data).ids()
    computed = tokens.replace(20, 22, b"xyz")
    assert computed < 120 and tokens.ids() == byte_bpe.PrefixTokens(pairs, tokens.data).ids()


def test_encoding_matches_tiktoken(docs, rows, none):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    plain_coder = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                    special_tokens={})
    text = {r[0]: r[1] or "" for r in rows}
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain_coder.encode_ordinary(text[r.doc_id])
        assert r.decoded.decode() == text[r.doc_id]
    assert byte_bpe.encode(none, path).count() == 0


def test_both_encoders_on_random_texts():
    """Spaces at either end, odd white space, control characters, marks and several scripts."""
    import tiktoken
    from tokenizers import Tokenizer

    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u200b", "\u3000", "\0", "the", "don't", "'s", "Ab", "1", "²",
             "é", "中文", "🙂", ".", ",", "!?", "_", "<|endoftext|>", "x.", " hello", "\r\n"]
    r = random.Random(1)
    texts = [" hello world", " ", ""] + ["".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(4000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    plain_coder = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, ids in zip(texts, byte_bpe.TextCoder(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain_coder.encode_ordinary(text)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        vocabulary = file.read()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    for text, ids in zip(texts, token_files._byte_coder(vocabulary).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files(spark, docs, rows, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(docs, str(tmp_path / "some"), path)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "some")).collect()}
    for i, text, _, _ in rows:
        ids = coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].tokens) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(none, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_chat_windows(spark):
    turns = [(1, 0, "system", "be <brief>"), (1, 1, "user", "a b c"), (1, 2, "assistant", "\\b</turn>\nx"),
             (1, 3, "user", "d " * 9), (1, 4, "assistant", "e " * 7), (1, 5, "assistant", None), (1, 6, None, "f"),
             (2, None, "assistant", ""), (None, 0, "user", "\\l\\\\g>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(table, span_tokens=8, history_tokens=4)
    assert windows.filter("conv_id = 1").count() > 1 and windows.filter("n_repeated > 1").count()
    assert windows.filter("conv_id = 1 and not startswith(text, '<turn system>')").count() == 0
    for r in chat_windows.read_windows(windows).collect():
        want = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.targets == [text for role, text in want if role == "assistant"]
    assert chat_windows.chat_windows(table.limit(0)).count() == 0


def test_private_data(spark, none):
    texts = ["mail a.b@c.example.org, x@y", "1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +1 (319) 555-0132 now", "@@a@b.c@d.e", None, "", "9" * 5000 + "." + "1" * 3000, "a" * 50_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in private_data.find_private_data(table).collect():
        assert [tuple(s) for s in r.base] == plain.base_spans((texts[r.doc_id] or "")[:9000])
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))
    assert private_data.find_private_data(none).count() == 0


def test_private_data_in_forms_that_strict_patterns_miss(spark):
    """Addresses and numbers are made up for the test."""
    r = random.Random(9)

    def prose(n):
        return " ".join(r.choice(["we", "saw", "them", "near", "old", "town", "again"]) for _ in range(n))

    def number():
        return f"{r.randint(200, 999)}) 555-{r.randint(0, 9999):04d}"

    texts = [f"{prose(9)}. So {prose(5)} {r.choice('abcdef')}{i}.lee@mail.example.com {prose(4)} +1 ({number()} {prose(6)}. "
             f"Then {prose(4)} 10.{i % 250}.117.{r.randint(100, 250)} {prose(3)}" for i in range(240)]
    hidden = {"email": ["anna (at) site.org", "jo.b [at] site [dot] org"], "phone": ["(319) 555-0177", "319-555-0178"],
              "card": ["4111.1111.1111.1111"]}
    others = ["4111 1111 1111 1112", "12 345 678 901", "noon (at) home.Then"]
    texts += [f"{prose(6)} 4111 1111 1111 1111 {prose(5)}, order {r.randint(10**15, 10**16 - 1)} {prose(3)}" for _ in range(80)]
    first = len(texts)
    wanted = [(kind, form) for kind, forms in hidden.items() for form in forms]
    texts += [f"{prose(5)} {form} {prose(5)}" for form in [form for _, form in wanted] + others]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x for x in private_data.find_private_data(table).collect()}
    got = [[(s.kind, texts[i][s.start:s.end]) for s in found[i].spans] for i in range(first, len(texts))]
    assert got == [[w] for w in wanted] + [[] for _ in others]
    assert all(found[i].spans == found[i].base for i in range(first))


def test_quality_on_held_out_rows(spark, none):
    r = random.Random(1)
    rows = [(i, " ".join(r.choice(["the", "a", "of", "word", "more", "text"]) + ("!!" if i % 4 == 0 else "") for _ in range(50)))
            for i in range(400)] + [(400, None), (401, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    scored = quality_rules.score_quality(table, labels).collect()
    held = [s for s in scored if s.held_out and s.doc_id < 400]
    assert len(held) > 40 and all((s.score >= 0.5) == (s.doc_id % 4 > 0) for s in held)
    assert len(scored) == 402 and all(0 <= s.score <= 1 for s in scored)
    assert quality_rules.score_quality(none, labels).count() == 0


def test_nearest_vectors(spark):
    random_rows = np.random.default_rng(2).normal(size=(6500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(random_rows)]
    rows += [(6500 + i, rows[7][1]) for i in range(60)] + [(7000, None), (7100, [0.0] * 16), (7200, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in partition_search.nearest(table, every=100, k=10).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, x = np.arange(6560), np.array([v for _, v in rows[:6560]])
    hits = []
    for q in range(0, 6560, 100):
        score = np.where(ids == q, -np.inf, x @ x[q])
        hits.append(len(set(ids[np.lexsort((ids, -score))][:10]) & set(got[q])) / 10)
    assert len(got) == 66 and np.mean(hits) >= 0.9
    assert partition_search.nearest(table.limit(0)).count() == 0


def test_clustered_vectors_need_few_parts():
    random_rows = np.random.default_rng(6)
    centres = random_rows.normal(size=(40, 16))
    x = centres[random_rows.integers(0, 40, 4000)] + 0.1 * random_rows.normal(size=(4000, 16))
    parts, probes, _, _ = partition_search.fit_partitions(x, 500_000, 10, 0.97)
    assert parts >= 16 and probes <= parts // 4


def test_private_data_learns_from_every_example(spark, monkeypatch):
    class Enough(Exception):
        pass

    class Trees:
        def __init__(self, **settings):
            assert settings["weightCol"] == "weight"

        def fit(self, rows):
            raise Enough(rows.count())

    monkeypatch.setattr(private_data, "GBTClassifier", Trees)
    spans = spark.range(12000).selectExpr("struct(id, id AS hash) AS row", "'phone' AS kind", "0 AS start", "9 AS end",
                                          "int(id % 2) AS label", "array(double(id % 7)) AS features")
    with pytest.raises(Enough) as fitted:
        private_data._selected(spans, 0.99)
    assert fitted.value.args == (spans.filter("pmod(xxhash64(row), 4) <> 0").count(),)
