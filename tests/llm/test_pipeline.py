"""Stages of the corpus pipeline on rows with missing and repeated ids. All texts are made up."""

from collections import Counter

import corpus_pipeline
from servicelens.llm import common, mixing

DOCS = "doc_id long, text string, source string"


def test_copies_among_rows_without_or_with_equal_ids(spark):
    words = [" ".join(f"{letter}{i}" for i in range(30)) for letter in "abcde"]
    rows = [(None, words[0]), (None, words[1]), (None, words[1])]
    rows += [(i, words[2]) for i in (None, 5, 6, 7, 8)] + [(9, words[3]), (9, words[3]), (9, words[4])]
    docs = spark.createDataFrame([(*row, "a") for row in rows], DOCS)
    want = [(None, words[0]), (None, words[1]), (5, words[2]), (9, words[3]), (9, words[4])]
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: r[1]) == want


def test_one_bad_text_does_not_remove_others_without_id(spark, tmp_path):
    good = [(i, f"the {i} words of a text") for i in range(60)]
    bad = [(100 + i, f"{i}!! $$ ## !! %%") for i in range(60)]
    spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(*row, "a") for row in good + bad + [(None, good[3][1]), (None, bad[3][1])]], DOCS)
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted([text for _, text in good] + [good[3][1]])


def test_texts_are_not_stored_again_to_mix_them(spark, monkeypatch):
    written = []

    def stored(df, *options):
        written.append(df.columns)
        return common.stored(df, *options)

    for module in (corpus_pipeline, mixing):
        monkeypatch.setattr(module, "stored", stored)
    docs = spark.createDataFrame([(i, "word " * (i % 7), "ab"[i % 2] if i % 5 else None) for i in range(60)], DOCS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    wanted = Counter({r.doc_id: r.repeats for r in mixing.mix(docs).collect() if r.repeats})
    assert Counter(r.doc_id for r in mixed.collect()) == wanted and max(wanted.values()) > 1
    assert {(r.doc_id, r.text, r.source) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert not any("text" in columns for columns in written)
