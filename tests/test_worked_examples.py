"""Formulas pinned on small hand-made inputs."""

import math

import pytest
from pyspark.sql import functions as F

from servicelens.functions import (
    blend_margin, concat_text, fill_category, label_from_count, label_from_flag, risk_from_margin,
)
from servicelens.operators import bayes, char_lm
from servicelens.operators.incidents import words


def test_label_from_flag(spark):
    df = spark.createDataFrame([("t",), ("T",), ("true",), ("",), (None,), ("F",), (" t",)], "f string")
    got = [r[0] for r in df.select(label_from_flag("f")).collect()]
    assert got == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_label_from_count(spark):
    df = spark.createDataFrame([(x,) for x in ["2", "0.5", "0", "-1", "x", "NaN", None, "inf", "1e2", "2.0"]],
                               "c string")
    got = [r[0] for r in df.select(label_from_count("c")).collect()]
    assert got == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0]


def test_fill_category_and_concat(spark):
    df = spark.createDataFrame([(None, "a", "b"), ("", "a", None), (" ", "a", "b")], "c string, x string, y string")
    rows = df.select(fill_category("c").alias("c"), concat_text(["x", "y"]).alias("t")).collect()
    assert [r.c for r in rows] == ["N/A", "N/A", " "]
    assert [r.t for r in rows] == ["a b ", None, "a b "]


def test_words_split_before_lower_case(spark):
    df = spark.createDataFrame([("The Café_x e-mail DOWN",)], "text string")
    assert df.select(words()).first()[0] == ["the", "caf", "_x", "e", "mail", "down"]


@pytest.mark.parametrize("b,t,margin,risk", [
    (0.75, 0.6, 0.785288, 0.892644), (0.5, -1.0, 0.071008, 0.535504),
    (-0.5, 1.0, -0.458795, 0.270602), (1.0, 1.0, 1.167094, 1.0), (-1.0, -1.0, -1.554881, 0.0)])
def test_blend(spark, b, t, margin, risk):
    row = spark.createDataFrame([(b, t)], "b double, t double").select(
        blend_margin("b", "t").alias("m"), risk_from_margin(blend_margin("b", "t")).alias("r")).first()
    assert row.m == pytest.approx(margin, abs=1e-6)
    assert row.r == pytest.approx(risk, abs=1e-6)


def _toy_changes(spark):
    return spark.createDataFrame([
        ("C1", ["Category hw", "Gl m1"], True), ("C2", ["Category hw", "Gl m2"], True),
        ("C3", ["Category sw", "Gl m1"], False), ("C4", ["Category sw"], False),
        ("C5", ["Category hw"], False)], "change_number string, features array<string>, result boolean")


def test_bayes_scores(spark):
    model = bayes.bayes_fit(_toy_changes(spark), id_col="change_number")
    reqs = spark.createDataFrame([
        (1, ["Category hw", "Gl m1"]), (2, ["Category hw", "Gl m1", "Priority 2"]),
        (3, ["Category sw"]), (4, [])], "request_seq long, features array<string>")
    out = {(r.request_seq, r.result): r for r in bayes.bayes_score(model, reqs).collect()}
    expected = {1: (0.175, 0.0875, 0.666667), 2: (0.0875, 0.04375, 0.666667),
                3: (0.066667, 0.366667, -0.846154), 4: (0.4, 0.6, -0.6)}
    for seq, (st, sf, conf) in expected.items():
        assert math.exp(out[(seq, True)].log_score) == pytest.approx(st, abs=1e-6)
        assert math.exp(out[(seq, False)].log_score) == pytest.approx(sf, abs=1e-6)
        assert out[(seq, True)].confidence == pytest.approx(conf, abs=1e-6)
        assert out[(seq, True)].probability + out[(seq, False)].probability == pytest.approx(1.0)


def test_bayes_forgetting_restores_model(spark):
    changes = _toy_changes(spark)
    base = bayes.bayes_fit(changes.filter("change_number < 'C4'"), id_col="change_number")
    extra = changes.filter("change_number >= 'C4'")
    updated = bayes.bayes_update(base, extra, extra, "change_number")
    assert sorted(updated.table().collect()) == sorted(base.table().collect())
    # Forgetting a change the model never learned changes nothing.
    ghost = spark.createDataFrame([("C9", ["Category hw"], True)], changes.schema)
    same = bayes.bayes_update(base, changes.limit(0), ghost, "change_number")
    assert sorted(same.table().collect()) == sorted(base.table().collect())


def test_bayes_recent_capacity(spark):
    changes = _toy_changes(spark).withColumn("k", F.substring("change_number", 2, 1).cast("int"))
    model = bayes.bayes_fit_recent(changes, [F.desc("k")], capacity=3)
    classes = {r.result: r.n_class for r in model.class_counts.collect()}
    assert classes == {False: 3}


def test_char_lm_example(spark):
    texts = spark.createDataFrame([("1", "ab"), ("2", "bb")], "id string, text string")
    labels = spark.createDataFrame([("1", "risk", "true"), ("2", "risk", "false")],
                                   "id string, task string, class string")
    model = char_lm.char_lm_fit(texts, labels, "id", "text", 2)
    queries = spark.createDataFrame([(1, "ab"), (2, "bb"), (3, "z"), (4, "")], "id long, text string")
    got = {(r.id, r["class"]): r.log_joint
           for r in char_lm.char_lm_score(model, queries, "id", "text", ["risk"]).collect()}
    expected = {1: (-3.386922, -15.341052), 2: (-6.796268, -3.709119),
                3: (-14.791550, -14.694417), 4: (-3.295745, -3.044461)}
    for i, (pos, neg) in expected.items():
        assert got[(i, "true")] == pytest.approx(pos, abs=1e-6)
        assert got[(i, "false")] == pytest.approx(neg, abs=1e-6)
