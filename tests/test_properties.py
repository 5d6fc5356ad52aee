"""Laws of the scoring operators on generated and real rows."""

import random

import pytest
from pyspark.sql import functions as F

from servicelens.operators import char_lm
from servicelens.plans import changes, risk


def _random_texts(seed: int, n: int):
    # Made-up texts mixing letters, digits, punctuation, accents and emoji.
    rnd = random.Random(seed)
    alphabet = list("abcAB01 -_.,é😀\t")
    return [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))),) for _ in range(n)]


def test_posteriors_sum_to_one(spark):
    texts = spark.createDataFrame([("1", "abab"), ("2", "bbc"), ("3", "c a"), ("4", "")],
                                  "id string, text string")
    labels = spark.createDataFrame([("1", "t", "x"), ("2", "t", "y"), ("3", "t", "z"), ("4", "t", "x")],
                                   "id string, task string, class string")
    model = char_lm.char_lm_fit(texts, labels, "id", "text", 2)
    queries = spark.createDataFrame([(i, t) for i, (t,) in enumerate(_random_texts(3, 20))],
                                    "id long, text string")
    scores = char_lm.char_lm_score(model, queries, "id", "text", ["t"])
    sums = scores.groupBy("id").agg(F.sum("probability").alias("p"), F.count("*").alias("n")).collect()
    assert len(sums) == 20
    for r in sums:
        assert r.p == pytest.approx(1.0) and r.n == 3


def test_confidences_have_magnitude_at_least_half(spark, small_dir):
    for df in (risk.description_risk(spark, small_dir), changes.score_open_changes(spark, small_dir)):
        for r in df.collect():
            assert 0.5 <= abs(r.confidence) <= 1.0
    for r in risk.score_change_risk(spark, small_dir).collect():
        assert 0.0 <= r.risk <= 1.0
        assert r.prediction == (r.bayes > 0)


def test_block_count_does_not_change_scores(spark):
    texts = spark.createDataFrame([("1", "abab"), ("2", "bbc"), ("3", "c a"), ("4", ""), ("5", "aa")],
                                  "id string, text string")
    labels = spark.createDataFrame([("1", "t", "x"), ("2", "t", "y"), ("3", "t", "z"), ("4", "t", "x"),
                                    ("5", "t", "w")], "id string, task string, class string")
    model = char_lm.char_lm_fit(texts, labels, "id", "text", 2)
    queries = spark.createDataFrame([(i, t) for i, (t,) in enumerate(_random_texts(5, 30))],
                                    "id long, text string")
    one = char_lm.char_lm_score(model, queries, "id", "text", ["t"], keep=2)
    many = char_lm.char_lm_score(model, queries, "id", "text", ["t"], keep=2, classes_per_block=1,
                                 texts_per_block=7)
    cols = ["id", "class", "rank"]
    assert sorted(one.select(cols).collect()) == sorted(many.select(cols).collect())
    a = {(r.id, r["class"]): r.probability for r in one.collect()}
    for r in many.collect():
        assert a[(r.id, r["class"])] == pytest.approx(r.probability)


def test_tasks_of_different_size_keep_their_own_blocks(spark):
    texts = spark.createDataFrame([(str(i), "ab" * (i % 5) + "c" * (i % 3)) for i in range(30)],
                                  "id string, text string")
    labels = texts.selectExpr("id", "'many' AS task", "id AS class").unionByName(
        texts.selectExpr("id", "'two' AS task", "string(id % 2) AS class"))
    model = char_lm.char_lm_fit(texts, labels, "id", "text", 2)
    whole = char_lm.char_lm_score(model, texts, "id", "text", ["many", "two"], keep=3)
    cut = char_lm.char_lm_score(model, texts, "id", "text", ["many", "two"], keep=3, classes_per_block=4)
    cols = ["id", "task", "class", "rank"]
    assert sorted(whole.select(cols).collect()) == sorted(cut.select(cols).collect())
    assert whole.filter("task = 'two'").count() == 60 and whole.filter("task = 'many'").count() == 90


def test_model_and_texts_are_not_copied_for_every_block(spark):
    texts = spark.range(3000).selectExpr("string(id) AS id", "concat('text ', id) AS text")
    model = char_lm.char_lm_fit(texts, texts.selectExpr("id", "'t' AS task", "id AS class"), "id", "text", 2).persist()
    assert model.grams.count() == 2 * 3000
    best = char_lm.char_lm_score(model, texts.filter("id < 40"), "id", "text", ["t"], keep=1)
    assert best.count() == texts.filter("id < 40").count()
    counted = {(r.context, r.symbol): r.n for r in model.counts.filter("class = '11'").collect()}
    assert counted["1", "1"] == 1 and counted["", "t"] == 2 and counted["", "1"] == 2


def test_texts_are_scored_for_the_wanted_tasks_only(spark):
    texts = spark.createDataFrame([("1", "ab", ["a"]), ("2", "b", ["a", "b"]), ("3", "c", [])],
                                  "id string, text string, wanted array<string>")
    labels = texts.selectExpr("id", "explode(array('a', 'b')) AS task", "id AS class")
    model = char_lm.char_lm_fit(texts, labels, "id", "text", 2)
    all_of_them = char_lm.char_lm_score(model, texts, "id", "text", ["a", "b"])
    some = char_lm.char_lm_score(model, texts, "id", "text", ["a", "b"], wanted_col="wanted")
    want = {tuple(r) for r in all_of_them.select("id", "task", "class", "rank").collect() if (r.id, r.task) in {("1", "a"), ("2", "a"), ("2", "b")}}
    assert {tuple(r) for r in some.select("id", "task", "class", "rank").collect()} == want and len(want) == 9


def test_many_classes_do_not_multiply_copies_of_the_texts():
    assert char_lm.class_blocks(3_000, 16_000, 12) == 1
    assert char_lm.class_blocks(30_000, 16_000, 12) == 8
    assert char_lm.class_blocks(160_000, 16_000, 12) == 24
    assert char_lm.class_blocks(1_600_000, 16_000, 12) == 100
