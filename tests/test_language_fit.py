"""Fitting character language models from labels beside their texts."""

from servicelens.operators import char_lm, history, risk


def _rows(model):
    return sorted(map(tuple, model.counts.collect())), sorted(map(tuple, model.examples.collect()))


def test_labels_beside_texts_count_like_a_label_table(spark):
    # Made-up texts: empty, NULL, without an id and without labels.
    texts = spark.createDataFrame([
        ("1", "ab b", [("t", "x"), ("u", "y")]), ("2", None, [("t", "x")]), ("3", "", [("t", "z")]),
        (None, "lost", [("t", "x"), ("t", "only")]), ("5", "unlabelled", []), ("6", "none", None),
    ], "id string, text string, labels array<struct<task string, class string>>")
    table = texts.selectExpr("id", "inline(labels)")
    beside = char_lm.char_lm_fit(texts, "labels", "id", "text", 2, ["t", "u"])
    assert _rows(beside) == _rows(char_lm.char_lm_fit(texts, table, "id", "text", 2, ["t", "u"]))
    assert ("t", "x", 3) in _rows(beside)[1]


def test_history_is_not_joined_to_itself(spark):
    # Made-up changes; NULL attributes are no example of their suggester.
    past = spark.createDataFrame([
        ("C1", "disk full", ["Category hw"], True, "g1", None, "ci", None, "hw"),
        ("C2", None, [], False, None, None, "ci", None, "hw"),
    ], "change_number string, description string, features array<string>, result boolean, assign_dept string, "
       "coord_dept string, logical_name string, gl_number string, category string")
    model = risk.fit_risk_models(past, feature_text=True).language
    assert _rows(model)[1] == [("affected.item", "ci", 2), ("assignment.group", "g1", 1), ("category", "hw", 2),
                               ("features", "false", 1), ("features", "true", 1), ("risk", "false", 1), ("risk", "true", 1)]
    assert "Join" not in model.grams._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, history.attribute_values(past).filter("change_number = 'C2'").collect())) == [
        ("C2", "affected.item", "ci"), ("C2", "category", "hw")]


def test_examples_are_added_before_grams_are_unpacked(spark):
    # A made-up text with a line break and a character outside the basic plane.
    texts = spark.createDataFrame([("1", "a\n𝄞", [("t", "x")]), ("2", "a", [("t", "x"), ("t", "y")])],
                                  "id string, text string, labels array<struct<task string, class string>>")
    model = char_lm.char_lm_fit(texts, "labels", "id", "text", 2, ["t"])
    table = model.table()
    assert table.columns == ["task", "class", "context", "symbol", "n", "examples"]
    examples = {r["class"]: r.examples for r in model.examples.collect()}
    assert examples == {"x": 2, "y": 1}
    assert sorted(map(tuple, table.collect())) == sorted((*r, examples[r["class"]]) for r in model.counts.collect())
    above_join = table._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "Generate explode" in above_join
