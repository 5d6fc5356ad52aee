"""The Bayes model with many classes, against a plain version."""

import math
import random
from collections import Counter

import pytest

from servicelens.operators import bayes


def plain_scores(examples, tokens):
    """Log score of every class for one list of tokens."""
    sizes = Counter(label for label, _ in examples)
    seen = Counter((label, t) for label, features in examples for t in features)
    often = Counter(t for _, features in examples for t in features)
    return {c: math.log(n / len(examples)) + sum(
        math.log((0.5 + often[t] * seen[c, t] / n) / (1 + often[t])) for t in tokens) for c, n in sizes.items()}


@pytest.mark.parametrize("classes", [3, 20_000])
def test_any_number_of_classes(spark, classes):
    r = random.Random(classes)
    examples = [(f"c{i % classes}", r.choices("abcdefgh", k=r.randint(0, 4)) + [f"own{i % classes % 50}"])
                for i in range(max(60, classes + classes // 3))]
    model = bayes.bayes_fit(spark.createDataFrame(examples, "result string, features array<string>"))
    asked = {1: ["a", "own7"], 2: ["b", "b", "new"], 3: [], 4: ["own3", "own4", "h"]}
    requests = spark.createDataFrame(list(asked.items()), "request_seq long, features array<string>")
    got = {}
    for row in bayes.bayes_score(model, requests, keep=3).collect():
        got.setdefault(row.request_seq, {})[row["rank"]] = row
    for request, tokens in asked.items():
        scores = plain_scores(examples, tokens)
        norm = math.log(sum(map(math.exp, scores.values())))
        best = sorted(scores, key=lambda c: (round(scores[c], 9), c), reverse=True)[:3]
        assert [got[request][k].result for k in (1, 2, 3)] == best
        for k, c in enumerate(best, 1):
            assert got[request][k].log_score == pytest.approx(scores[c])
            assert got[request][k].probability == pytest.approx(math.exp(scores[c] - norm))
    chosen = {row.request_seq: row.result for row in bayes.bayes_classify(model, requests).collect()}
    assert chosen == {request: rows[1].result for request, rows in got.items()}
    if classes == 3:
        assert bayes.bayes_score(model, requests).count() == 12


def test_empty_model_classifies_as_unknown(spark):
    model = bayes.bayes_fit(spark.createDataFrame([], "result string, features array<string>"))
    requests = spark.createDataFrame([(1, ["a"])], "request_seq long, features array<string>")
    assert [tuple(r) for r in bayes.bayes_classify(model, requests).collect()] == [(1, None)]
