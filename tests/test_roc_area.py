"""ROC area over all rows: right, and without a task that holds all scores."""

import random

from servicelens.operators import metrics


def test_area_without_groups_is_summed_in_ranges(spark, capsys):
    r = random.Random(3)
    rows = [(r.randint(0, 1), r.choice([None, r.randint(0, 300) / 300])) for _ in range(900)]
    df = spark.createDataFrame(rows, "label int, score double")
    key = [(label, -1.0 if score is None else score) for label, score in rows]
    ones, zeros = [s for label, s in key if label], [s for label, s in key if not label]
    wins = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros)
    area = metrics.area_under_roc(df, "label", "score")
    got = area.collect()
    assert [(x.positives, x.negatives) for x in got] == [(len(ones), len(zeros))]
    assert abs(got[0].auc - wins / len(ones) / len(zeros)) < 1e-12
    area.explain()
    assert "rangepartitioning(score" in capsys.readouterr().out
    before = metrics.area_under_roc(df.limit(0), "label", "score").collect()
    assert [x.auc for x in before] == [None]


def _area(rows):
    ones, zeros = [s for label, s in rows if label], [s for label, s in rows if not label]
    wins = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros)
    return wins / len(ones) / len(zeros) if ones and zeros else None


def test_areas_of_groups_however_their_scores_are_cut(spark):
    # One group holds most rows; others are small, NULL or lack a class.
    r = random.Random(5)
    rows = [(r.choice(["hot"] * 8 + ["small", None]), r.randint(0, 1), r.randint(0, 400) / 400) for _ in range(1500)]
    rows += [("one class", 1, 0.5), ("one class", 1, 0.7)]
    df = spark.createDataFrame(rows, "service string, label int, score double")
    exact = {x.service: x.auc for x in metrics.area_under_roc(df, "label", "score", ["service"]).collect()}
    fine = metrics.area_under_roc_binned(df, "label", "score", ["service"]).collect()
    coarse = metrics.area_under_roc_binned(df, "label", "score", ["service"], bins=7).collect()
    assert len(exact) == len(fine) == len(coarse) == 4
    for service, area in exact.items():
        own = [(label, score) for s, label, score in rows if s == service]
        expected = _area(own)
        distinct = sorted({score for _, score in own})
        in_bins = _area([(label, distinct.index(score) * 7 // len(distinct)) for label, score in own])
        for got, want in ((area, expected), *((x.auc, expected) for x in fine if x.service == service),
                          *((x.auc, in_bins) for x in coarse if x.service == service)):
            assert got is want is None or abs(got - want) < 1e-12
    whole = metrics.area_under_roc_binned(df, "label", "score").collect()
    assert abs(whole[0].auc - _area([x[1:] for x in rows])) < 1e-12


def test_running_rate_over_several_stretches(spark, monkeypatch):
    monkeypatch.setattr(metrics, "BLOCKS_PER_STRETCH", 3)
    r = random.Random(6)
    hits = [(g, i) for i in range(95) for g in ("a", "b") if r.random() < 0.4]
    got = metrics.running_hit_rate(spark.range(95).withColumnRenamed("id", "item"),
                                   spark.createDataFrame(hits, "attribute string, item long"),
                                   "item", ["a", "b", "never"], every=10).collect()
    assert sorted((x.attribute, x.n, x.hits) for x in got) == sorted(
        (g, n, sum(h == g and i < n for h, i in hits)) for g in ("a", "b", "never") for n in range(10, 100, 10))
    assert all(x.rate == x.hits / x.n for x in got)
