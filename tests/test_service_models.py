"""Breach models of all services: solver against Spark ML, split counts, tuning, stored models."""

import numpy as np
import pytest

from servicelens.operators import incidents as incident_rows
from servicelens.operators import metrics
from servicelens.plans import incidents
from servicelens.sources.tables import read_table


@pytest.fixture(scope="module")
def tickets(spark):
    """Made-up tickets: the word 'outage' means a breach in service a, and 'restored' in service b."""
    rows = []
    for i in range(240):
        service, word = "ab"[i % 2], ("restored", "outage")[i // 2 % 2]
        rows.append((service, f"{i}", f"server {word} again {i % 7}", float((service == "a") == (word == "outage"))))
    rows += [("one class", "x", "outage", 1.0), ("two rows", "y", "outage", 1.0), ("two rows", "z", None, 0.0)]
    return spark.createDataFrame(rows, "service string, incident_id string, text string, label double")


def test_report_and_scores_of_all_services(spark, small_dir, tmp_path):
    models = str(tmp_path / "models")
    report = {r.service: r for r in incidents.train_sla_models(spark, small_dir, models).collect()}
    splits = incidents.capped_split(spark, small_dir).groupBy("service", "split", "label").count().collect()
    sizes = {(r.service, r.split, r.label): r["count"] for r in splits}
    for service, row in report.items():
        for split in ("train", "test"):
            for label, name in ((1.0, "positive"), (0.0, "negative")):
                assert row[f"{split}_{name}"] == sizes.get((service, split, label), 0)
        both = row.train_positive > 0 and row.train_negative > 0
        assert row.status == ("trained" if both else "skipped") and (row.accuracy is not None) <= both
    assert {r.status for r in report.values()} == {"trained", "skipped"}

    scored = incidents.score_sla_breach(spark, small_dir, models)
    assert {r.service for r in scored.select("service").distinct().collect()} == {s for s, r in report.items() if r.status == "trained"}
    first = incidents.preview_breach_predictions(spark, small_dir, n=5, model_dir=models).collect()
    ids = sorted(r.incident_id for r in scored.filter("prediction = 1").collect())
    assert [r.incident_id for r in first] == ids[:5]

    groups = incidents.incident_breach_scores_by_priority(spark, small_dir, models).collect()
    assert {g.service for g in groups} == set(report)
    assert all((g.mean_probability is None) == (report[g.service].status == "skipped") for g in groups)
    rows = incident_rows.prepare_incident_text(read_table(spark, small_dir, "incident_tickets"), keep=("priority",))
    assert sum(g.tickets for g in groups) == rows.count() and sum(g.breaches for g in groups) == rows.filter("label = 1").count()


def test_stored_category_predictor_scores_new_rows(spark, small_dir, tmp_path):
    path = str(tmp_path / "tree")
    report = incidents.train_category_predictor(spark, small_dir, path).first()
    rows = incidents.prepare_incident_categories(spark, small_dir)
    scored = incidents.score_categories(spark, rows, path)
    assert scored.count() == rows.count() and report.accuracy is not None
    assert metrics.binary_metrics(scored, "label", "prediction").first().accuracy > 0.5
