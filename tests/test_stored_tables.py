"""Versioned tables and models: ties, failures halfway, stored against fresh models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicelens.operators import bayes
from servicelens.plans import changes, risk
from servicelens.sources import store
from tests.compare import rows_of_spark, same_bag

TYPES = ", ".join(f"{c} {'timestamp' if c.endswith(('_time', '_at')) else 'string'}" for c in store.TICKET_COLUMNS)


def ticket(key, received=1, **values):
    """A made-up ticket received on a day of January."""
    times = {"open_time": dt.datetime(2025, 1, 1), "received_at": dt.datetime(2025, 1, received)}
    return tuple({"incident_id": key, **times, **values}.get(c, "x") for c in store.TICKET_COLUMNS)


def test_the_greater_of_two_rows_received_together_stays(spark, tmp_path):
    rows = [ticket("1", priority="2"), ticket("1", priority="10"), ticket("2", title=None, dept="z"), ticket("2", title=""),
            ticket("3", owner_name="b", title="a"), ticket("3", owner_name="a", title="z"), ticket("3", received=2, owner_name="0")]
    for name, order in (("one", rows), ("other", rows[::-1])):
        path = str(tmp_path / name)
        for row in order:
            store.upsert_tickets(spark, spark.createDataFrame([row], TYPES), path)
        got = {r.incident_id: (r.owner_name, r.title, r.priority) for r in store.read_store(spark, path).collect()}
        assert got == {"1": ("x", "x", "2"), "2": ("x", "", "x"), "3": ("0", "x", "x")}


def test_each_month_equals_a_fresh_fit(spark, mid_dir):
    """The replay with a small memory, against one fit for each of some months."""
    got = {(r.month, r.memory): r for r in changes.replay_bayes_by_month(spark, mid_dir, capacity=150).collect()}
    history = risk.history_table(spark, mid_dir)
    for month in (dt.date(2025, 4, 1), dt.date(2026, 1, 1)):
        start = F.lit(f"{month}T00:00:00Z").cast("timestamp")
        known = history.filter(F.col("latest_impl_end") < start)
        opened = history.filter((F.col("opened_at") >= start) & (F.col("opened_at") < F.add_months(F.lit(month), 1)))
        order = [F.desc("latest_impl_end"), F.desc("change_number")]
        for memory, model in (("all", bayes.bayes_fit(known)), ("recent", bayes.bayes_fit_recent(known, order, 150))):
            scores = bayes.bayes_score(model, opened, "change_number").filter("result").select("change_number", "probability")
            rows = scores.join(opened.select("change_number", "result"), "change_number").collect()
            row = got[month, memory]
            assert row.learned == (min(150, known.count()) if memory == "recent" else known.count())
            assert row.tp == sum(r.result and round(r.probability, 9) >= 0.5 for r in rows)
            assert row.tp + row.fp + row.fn + row.tn == len(rows)
            assert row.brier == pytest.approx(sum((r.probability - r.result) ** 2 for r in rows) / len(rows))
