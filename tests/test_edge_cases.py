"""Inputs at the edge of what the jobs accept."""

import datetime as dt

from servicelens.functions import label_from_count, utc_date
from servicelens.operators import bayes
from servicelens.sources import store


def test_count_with_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("2",), ("2\r",), ("2\n",)], "c string").select(label_from_count("c").alias("y"))
    assert [r.y for r in rows.collect()] == [1.0, 0.0, 0.0]


def test_model_without_examples_scores_nothing(spark):
    history = spark.createDataFrame([], "change_number string, features array<string>, result boolean")
    asked = spark.createDataFrame([(1, ["a"])], "request_seq long, features array<string>")
    assert bayes.bayes_score(bayes.bayes_fit(history, id_col="change_number"), asked).count() == 0


def test_store_keeps_empty_and_missing_services(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    types = ", ".join(f"{c} {'timestamp' if c.endswith(('_time', '_at')) else 'string'}" for c in store.TICKET_COLUMNS)

    def ticket(key, service):
        return tuple({"incident_id": key, "affected_item": service}.get(c, day if c.endswith(("_time", "_at")) else "x")
                     for c in store.TICKET_COLUMNS)

    path = str(tmp_path / "tickets")
    store.upsert_tickets(spark, spark.createDataFrame([ticket("1", ""), ticket("2", None), ticket("3", "01")], types), path)
    store.upsert_tickets(spark, spark.createDataFrame([ticket("4", None)], types), path)
    got = {r.incident_id: r.affected_item for r in store.read_store(spark, path).collect()}
    assert got == {"1": "", "2": None, "3": "01", "4": None}


def test_days_are_counted_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    late = spark.sql("SELECT timestamp_seconds(86400 * 10 - 1) AS t")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert late.select(utc_date("t")).first()[0] == dt.date(1970, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
