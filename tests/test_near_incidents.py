"""Incidents counted near the end of a change on the same CI."""

import datetime as dt
import random

import pytest

from servicelens.operators import history


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up changes and tickets; most tickets of one CI come again with another opening day.
    r = random.Random(3)

    def time():
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.randrange(24 * 120))

    changes = [(f"C{i:03d}", "closed", "hardware", r.choice(["hot", "hot", "a", "A", None]), r.choice([time(), time(), None]))
               for i in range(150)]
    tickets = [(f"I{r.randrange(150)}", r.choice(["hot", "hot", "a", "A ", None]), time()) for _ in range(400)]
    # Tickets without an ID count as one incident if all have the same day, else not at all.
    tickets += [(None, "A", dt.datetime(2024, 2, 1)), (None, "A", dt.datetime(2024, 2, 1, 5)),
                (None, "hot", dt.datetime(2024, 2, 1)), (None, "hot", dt.datetime(2024, 2, 9))]
    tickets += tickets[:50]
    return changes, tickets


@pytest.mark.parametrize("direction", ["before", "after"])
@pytest.mark.parametrize("days", [0, 7, 30])
def test_each_incident_counts_once_and_is_not_copied_for_each_day(spark, tables, direction, days):
    changes, tickets = tables
    expected = {}
    for number, _, _, ci, end in changes:
        near = set()
        for incident, own, opened in tickets:
            if ci is not None and ci == own and end is not None and (incident or ci == "A"):
                apart = (end.date() - opened.date()).days * (1 if direction == "before" else -1)
                near |= {incident} if 0 <= apart <= days else set()
        if near:
            expected[number] = len(near)
    found = history.incidents_near_change(
        spark.createDataFrame(changes, "change_number string, status string, category string, logical_name string, latest_impl_end timestamp"),
        spark.createDataFrame(tickets, "incident_id string, logical_name string, open_time timestamp"), days, direction)
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    assert "sequence(" not in found._jdf.queryExecution().analyzed().toString()
