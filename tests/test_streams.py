"""Streams equal batch results and survive restarts without double counting."""

import datetime
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from servicelens.operators import bayes
from servicelens.operators.history import change_history
from servicelens.plans import exports
from servicelens.sources.tables import read_table


def _split_into_files(spark, tables_dir, name, order, parts, folder):
    """Write a table as several files in ``order`` so a stream sees several batches."""
    df = read_table(spark, tables_dir, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")
    return folder


def test_store_moves_a_ticket_out_of_an_emptied_partition(spark):
    from servicelens.sources import store

    # Made-up tickets: IM2 is the only ticket of 'old svc' and later moves to 'new svc'.
    cols = store.TICKET_COLUMNS
    base = {c: None for c in cols}

    def ticket(i, svc, minute):
        row = dict(base, incident_id=i, affected_item=svc)
        row["open_time"] = row["received_at"] = datetime.datetime(2025, 1, 1, 0, minute)
        return tuple(row[c] for c in cols)

    types = ", ".join(f"{c} {'timestamp' if c in ('open_time', 'received_at') else 'string'}" for c in cols)
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    store.upsert_tickets(spark, spark.createDataFrame([ticket("IM1", "new svc", 1), ticket("IM2", "old svc", 1)], types), path)
    store.upsert_tickets(spark, spark.createDataFrame([ticket("IM2", "new svc", 5)], types), path)
    rows = store.read_store(spark, path).select("incident_id", "affected_item").collect()
    assert sorted(map(tuple, rows)) == [("IM1", "new svc"), ("IM2", "new svc")]


def test_keyed_tables_are_idempotent_and_order_free(spark, odd_dir):
    from servicelens.sources import store

    tickets = read_table(spark, odd_dir, "incident_tickets")
    one = tempfile.mkdtemp(prefix="tickets-one-") + "/t"
    store.upsert_tickets(spark, tickets, one)
    store.upsert_tickets(spark, tickets, one)
    batched = tempfile.mkdtemp(prefix="tickets-batched-") + "/t"
    late_first = tickets.filter(F.col("received_at") >= "2025-07-01")
    store.upsert_tickets(spark, late_first, batched)
    store.upsert_tickets(spark, tickets.filter(F.col("received_at") < "2025-07-01"), batched)
    cols = store.TICKET_COLUMNS
    a = store.read_store(spark, one).select(cols).collect()
    b = store.read_store(spark, batched).select(cols).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)

    counts = read_table(spark, odd_dir, "change_incident_counts")
    path = tempfile.mkdtemp(prefix="counts-") + "/c"
    store.upsert_counts(spark, counts.filter(F.col("change_id") > "CHG0000001"), path)
    store.upsert_counts(spark, counts, path)
    store.upsert_counts(spark, counts, path)
    want = exports.merge_incident_counts(spark, odd_dir).collect()
    got = store.read_store(spark, path).select("change_id", "amount").collect()
    assert sorted(got) == sorted(want)
