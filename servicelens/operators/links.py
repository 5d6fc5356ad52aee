"""As-of links between incidents and the changes completed before them.

Changes and incidents of a configuration item (CI) are sorted together, and the
last change is carried forward to each incident.  The sort runs within a day, so
even a CI with a large share of all tickets is spread over as many tasks as it has
days.  Only the last change of each day is carried on to later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import utc_day
from servicelens.operators.history import eligible_changes

def last_change_before(incidents: DataFrame, change_records: DataFrame, days: int = 30) -> DataFrame:
    """(incident_id, change_number, days): the last eligible change completed on the incident's CI.

    A change counts if it ended no later than the incident was opened and at
    most ``days`` calendar days (UTC) before; of changes that ended at the same
    moment the greatest number is taken.  Incidents without such a change give
    no row.  CIs are compared exactly, and NULL ones match nothing.
    """
    changes = eligible_changes(change_records).select(
        F.col("logical_name").alias("ci"), F.col("latest_impl_end").alias("at"), F.lit(None).cast("string").alias("incident_id"),
        F.struct(F.col("latest_impl_end").alias("ended"), "change_number").alias("change"))
    opened = incidents.select(
        F.col("logical_name").alias("ci"), F.col("open_time").alias("at"), "incident_id",
        F.lit(None).cast(changes.schema["change"].dataType).alias("change"))
    events = changes.unionByName(opened).filter("ci is not null and at is not null").withColumn("day", utc_day("at"))

    # Changes come before incidents of the same moment.
    so_far = Window.partitionBy("ci", "day").orderBy("at", F.col("incident_id").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("same_day", F.max("change").over(so_far)).filter("incident_id is not null")
    daily = events.groupBy("ci", "day").agg(F.max("change").alias("last"))
    earlier = Window.partitionBy("ci").orderBy("day").rangeBetween(-days, -1)
    carried = daily.withColumn("earlier", F.max("last").over(earlier)).filter("earlier is not null").select("ci", "day", "earlier")
    linked = same_day.join(carried, ["ci", "day"], "left").withColumn("change", F.coalesce("same_day", "earlier"))
    return linked.filter("change is not null").select(
        "incident_id", "change.change_number", (F.col("day") - utc_day("change.ended")).cast("int").alias("days"))
