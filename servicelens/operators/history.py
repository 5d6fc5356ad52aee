"""Change history: eligible changes, their attribute tokens and incident outcomes.

The risk models learn from closed changes that are not knowledge documents.
The outcome of a change is whether incidents were attributed to it, either
from the stored incident counts or computed from incidents on the same
configuration item in a window of days around the end of implementation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import HISTORY_TOKEN_PREFIXES, prefixed_tokens, utc_date

CHANGE_ATTRIBUTE_COLUMNS = [
    "category", "assign_dept", "coord_dept", "risk_assessment", "gl_number",
    "logical_name", "service_ci_id", "opened_at", "latest_impl_end",
]


def eligible_changes(change_records: DataFrame) -> DataFrame:
    """Closed changes that are not knowledge documents, one row per change number.

    Comparisons are exact and case-sensitive; a NULL status or category drops
    the row.  Rows sharing a change number are copies, so any one is kept.
    """
    return (
        change_records
        .filter((F.col("status") == "closed") & (F.col("category") != "KM Document"))
        .dropDuplicates(["change_number"])
    )


def open_changes(change_records: DataFrame) -> DataFrame:
    """Changes whose status is exactly 'open', one row per change number."""
    return change_records.filter(F.col("status") == "open").dropDuplicates(["change_number"])


def history_features(df: DataFrame) -> DataFrame:
    """Adds the six ordered attribute tokens; NULL drops a token, empty keeps the prefix."""
    return df.withColumn("features", prefixed_tokens(HISTORY_TOKEN_PREFIXES, keep_empty=True))


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row per listed change ID: the greatest non-null amount, 0 when none.

    Partial aggregation happens before the shuffle, so a hot ID costs one
    row per map task.
    """
    return counts.groupBy("change_id").agg(
        F.coalesce(F.max("amount"), F.lit(0)).cast("long").alias("amount")
    )


def change_history(change_records: DataFrame, counts: DataFrame) -> DataFrame:
    """Eligible changes with tokens, outcome and stored incident count.

    ``result`` is true when the change is listed in the counts at all, even
    with an amount of 0 or NULL.  One left join serves both the outcome and
    the amount, and the merged counts have one row per ID, so the join never
    multiplies changes.  The attribute columns are kept for later jobs.
    """
    merged = merge_counts(counts).withColumn("listed", F.lit(True))
    changes = history_features(
        eligible_changes(change_records).select(
            "change_number", "description", *CHANGE_ATTRIBUTE_COLUMNS
        )
    )
    joined = changes.join(merged, changes.change_number == merged.change_id, "left")
    return joined.select(
        "change_number",
        "features",
        F.coalesce(F.col("listed"), F.lit(False)).alias("result"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("long").alias("amount"),
        "description",
        *CHANGE_ATTRIBUTE_COLUMNS,
    )


def build_change_history(change_records: DataFrame, counts: DataFrame) -> DataFrame:
    """The change history in its published columns."""
    return change_history(change_records, counts).select(
        "change_number", "features", "result", "amount", "description"
    )


def incidents_near_change(change_records: DataFrame, incidents: DataFrame, days: int = 30,
                          direction: str = "before") -> DataFrame:
    """Distinct incidents on the same CI opened within ``days`` calendar days of a change's end.

    ``before`` counts incidents opened 0..days days up to the end day, ``after``
    those opened from the end day through the following days.

    The number of incidents that a change would count goes up and down with its end
    day.  So each incident adds one step up and one down on its CI, and the running
    sum of a CI's steps is the amount for every end day.  Steps are summed per day
    first: a hot CI has a row per calendar day, however many incidents and changes.
    """
    if direction not in ("before", "after"):
        raise ValueError("direction must be 'before' or 'after'")
    changes = (
        eligible_changes(change_records)
        .filter(F.col("latest_impl_end").isNotNull() & F.col("logical_name").isNotNull())
        .select("change_number", F.col("logical_name").alias("ci"), utc_date("latest_impl_end").alias("day"))
    )
    # The first end day that counts an incident; re-versioned tickets may have several.
    first = F.date_sub(utc_date("open_time"), 0 if direction == "before" else days)
    per_incident = (
        incidents.filter(F.col("logical_name").isNotNull() & F.col("open_time").isNotNull())
        .groupBy(F.col("logical_name").alias("ci"), "incident_id")
        .agg(F.sort_array(F.collect_set(first)).alias("firsts"))
        # Rows without an incident ID count as one incident, but only if all have the same day.
        .filter(F.col("incident_id").isNotNull() | (F.size("firsts") == 1))
    )

    def steps(day_of, step: int):
        return F.transform("firsts", lambda day, i: F.struct(day_of(day, i).alias("day"), F.lit(step).alias("step")))

    # Where the reach of one open day runs into the next, the incident still counts once.
    up = steps(lambda day, i: day, 1)
    down = steps(lambda day, i: F.least(F.date_add(day, days + 1), F.get("firsts", i + 1)), -1)
    per_day = (
        per_incident.select("ci", F.explode(F.concat(up, down)).alias("s")).select("ci", "s.day", "s.step", F.lit(False).alias("asked"))
        .unionByName(changes.select("ci", "day", F.lit(0).alias("step"), F.lit(True).alias("asked")))
        .groupBy("ci", "day").agg(F.sum("step").alias("step"), F.max("asked").alias("asked"))
    )
    amounts = (
        per_day.withColumn("amount", F.sum("step").over(Window.partitionBy("ci").orderBy("day")))
        .filter(F.col("asked") & (F.col("amount") >= 1))
    )
    return changes.join(amounts, ["ci", "day"]).select("change_number", "amount")


def frequent_incident_changes(near: DataFrame, above: int = 2) -> DataFrame:
    """Changes linked to more than ``above`` incidents."""
    return near.filter(F.col("amount") > above)


def label_by_near_incidents(change_records: DataFrame, incidents: DataFrame,
                            days: int = 30) -> DataFrame:
    """Change history whose outcome comes from incidents counted near the change end."""
    near = incidents_near_change(change_records, incidents, days, "before")
    changes = history_features(eligible_changes(change_records)).select("change_number", "features")
    joined = changes.join(near, "change_number", "left")
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("long")
    return joined.select("change_number", "features", (amount > 0).alias("result"),
                         amount.alias("amount"))


SUGGESTED_ATTRIBUTES = (
    ("assignment.group", "assign_dept", "AssignGroup", 5),
    ("cordinator", "coord_dept", "Coordinator", 5),
    ("affected.item", "logical_name", "Logical", 5),
    ("model", "gl_number", "Gl", 5),
    ("category", "category", "Category", 3),
)
"""The five suggestible attributes: (name, change column, token prefix, values kept)."""


def attribute_values(changes: DataFrame, id_col: str = "change_number", listed: bool = False) -> DataFrame:
    """Long form (id, attribute, value) of the suggestible attributes; NULL values dropped.

    If ``listed``, the changes as they are, with these pairs in the array column ``values``.
    """
    pairs = F.filter(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(column).alias("value"))
        for name, column, _, _ in SUGGESTED_ATTRIBUTES
    ]), lambda pair: pair["value"].isNotNull())
    return changes.withColumn("values", pairs) if listed else changes.select(id_col, F.inline(pairs))


def attribute_domains(change_records: DataFrame) -> DataFrame:
    """Distinct values of each suggestible attribute with its cardinality and use count."""
    values = attribute_values(eligible_changes(change_records))
    per_value = values.groupBy("attribute", "value").agg(F.count("*").alias("n_changes"))
    per_attribute = per_value.groupBy("attribute").agg(F.count("*").alias("n_values"))
    return per_value.join(per_attribute, "attribute").select(
        "attribute", "value", "n_values", "n_changes"
    )
