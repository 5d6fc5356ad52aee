"""Keyed Parquet tables that take upserts: latest ticket versions and incident counts.

A table is a list of stored parts, named by its newest manifest (see
``versions``).  An upsert adds the new rows as a part of their own and never
touches the older ones, so a failure at any moment leaves the table as it was.
Parts of similar size are merged on the way; their number grows with the logarithm
of the table, and a row is rewritten about as often.  Readers resolve each
key with the same rule as the merge.  The rules (latest version, greatest amount)
do not depend on order, so merging the same rows again, in any order or in any
batches, gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.sources import versions

TICKET_COLUMNS = [
    "incident_id", "owner_name", "affected_item", "logical_name", "title", "description",
    "subcategory", "product_type", "dept", "issue_type_id", "prod_spec_id", "assignment",
    "priority", "sla_breach", "open_time", "received_at",
]
#: Partition column of the ticket store.
PART = "service_part"


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row for each incident: the one received last.

    Of rows received at the same time the greater one stays, comparing the
    columns in their fixed order with NULL below every value.
    """
    order = [F.desc("received_at"), *[F.desc_nulls_last(c) for c in TICKET_COLUMNS]]
    place = F.row_number().over(Window.partitionBy("incident_id").orderBy(*order))
    return rows.withColumn("_place", place).filter("_place = 1").drop("_place")


def _read_parts(spark: SparkSession, parts: list[dict]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(p["folder"]) for p in parts])
    return latest_versions(rows) if len(parts) > 1 else rows


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table's newest version."""
    stored = versions.latest(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no table in {path}")
    return _read_parts(spark, stored["parts"])


def _write_part(rows: DataFrame, path: str, partition_by: str | None = None) -> dict:
    """Write a part; it takes effect once a manifest names it."""
    folder = versions.new_folder(path)
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(folder)
    return {"folder": folder, "rows": rows.sparkSession.read.schema(rows.schema).parquet(folder).count()}


def upsert_tickets(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge ticket rows into the table keyed by incident_id, partitioned by service."""
    # Folder names cannot tell an empty service from NULL, so the service also stays a column.
    part = F.coalesce(F.concat(F.lit("s:"), "affected_item"), F.lit("none")).alias(PART)
    new = _write_part(latest_versions(batch.select(*TICKET_COLUMNS, part)), path, PART)
    parts = (versions.latest(spark, path) or {"parts": []})["parts"]
    if not new["rows"] and parts:
        return
    # Merge the newest parts as long as the next older one is not much larger than all of them.
    merged, total = [new], new["rows"]
    while parts and parts[-1]["rows"] <= 2 * total:
        total += parts[-1]["rows"]
        merged.append(parts.pop())
    if len(merged) > 1:
        merged = [_write_part(_read_parts(spark, merged), path, PART)]
    versions.publish(spark, path, {"parts": parts + merged})


def upsert_counts(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge (change_id, amount) rows into the table keyed by change_id.

    The table keeps the greatest non-null amount seen (``max_amount``, NULL
    while all amounts were NULL); ``amount`` is that value or 0.
    """
    rows = batch.select("change_id", F.col("amount").cast("long").alias("max_amount"))
    if versions.latest(spark, path):
        rows = read_store(spark, path).select("change_id", "max_amount").unionByName(rows)
    merged = rows.groupBy("change_id").agg(F.max("max_amount").alias("max_amount")).select(
        "change_id", "max_amount", F.coalesce("max_amount", F.lit(0)).cast("long").alias("amount"))
    versions.publish(spark, path, {"parts": [_write_part(merged, path)]})
