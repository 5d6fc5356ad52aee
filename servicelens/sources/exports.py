"""Parsers for raw line exports: incident TSV, change CSV and labelled points.

Each parser returns the typed rows of valid lines and a quarantine of the
invalid ones with their line number and text, so one bad line never fails
a load.  Parsing is column expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions import is_decimal_text, label_from_count

INCIDENT_EXPORT_FIELDS = [
    "incident_id", "owner_name", "affected_item", "logical_name", "title", "subcategory",
    "product_type", "dept", "issue_type_id", "prod_spec_id", "assignment",
]
CHANGE_EXPORT_HEADER = "NUMBER,CATEGORY,STATUS,DESCRIPTION,count_day_90"
CHANGE_EXPORT_FIELDS = ["change_number", "category", "status", "description", "count_day_90"]


@dataclass(frozen=True)
class Parsed:
    rows: DataFrame
    quarantine: DataFrame


def _split(df: DataFrame, valid: Column, rows: list[Column], reason: str) -> Parsed:
    staged = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    good = staged.filter("valid").select(*rows)
    bad = staged.filter(~F.col("valid")).select("line_no", "line", F.lit(reason).alias("reason"))
    return Parsed(good, bad)


def parse_incident_export(lines: DataFrame) -> Parsed:
    """Twelve tab-separated fields, the last a decimal label; fields keep their text."""
    staged = lines.withColumn("f", F.split(F.col("line"), "\t", -1))
    valid = (F.size("f") == 12) & is_decimal_text(F.get(F.col("f"), 11))
    rows = [F.col("line_no")] + [F.get(F.col("f"), i).alias(name) for i, name in enumerate(INCIDENT_EXPORT_FIELDS)]
    rows.append(F.get(F.col("f"), 11).cast("double").alias("label"))
    return _split(staged, valid, rows, "not twelve fields with a decimal label")


def parse_change_export(lines: DataFrame) -> Parsed:
    """Five comma-separated fields after skipping header lines; 'null' and empty are NULL."""
    body = lines.filter(F.col("line") != CHANGE_EXPORT_HEADER)
    staged = body.withColumn("f", F.split(F.col("line"), ",", -1))
    fields = [F.when((F.get(F.col("f"), i) == "") | (F.get(F.col("f"), i) == "null"), F.lit(None))
              .otherwise(F.get(F.col("f"), i)).alias(name) for i, name in enumerate(CHANGE_EXPORT_FIELDS)]
    rows = [F.col("line_no")] + fields + [label_from_count(fields[4]).alias("label")]
    return _split(staged, F.size("f") == 5, rows, "not five comma-separated fields")


def labelled_texts(lines: DataFrame, text_col: str = "DESCRIPTION", count_col: str = "count_day_90",
                   header: str = CHANGE_EXPORT_HEADER) -> DataFrame:
    """(text, label) of comma-separated lines without quoting, for training a text classifier.

    The columns are looked up in ``header``; a name that it lacks is an error.
    Header lines are skipped wherever they occur, and lines with another number of
    fields are left out.  The text stays as written, but an empty field or
    'null' gives NULL.  The label is 1.0 where the count is above 0.
    """
    names = header.split(",")
    text, count = names.index(text_col), names.index(count_col)
    fields = lines.filter(F.col("line") != header).select(F.split("line", ",", -1).alias("f")).filter(F.size("f") == len(names))
    value = F.col("f")[text]
    return fields.select(F.when(~value.isin("", "null"), value).alias("text"), label_from_count(F.col("f")[count]).alias("label"))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def parse_labeled_points(lines: DataFrame, n_features: int = 8) -> Parsed:
    """'label,f1 ... fn' with runs of spaces between features; all values finite decimals."""
    parts = F.split(F.col("line"), ",", -1)
    staged = lines.withColumn("p", parts).withColumn(
        "fs", F.split(F.regexp_replace(F.coalesce(F.get(F.col("p"), 1), F.lit("")), "^ +| +$", ""), " +"))
    values = F.transform("fs", lambda x: x.try_cast("double"))
    valid = (
        (F.size("p") == 2) & is_decimal_text(F.get(F.col("p"), 0))
        & (F.size("fs") == n_features)
        & F.forall("fs", lambda x: is_decimal_text(x))
        & F.forall(values, _finite)
        & _finite(F.get(F.col("p"), 0).try_cast("double"))
    )
    rows = [F.col("line_no"), F.get(F.col("p"), 0).cast("double").alias("label"),
            values.alias("features")]
    return _split(staged, valid, rows, "not a label and the expected number of finite features")
