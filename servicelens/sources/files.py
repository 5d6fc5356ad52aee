"""Readers for raw files and databases that feed the parsers and jobs.

The line parsers in ``exports`` take tables of (line_no, line); these
readers build such tables from text files, and read the comma- and
tab-separated exports directly with Spark's CSV source when a fixed schema
is enough.  Database tables are read with Spark's JDBC source, partitioned
on a numeric column so that every executor reads a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.sources.exports import INCIDENT_EXPORT_FIELDS, labelled_texts


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of text files; line numbers are unique and increase in file order."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def read_change_csv(spark: SparkSession, path: str) -> DataFrame:
    """The change export with its header: quoting off, 'null' and empty fields as NULL."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("nullValue", "null").option("quote", "\u0000").csv(path))


def read_labelled_csv(spark: SparkSession, path: str, text_col: str = "DESCRIPTION",
                      count_col: str = "count_day_90") -> DataFrame:
    """(text, label) of export files that begin with a header; see ``exports.labelled_texts``."""
    lines = read_lines(spark, path)
    first = lines.first()
    return labelled_texts(lines, text_col, count_col, first["line"] if first else f"{text_col},{count_col}")


INCIDENT_TSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in INCIDENT_EXPORT_FIELDS]
    + [T.StructField("label", T.DoubleType())]
)


def read_incident_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated incident export by position (no header, quoting off)."""
    return (spark.read.schema(INCIDENT_TSV_SCHEMA).option("sep", "\t").option("quote", "\u0000")
            .option("mode", "PERMISSIVE").csv(path))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A whole database table; with a partition column each task reads one range."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """A projection and filter evaluated by the database; the result is one partition."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
