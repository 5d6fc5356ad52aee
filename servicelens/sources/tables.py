"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Expose tables to SQL under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
