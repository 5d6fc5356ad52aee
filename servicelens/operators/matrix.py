"""Coordinate matrices: entries (i, j, v) with their shape.

Products are joins on the inner index followed by a grouped sum, so the
work is split by index and partial sums are combined map-side.  Shapes are
carried as metadata and checked before any product or sum is planned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CoordMatrix:
    entries: DataFrame   # i, j, v
    n_rows: int
    n_cols: int


def from_array_rows(df: DataFrame, row_col: str, values_col: str, n_cols: int) -> CoordMatrix:
    """Matrix whose row ``row_col`` holds the array ``values_col``; zeros are kept."""
    entries = df.select(F.col(row_col).cast("long").alias("i"),
                        F.posexplode(values_col).alias("j", "v")).select(
        "i", F.col("j").cast("long").alias("j"), F.col("v").cast("double").alias("v"))
    return CoordMatrix(entries, df.count(), n_cols)


def transpose(a: CoordMatrix) -> CoordMatrix:
    return CoordMatrix(a.entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v"),
                       a.n_cols, a.n_rows)


def multiply(a: CoordMatrix, b: CoordMatrix) -> CoordMatrix:
    """A B: join on A's column index = B's row index, sum of products per (i, j)."""
    if a.n_cols != b.n_rows:
        raise ValueError(f"inner dimensions differ: {a.n_cols} and {b.n_rows}")
    left = a.entries.select("i", F.col("j").alias("k"), F.col("v").alias("va"))
    right = b.entries.select(F.col("i").alias("k"), "j", F.col("v").alias("vb"))
    product = left.join(right, "k").groupBy("i", "j").agg(
        F.sum(F.col("va") * F.col("vb")).alias("v"))
    return CoordMatrix(product, a.n_rows, b.n_cols)


def matrix_vector(a: CoordMatrix, x: DataFrame, length: int) -> DataFrame:
    """A x as (i, v); ``x`` holds (j, v) of a vector of ``length``."""
    if a.n_cols != length:
        raise ValueError(f"vector length {length} differs from {a.n_cols} columns")
    vec = x.select("j", F.col("v").alias("x"))
    return a.entries.join(vec, "j").groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("v"))


def vector_matrix(y: DataFrame, a: CoordMatrix, length: int) -> DataFrame:
    """y^T A as (j, v); ``y`` holds (i, v) of a vector of ``length``."""
    if a.n_rows != length:
        raise ValueError(f"vector length {length} differs from {a.n_rows} rows")
    vec = y.select("i", F.col("v").alias("y"))
    return a.entries.join(vec, "i").groupBy("j").agg(F.sum(F.col("v") * F.col("y")).alias("v"))


def add_subtract(a: CoordMatrix, b: CoordMatrix, sign: int = -1) -> CoordMatrix:
    """A + sign * B entry by entry; zero results are kept."""
    if (a.n_rows, a.n_cols) != (b.n_rows, b.n_cols):
        raise ValueError("matrices differ in shape")
    both = a.entries.unionByName(b.entries.withColumn("v", F.col("v") * F.lit(float(sign))))
    return CoordMatrix(both.groupBy("i", "j").agg(F.sum("v").alias("v")), a.n_rows, a.n_cols)


def row_dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays; unequal lengths fail the job."""
    checked = F.when(F.size(a) == F.size(b), a).otherwise(
        F.raise_error(F.lit("row_dot: arrays differ in length")))
    return F.aggregate(F.zip_with(checked, b, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, p: acc + p)
