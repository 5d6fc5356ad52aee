"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.session import scratch_path

#: A maximal run of characters other than space and the five ASCII control spaces.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Rows up to which a table may be copied to every executor.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The copy survives lost executors and keeps later steps from computing
    ``df`` again.  Whole texts take less room with ``zstd``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_sized(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only if a count shows at most ``max_rows`` rows.

    ``small`` must be a stored table of narrow rows, since it is counted
    first.  A larger one takes Spark's ordinary shuffled join.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
