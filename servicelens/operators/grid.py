"""Block grids: exact all-against-all work without a cross join.

Scoring every query against every model class, or every request against
every past change, is inherently a product.  Instead of materialising the
pairs, both sides are cut into blocks; each query block meets each model
block in exactly one co-group, where vectorised code computes the block of
results and immediately reduces it (top-k, log-sum-exp).  Only the reduced
rows are shuffled.  A side is copied once per block of the other side, so
the block sizes bound both the memory of a task and the copy factor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_count(rows: int, rows_per_block: int, at_least: int = 1) -> int:
    """Blocks needed so that no block holds more than about ``rows_per_block`` rows."""
    return max(at_least, int(math.ceil(rows / max(1, rows_per_block))))


def assign_block(key: Column, blocks: int | Column) -> Column:
    """A stable block number in [0, blocks) from a key."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
