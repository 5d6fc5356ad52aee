"""Mix sources to target sizes by hash thresholds, without sorting documents.

Each document has a fixed hash.  A source's target is some whole number of
passes over it plus a remainder; the remainder takes the documents whose hash
lies below a threshold.  Histograms of size by hash bucket find the bucket in
which the threshold lies, and only that bucket is divided further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.common import join_sized, stored, word_count

#: Source weights by code-point order of the names, repeating.
WEIGHTS = (5, 2, 1)
#: Most passes over one source.
MAX_REPEATS = 3
#: Hash bits that one histogram resolves, and the number of histograms.
LEVEL_BITS, LEVELS = 12, 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from one row per source.

    The targets share the total size by weight.  None exceeds ``max_repeats``
    times its source; what that leaves over is shared among the others by
    weight.  Sources sorted by cap per unit of weight reach their caps in that
    order.  The level of an equal share of the rest rises as long as caps lie
    below it and falls after, so its greatest value is the one that holds.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight.cast("double")).withColumn(
        "_cap", max_repeats * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    since = by_cap.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(since))
    shared = F.max("_level").over(everything)
    return rows.select("source", "source_size", F.least("_cap", shared * F.col("_weight")).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text") -> DataFrame:
    """(id, size, source_size, target, repeats): how often the mix takes each document.

    Size is the number of words; empty and NULL texts have size 0.  NULL is a
    source of its own, last in order.  Rows with the same id and text share a
    hash and are taken together.  The remainder of a source misses its target
    by less than half a document.  An empty table gives no rows.
    """
    rows = _sized(docs, id_col, source_col, text_col)
    return _with_source(rows, _planned(rows)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", _repeats().alias("repeats"))


def repeat_mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it; 0 times leaves it out.

    A row's hash and the plan of its source decide, so texts are neither
    shuffled nor stored.
    """
    plan = _planned(_sized(docs, id_col, source_col, text_col))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), _hash(id_col, text_col))
    copies = F.array_repeat(F.col("doc"), _repeats().cast("int"))
    return _with_source(rows, plan).select(F.explode(copies).alias("doc")).select("doc.*")


def _hash(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - LEVEL_BITS * LEVELS).alias("hash")


def _sized(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"), _hash(id_col, text_col)), "mix-sizes")


def _planned(rows: DataFrame) -> DataFrame:
    """Passes over each source, and the hashes that the remainder takes: all below ``low``, and ``last``."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    # The threshold lies at or above `low`, whose documents below come to `taken` words.
    plan = stored(plan.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
                  .withColumn("low", F.lit(0).cast("long")).withColumn("taken", F.lit(0).cast("long")), "mix-plan")
    plan = reduce(lambda found, level: _refined(rows, found, level), range(1, LEVELS + 1), plan)
    # One more document, the one whose size is nearest to what is still missing, if that helps.
    missing = F.col("rest") - F.col("taken")
    off = F.abs(F.col("size") - missing)
    last = _with_source(rows, plan).filter((F.col("hash") >= F.col("low")) & (off < missing)).groupBy("source").agg(
        F.min(F.struct(off.alias("off"), "hash")).alias("last")).select(F.col("source").alias("_last"), "last.hash")
    return stored(plan.join(last, F.col("source").eqNullSafe(F.col("_last")), "left").select(
        *plan.columns, F.coalesce("hash", F.lit(-1)).alias("last")), "mix-last")


def _repeats() -> Column:
    below = (F.col("hash") < F.col("low")) | (F.col("hash") == F.col("last"))
    return F.least(F.col("passes") + below.cast("long"), F.lit(MAX_REPEATS))


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    named = plan.withColumnRenamed("source", "_source")
    return join_sized(rows, named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _refined(rows: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """``plan`` with thresholds ``LEVEL_BITS`` finer; reads only rows of the boundary buckets."""
    shift = LEVEL_BITS * (LEVELS - level)
    inside = F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("low", shift + LEVEL_BITS)
    buckets = (_with_source(rows, plan.select("source", "low")).filter(inside)
               .groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    named = plan.withColumnRenamed("source", "_source")
    sums = buckets.withColumn("upto", upto).join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "upto", F.col("upto") + F.col("taken"))
    fits = F.col("upto") <= F.col("rest")
    below = sums.groupBy("source").agg(
        F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("_bucket"),
        F.max(F.when(fits, F.col("upto"))).alias("_upto"))
    step = named.join(below, F.col("source").eqNullSafe(F.col("_source")), "left")
    found = F.shiftleft(F.col("_bucket"), shift)
    return stored(step.select(
        F.col("_source").alias("source"), "source_size", "target", "passes", "rest",
        F.coalesce(found, "low").alias("low"), F.coalesce("_upto", "taken").alias("taken")), f"mix-level-{level}")
