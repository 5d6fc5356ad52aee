"""Evaluation: class counts, confusion metrics, ROC area, hit rates and squared error.

Every metric is one grouped aggregation with conditional counts, so a
report over many groups costs one shuffle of partial aggregates.  Ratios
use ``try_divide``: a zero denominator gives NULL, never NaN or an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.session import checkpoint_root

#: Blocks of a running rate that one task sums in order.
BLOCKS_PER_STRETCH = 10_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def harmonic_mean(a: Column, b: Column) -> Column:
    return F.try_divide(F.lit(2.0) * a * b, a + b)


def label_stats(df: DataFrame, label: str = "label", group: Sequence[str] = ()) -> DataFrame:
    """positive, negative and total rows (per group)."""
    lab = F.col(label)
    aggs = [F.count_if(lab == 1).alias("positive"), F.count_if(lab == 0).alias("negative")]
    out = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    return out.withColumn("total", F.col("positive") + F.col("negative"))


def binary_metrics(df: DataFrame, label: Column | str, prediction: Column | str,
                   group: Sequence[str] = (), with_f: bool = False) -> DataFrame:
    """tp, fp, fn, tn (0 when absent), accuracy over all rows, precision and recall.

    With ``with_f`` also ``f1`` (precision and recall) and ``f_accuracy_recall``
    (accuracy and recall).
    """
    lab, pred = _c(label).cast("double"), _c(prediction).cast("double")
    aggs = [
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab != 1) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred != 1)).alias("fn"),
        F.count_if((lab != 1) & (pred != 1)).alias("tn"),
    ]
    out = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    out = out.select(
        *group, "tp", "fp", "fn", "tn",
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
    )
    if with_f:
        out = out.withColumn("f1", harmonic_mean(F.col("precision"), F.col("recall")))
        out = out.withColumn("f_accuracy_recall",
                             harmonic_mean(F.col("accuracy"), F.col("recall")))
    return out


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per observed (label, prediction) cell."""
    return df.groupBy(label, prediction).agg(F.count("*").alias("rows"))


def confusion_mean_probability(df: DataFrame, label: str, prediction: str,
                               probability: str) -> DataFrame:
    """Rows and mean predicted probability per observed (label, prediction) cell."""
    return df.groupBy(label, prediction).agg(
        F.count("*").alias("rows"), F.avg(probability).alias("mean_probability"))


def _auc_from_points(points: DataFrame, group: Sequence[str], order_col: str) -> DataFrame:
    """AUC from per-point (pos, neg) counts, points ordered ascending by ``order_col``.

    Points are distinct scores or score bins; each point is a tie.  They are
    cut into ranges of (group, order), so that no task holds all scores of a
    large group.  A second window over one row per group and range adds the
    negatives of the ranges below.
    """
    def below(*part: str, order: str) -> Column:
        w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("neg").over(w), F.lit(0))

    n = max(1, points.sparkSession.sparkContext.defaultParallelism)
    points = points.repartitionByRange(n, *group, order_col).withColumn("range", F.spark_partition_id())
    part = [*group, "range"]
    sums = points.withColumn("neg_below", below(*part, order=order_col)).groupBy(*part).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"))
    sums = sums.withColumn("wins", F.col("wins") + F.col("pos") * below(*group, order="range"))
    per_group = sums.groupBy(*group).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("wins").alias("wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return per_group.select(*group, F.col("positives").cast("long").alias("positives"),
                            F.col("negatives").cast("long").alias("negatives"), auc.alias("auc"))


def _score_points(df: DataFrame, label: Column | str, score: Column | str,
                  group: Sequence[str]) -> DataFrame:
    lab = _c(label)
    return df.groupBy(*group, _c(score).alias("score")).agg(
        F.count_if(lab == 1).alias("pos"), F.count_if(lab != 1).alias("neg"))


def area_under_roc(df: DataFrame, label: Column | str, score: Column | str,
                   group: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area with ties counting one half; NULL when a class is absent."""
    return _auc_from_points(_score_points(df, label, score, group), group, "score")


def area_under_roc_binned(df: DataFrame, label: Column | str, score: Column | str,
                          group: Sequence[str] = (), bins: int = 1000) -> DataFrame:
    """ROC area from at most ``bins`` bins of consecutive distinct scores per group."""
    points = _score_points(df, label, score, group).withColumnRenamed("pos", "positives")
    numbered = global_positions(points, [*group, "score"]).withColumn("whole", F.lit(0))
    spans = numbered.groupBy(F.col("whole").alias("of_whole"), *[F.col(g).alias(f"of_{g}") for g in group]).agg(
        F.min("pos").alias("first"), F.count("*").alias("n_points"))
    binned = (
        numbered.join(spans, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in ["whole", *group]])
        .withColumn("bin", F.floor((F.col("pos") - F.col("first")) * bins / F.col("n_points")))
        .groupBy(*group, "bin").agg(F.sum("positives").alias("pos"), F.sum("neg").alias("neg"))
    )
    return _auc_from_points(binned, group, "bin")


def mean_squared_error(df: DataFrame, label: str, prediction: Column | str) -> DataFrame:
    """rows and mean squared residual; NULL mse without rows."""
    return df.agg(F.count("*").alias("rows"),
                  F.avg(F.pow(_c(prediction) - F.col(label), 2)).alias("mse"))


def hit_rates(test_rows: DataFrame, hits: DataFrame, id_col: str,
              attributes: Sequence[str]) -> DataFrame:
    """Hits per attribute over all test rows, rows without the attribute included."""
    total = test_rows.select(id_col).distinct().count()
    names = test_rows.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    per_attr = hits.groupBy("attribute").agg(F.countDistinct(id_col).alias("hits"))
    return names.join(per_attr, "attribute", "left").select(
        "attribute", F.lit(total).cast("long").alias("test_rows"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        F.try_divide(F.coalesce(F.col("hits"), F.lit(0)).cast("double"), F.lit(float(total))).alias("rate"),
    )


def global_positions(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Adds ``pos``, the 1-based rank of each row in ``order`` (a unique key).

    Rows are range-partitioned and sorted within partitions; each row's
    position is its partition's offset plus its index inside the partition.
    Only one count per partition reaches the driver, so no single task ever
    holds all rows, unlike an unpartitioned window.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("pid", F.spark_partition_id()).withColumn(
        "mid", F.monotonically_increasing_id())
    local = tagged.withColumn("local", F.col("mid") - F.shiftleft(F.col("pid").cast("long"), 33))
    # Positions must not change if a later stage recomputes this one, so the
    # numbered rows are written to the shared checkpoint folder once.
    checkpoint_root(df.sparkSession)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("pid").agg(F.count("*").alias("n")).collect()
    offsets, total = {}, 0
    for row in sorted(counts, key=lambda r: r["pid"]):
        offsets[row["pid"]] = total
        total += row["n"]
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) \
        if offsets else F.create_map(F.lit(0), F.lit(0))
    return local.withColumn("pos", offset_map[F.col("pid")] + F.col("local") + 1).drop(
        "pid", "mid", "local")


def running_hit_rate(items: DataFrame, hits: DataFrame, order: str, groups: Sequence[str],
                     every: int = 100, group: str = "attribute") -> DataFrame:
    """Cumulative hits and rate per group at every ``every``-th item in ``order``.

    ``items`` lists the ordered items once; ``hits`` holds (group, item)
    for each hit.  Positions are computed once for all groups and hits are
    summed per full block of ``every`` items.  The cumulative sum runs inside
    stretches of blocks and over one row per stretch, so no window is large.
    """
    positioned = global_positions(items.select(order), [order])
    full_blocks = positioned.count() // every
    spark = items.sparkSession
    if full_blocks == 0:
        return spark.createDataFrame([], f"{group} string, n long, hits long, rate double")
    block_sums = (
        hits.join(positioned, order)
        .withColumn("block", F.ceil(F.col("pos") / every))
        .filter(F.col("block") <= full_blocks)
        .groupBy(group, "block").agg(F.count("*").alias("block_hits"))
    )
    grid = spark.range(1, full_blocks + 1).select(
        F.explode(F.array(*[F.lit(g) for g in groups])).alias(group), F.col("id").alias("block"))
    blocks = grid.join(block_sums, [group, "block"], "left").fillna(0, ["block_hits"]).withColumn(
        "stretch", F.floor(F.col("block") / BLOCKS_PER_STRETCH))
    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy(group, "stretch").agg(F.sum("block_hits").alias("n")).select(
        group, "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    cw = Window.partitionBy(group, "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    return blocks.join(before, [group, "stretch"]).select(
        group, (F.col("block") * every).cast("long").alias("n"),
        (F.col("before") + F.sum("block_hits").over(cw)).cast("long").alias("hits"),
    ).withColumn("rate", F.col("hits") / F.col("n"))
