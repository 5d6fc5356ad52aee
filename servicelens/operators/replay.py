"""Replaying a history month by month with Bayes models that learn and forget.

Counts are additive, so the model of a month is the sum of what was learned and
forgotten until then.  Each example is learned in one month and, if memory is
limited, forgotten in a later one.  These signed counts are stored by month next
to the examples.  Summed along time they give the models of all months at once,
without a fit for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.functions import utc_day
from servicelens.operators.bayes import BayesModel, bayes_score
from servicelens.operators.metrics import global_positions


def utc_month(time: Column | str) -> Column:
    """The first day of a time's calendar month in UTC."""
    return F.trunc(F.date_from_unix_date(utc_day(time).cast("int")), "month")


def store_examples(history: DataFrame, path: str, capacity: int = 1000) -> None:
    """Store when each example is learned and forgotten, and the signed counts of each month.

    A change is learned in the month after the one in which its implementation
    ended.  The memory 'recent' forgets it in the first month that knows
    ``capacity`` later ones; 'all' never does.  Changes that never ended are
    not learned.
    """
    spark = history.sparkSession
    ended = history.filter("latest_impl_end is not null").select(
        "change_number", "latest_impl_end", "features", "result",
        F.add_months(utc_month("latest_impl_end"), 1).alias("learned"))
    placed = global_positions(ended, ["latest_impl_end", "change_number"])
    # One row for each month, however long the history is.
    known = placed.groupBy("learned").agg(F.max("pos").alias("known")).orderBy("learned").collect()
    months = F.array(*[F.struct(F.lit(r["learned"]).alias("month"), F.lit(r["known"]).alias("known")) for r in known]).cast(
        "array<struct<month:date,known:bigint>>")
    later = F.filter(months, lambda m: m["known"] - F.col("pos") >= capacity)
    placed.withColumn("forgotten", F.get(later, F.lit(0))["month"]).drop("pos").write.parquet(f"{path}/examples")

    def change(memory: str, month: str, sign: int) -> Column:
        return F.struct(F.lit(memory).alias("memory"), F.col(month).alias("month"), F.lit(sign).alias("sign"))

    changes = F.array(change("all", "learned", 1), change("recent", "learned", 1), change("recent", "forgotten", -1))
    signed = spark.read.parquet(f"{path}/examples").select("result", "features", F.explode(changes).alias("c")).filter(
        "c.month is not null").select("c.*", "result", "features")
    signed.groupBy("memory", "month", "result").agg(F.sum("sign").alias("n")).write.parquet(f"{path}/class_counts")
    signed.select("memory", "month", "result", "sign", F.explode("features").alias("feature")).groupBy(
        "memory", "month", "result", "feature").agg(F.sum("sign").alias("n")).write.parquet(f"{path}/feature_counts")


def _until(counts: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """The counts summed from the first month to each asked one; those above 0."""
    rows = counts.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("n", F.lit(0)).withColumn("asked", F.lit(True)))
    so_far = Window.partitionBy(*keys).orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("n", F.sum("n").over(so_far)).filter("asked and n > 0").drop("asked")


def models_at(spark: SparkSession, path: str, asked: DataFrame) -> BayesModel:
    """The stored models at the months of ``asked`` (month, feature), with the counts of its features.

    The tables of the result hold one model for each memory and month.
    """
    kinds = F.explode(F.array(*[F.struct(F.lit(m).alias("memory"), F.lit(r).alias("result"))
                                for m in ("all", "recent") for r in (True, False)])).alias("k")
    wanted = asked.distinct().select("month", "feature", kinds).select("k.*", "month", "feature")
    features = _until(spark.read.parquet(f"{path}/feature_counts"), wanted.filter("feature is not null"),
                      ["memory", "result", "feature"])
    classes = _until(spark.read.parquet(f"{path}/class_counts"), wanted.drop("feature").distinct(), ["memory", "result"])
    return BayesModel(features, classes.withColumnRenamed("n", "n_class"), by=("memory", "month"))


def replay(history: DataFrame, path: str, capacity: int = 1000) -> DataFrame:
    """Confusion counts and Brier score of each month's changes under what was known before.

    ``path`` is a new folder for the stored examples and counts.  Months in
    which nothing was known yet give no row.
    """
    spark = history.sparkSession
    store_examples(history, path, capacity)
    opened = history.select("change_number", "features", F.col("result").alias("outcome"), utc_month("opened_at").alias("month"))
    model = models_at(spark, path, opened.select("month", F.explode_outer("features").alias("feature")))
    asked = opened.withColumn("memory", F.explode(F.array(F.lit("all"), F.lit("recent"))))
    scores = bayes_score(model, asked, "change_number")
    risky = F.coalesce(F.max(F.when(F.col("result"), F.col("probability"))), F.lit(0.0))
    scored = scores.groupBy("change_number", "month", "memory").agg(risky.alias("p")).join(
        opened.select("change_number", "outcome"), "change_number")
    said = F.round("p", 9) >= 0.5
    table = scored.groupBy("month", "memory").agg(
        F.count_if(said & F.col("outcome")).alias("tp"), F.count_if(said & ~F.col("outcome")).alias("fp"),
        F.count_if(~said & F.col("outcome")).alias("fn"), F.count_if(~said & ~F.col("outcome")).alias("tn"),
        F.avg((F.col("p") - F.col("outcome").cast("double")) ** 2).alias("brier"))
    learned = model.class_counts.groupBy("month", "memory").agg(F.sum("n_class").alias("learned"))
    return table.join(learned, ["month", "memory"]).select("month", "memory", "learned", "tp", "fp", "fn", "tn", "brier")
