"""Count-based naive Bayes over attribute tokens.

The model is two tables: token occurrences per class ``(label, feature, n)``
and examples per class ``(label, n_class)``.  Scoring uses a smoothed
likelihood that shrinks toward an assumed probability:

    w(f, c)  = (weight * assumed + t(f) * n(f, c) / n(c)) / (weight + t(f))
    score(c) = n(c) / sum n(c) * prod over request tokens of w(f, c)

with ``t(f)`` the occurrences of ``f`` over all classes.  A token never
seen in training contributes ``assumed`` to every class.

A token that a class has not seen weighs the same for all such classes.  So a
request is scored against none of its tokens at first, which is one sum for all
classes, and then only the seen (token, class) pairs add their gains.  Gains are never
negative: the best classes of a request are among those that have seen one of its
tokens and the few with most examples.  Any number of classes can be scored.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class BayesModel:
    """Count tables of a fitted model; ``examples`` keeps (id, label, features) when known.

    The tables may hold several models, told apart by the columns ``by``.
    """

    feature_counts: DataFrame
    class_counts: DataFrame
    label: str = "result"
    examples: DataFrame | None = None
    by: tuple[str, ...] = ()

    def table(self) -> DataFrame:
        """One row per (label, feature) with n and the class's example count."""
        return self.feature_counts.join(self.class_counts, [*self.by, self.label]).select(
            *self.by, self.label, "feature", "n", "n_class"
        )

    def persist(self) -> "BayesModel":
        return BayesModel(self.feature_counts.persist(), self.class_counts.persist(),
                          self.label, self.examples, self.by)


def bayes_fit(df: DataFrame, features: str = "features", label: str = "result",
              id_col: str | None = None) -> BayesModel:
    """Count examples per class and token occurrences per class.

    Classes are counted before exploding, so examples without tokens still
    count.  A token repeated within one example counts each time.
    """
    class_counts = df.groupBy(label).agg(F.count("*").alias("n_class"))
    feature_counts = (
        df.select(label, F.explode(features).alias("feature"))
        .groupBy(label, "feature").agg(F.count("*").alias("n"))
    )
    examples = df.select(id_col, label, features) if id_col else None
    return BayesModel(feature_counts, class_counts, label, examples)


def _with_largest_classes(df: DataFrame, model: BayesModel, keep: int | None = None) -> DataFrame:
    """Adds ``total``, the model's examples, and ``largest``, its ``keep`` classes with most examples.

    Without ``keep`` all classes are listed; results then have a row for each of
    them anyway.
    """
    label = F.col(model.label).alias("label")
    if model.by:
        place = F.row_number().over(Window.partitionBy(*model.by).orderBy(F.desc("n_class"), F.desc(model.label)))
        ranked = model.class_counts.withColumn("_place", place)
        listed = F.when(F.col("_place") <= keep, F.struct(label, "n_class")) if keep else F.struct(label, "n_class")
        return df.join(ranked.groupBy(*model.by).agg(F.sum("n_class").alias("total"), F.collect_list(listed).alias("largest")),
                       list(model.by))
    total = model.class_counts.agg(F.sum("n_class")).first()[0]
    ordered = model.class_counts.select(label, F.col("n_class").cast("long")).orderBy(F.desc("n_class"), F.desc("label"))
    rows = (ordered.limit(keep) if keep else ordered).collect()
    # One literal, however long the list is.
    literal = F.from_json(F.lit(json.dumps([r.asDict() for r in rows])), T.ArrayType(ordered.schema))
    return df.withColumn("total", F.lit(total).cast("long")).withColumn("largest", literal)


def smoothed_weight(t: Column, likelihood: Column, weight: float = 1.0,
                    assumed: float = 0.5) -> Column:
    """Shrink a likelihood toward ``assumed`` by the token's total count."""
    return (F.lit(weight * assumed) + t * likelihood) / (F.lit(weight) + t)


def count_likelihood(n_feature_class: Column, n_class: Column) -> Column:
    """The default likelihood n(f, c) / n(c)."""
    return n_feature_class / n_class


def bayes_weights(model: BayesModel, weight: float = 1.0, assumed: float = 0.5,
                  likelihood_of=count_likelihood) -> DataFrame:
    """Likelihood and smoothed weight of every seen token under every class with examples.

    Pairs whose count is 0 are included.  ``likelihood_of(n_feature_class, n_class)``
    returns the likelihood Column and may be replaced.
    """
    keys = [*model.by, "feature", model.label]
    totals = model.feature_counts.groupBy(*model.by, "feature").agg(F.sum("n").alias("t"))
    pairs = _with_largest_classes(totals, model).select(*model.by, "feature", "t", F.explode("largest").alias("c")).select(
        *model.by, "feature", "t", F.col("c.label").alias(model.label), F.col("c.n_class").alias("n_class"))
    counted = pairs.join(model.feature_counts, keys, "left")
    likelihood = likelihood_of(F.coalesce("n", F.lit(0)), F.col("n_class").cast("double"))
    return counted.select(*model.by, model.label, "feature", likelihood.alias("likelihood"),
                          smoothed_weight(F.col("t"), likelihood, weight, assumed).alias("weight"))


def bayes_score(model: BayesModel, requests: DataFrame, id_col: str = "request_seq",
                features: str = "features", weight: float = 1.0,
                assumed: float = 0.5, positive=True, keep: int | None = None) -> DataFrame:
    """Score each request under its classes: log score, posterior, rank and confidence.

    Returns the ``keep`` best classes of each request, all when None; the posterior
    always counts every class.  A model without examples gives no rows.  Rank 1
    is the larger score (compared at nine decimals), ties going to the greater
    label.  ``confidence`` is the rank-1 probability, negated unless the rank-1
    label is ``positive``.  ``weight`` and ``assumed`` must be above 0.
    """
    keys = [id_col, *model.by]
    seen = F.collect_list(F.struct(F.col(model.label).alias("label"), F.col("n_class").cast("long").alias("n_class"), "n"))
    per_feature = model.table().groupBy(*model.by, "feature").agg(F.sum("n").alias("t"), seen.alias("seen"))

    def entry(label: Column, n_class: Column, gain: Column) -> Column:
        return F.struct(label.alias("label"), n_class.alias("n_class"), gain.alias("gain"))

    gains = F.transform("seen", lambda e: entry(
        e["label"], e["n_class"], F.log1p(F.col("t") * e["n"] / e["n_class"] / (weight * assumed))))
    per_feature = per_feature.select(*model.by, "feature", F.log(weight * assumed / (weight + F.col("t"))).alias("unseen"),
                                     gains.alias("gains"))
    tokens = _with_largest_classes(requests.select(*keys, features), model, keep).select(
        *keys, "total", "largest", F.posexplode_outer(features).alias("place", "feature"))
    scored = tokens.join(per_feature, [*model.by, "feature"], "left")
    none = F.array().cast(per_feature.schema["gains"].dataType)
    listed = F.transform("largest", lambda c: entry(c["label"], c["n_class"], F.lit(0.0)))
    # An entry without examples carries what the token adds to every class.
    shared = F.when(F.col("feature").isNotNull(), F.coalesce("unseen", F.lit(math.log(assumed)))).otherwise(0.0)
    entries = F.concat(F.coalesce("gains", none), F.when(F.coalesce("place", F.lit(0)) == 0, listed).otherwise(none),
                       F.array(entry(F.lit(None), F.lit(0).cast("long"), shared)))
    sums = scored.select(*keys, "total", F.explode(entries).alias("e")).groupBy(
        *keys, "total", F.col("e.label").alias("label"), F.col("e.n_class").alias("n_class")).agg(F.sum("e.gain").alias("gain"))
    share = F.col("n_class") / F.col("total")
    per_request = sums.groupBy(*keys).agg(
        F.sum(F.when(F.col("n_class") == 0, F.col("gain"))).alias("shared"), F.max("gain").alias("most"),
        F.collect_list(F.when(F.col("n_class") > 0, F.struct("label", share.alias("share"), "gain"))).alias("classes"))

    def summed(value) -> Column:
        return F.aggregate("classes", F.lit(0.0), lambda total, c: total + value(c))

    most = F.greatest("most", F.lit(0.0))
    others = F.greatest(1 - summed(lambda c: c["share"]), F.lit(0.0))
    norm = most + F.log(summed(lambda c: c["share"] * F.exp(c["gain"] - most)) + others * F.exp(-most))
    own = F.transform("classes", lambda c: F.struct(
        F.round(F.log(c["share"]) + F.col("shared") + c["gain"], 9).alias("key"), c["label"].alias("label"),
        (F.log(c["share"]) + c["gain"]).alias("relative")))
    ranked = F.sort_array(own, asc=False)
    # The posterior is taken after the explode; inside the list, its norm would be summed again for each class.
    rows = per_request.select(*keys, "shared", norm.alias("norm"), (F.slice(ranked, 1, keep) if keep else ranked).alias("ranked"))
    rows = rows.select(*keys, "shared", "norm", F.get("ranked", F.lit(0)).alias("best"), F.posexplode("ranked").alias("pos", "e"))
    wanted = F.lit(positive).cast(model.class_counts.schema[model.label].dataType)
    certain = F.exp(F.col("best.relative") - F.col("norm"))
    return rows.select(
        *keys, F.col("e.label").alias(model.label), (F.col("e.relative") + F.col("shared")).alias("log_score"),
        F.exp(F.col("e.relative") - F.col("norm")).alias("probability"), (F.col("pos") + 1).cast("int").alias("rank"),
        F.when(F.col("best.label") == wanted, certain).otherwise(-certain).alias("confidence"))


def bayes_confidence(model: BayesModel, requests: DataFrame, id_col: str = "request_seq",
                     features: str = "features") -> DataFrame:
    """One row per request: the signed confidence of the Bayes score."""
    return bayes_score(model, requests, id_col, features, keep=1).select(id_col, *model.by, "confidence")


def bayes_classify(model: BayesModel, requests: DataFrame, id_col: str = "request_seq",
                   features: str = "features") -> DataFrame:
    """The best class of each request; NULL when the model has no examples."""
    best = bayes_score(model, requests, id_col, features, keep=1).select(id_col, model.label)
    return requests.select(id_col).join(best, id_col, "left")


def _signed_fit(df: DataFrame, features: str, label: str, sign: int) -> tuple[DataFrame, DataFrame]:
    m = bayes_fit(df, features, label)
    return (m.feature_counts.withColumn("n", F.col("n") * sign),
            m.class_counts.withColumn("n_class", F.col("n_class") * sign))


def bayes_update(model: BayesModel, add: DataFrame, remove: DataFrame, id_col: str,
                 features: str = "features") -> BayesModel:
    """Learn ``add`` and forget ``remove``; counts that reach 0 vanish.

    Examples to forget are matched by ID against the examples the model
    holds after adding, so forgetting an example it never learned changes
    nothing.  Counts are additive, so the update costs a union and one
    aggregation, not a refit.
    """
    if model.examples is None:
        raise ValueError("updating needs a model that keeps its examples")
    label = model.label
    held = model.examples.unionByName(add.select(id_col, label, features))
    forget = remove.select(id_col).distinct().join(held, id_col, "left_semi")
    forget_rows = held.join(forget, id_col, "left_semi")
    kept = held.join(forget, id_col, "left_anti")
    add_f, add_c = _signed_fit(add, features, label, 1)
    rem_f, rem_c = _signed_fit(forget_rows, features, label, -1)
    feature_counts = (
        model.feature_counts.unionByName(add_f).unionByName(rem_f)
        .groupBy(label, "feature").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    )
    class_counts = (
        model.class_counts.unionByName(add_c).unionByName(rem_c)
        .groupBy(label).agg(F.sum("n_class").alias("n_class")).filter(F.col("n_class") > 0)
    )
    return BayesModel(feature_counts, class_counts, label, kept)


def latest_examples(df: DataFrame, order: list[Column], capacity: int = 1000) -> DataFrame:
    """The ``capacity`` rows greatest in ``order``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition, so no global sort is needed.
    """
    return df.orderBy(*order).limit(capacity)


def bayes_fit_recent(df: DataFrame, order: list[Column], capacity: int = 1000,
                     features: str = "features", label: str = "result") -> BayesModel:
    """A model of exactly the latest ``capacity`` examples; ``order`` sorts newest first."""
    return bayes_fit(latest_examples(df, order, capacity), features, label)
