"""Breach text classifiers: a Spark ML pipeline of words, hashed TF-IDF and logistic regression.

The pipeline splits text at every character outside [A-Za-z0-9_], lower-cases
the words, removes English stop words, hashes term counts into buckets,
weights them by inverse document frequency and fits an L2-penalised
logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_SQL = (
    "SELECT *, transform(filter(split(coalesce(text, ''), '[^A-Za-z0-9_]'), w -> length(w) > 0), "
    "w -> lower(w)) AS words FROM __THIS__"
)


def text_pipeline(num_features: int = 1000, max_iter: int = 50, reg_param: float = 0.01,
                  elastic_net: float = 0.0, min_doc_freq: int = 5) -> Pipeline:
    """Words, stop words, hashed term counts, IDF and logistic regression over ``text``."""
    return Pipeline(stages=[
        SQLTransformer(statement=WORDS_SQL),
        StopWordsRemover(inputCol="words", outputCol="filtered_words"),
        HashingTF(inputCol="filtered_words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param, elasticNetParam=elastic_net),
    ])


def sized_for_fit(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """The rows cached in about one partition per ``rows_per_partition`` rows.

    Every optimiser iteration is a Spark job over the training rows, so on
    small inputs (per-service training sets are capped) the task count per
    iteration, not the data, sets the cost; large inputs keep many partitions.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    return df.coalesce(parts).persist() if parts < df.rdd.getNumPartitions() else df.persist()


def positive_probability(col: str = "probability") -> F.Column:
    """Element 1 (the positive class) of a probability vector; 0 for a one-class model."""
    return F.coalesce(F.get(vector_to_array(F.col(col)), 1), F.lit(0.0))


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted pipeline; returns ``keep`` plus probability and 0/1 prediction."""
    out = model.transform(df)
    p = positive_probability()
    return out.select(*keep, p.alias("probability"),
                      F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def area_under_roc(scored: DataFrame, label: str = "label", score_col: str = "probability"):
    """Exact ROC area of a scored table (NULL when one class is missing)."""
    from servicelens.operators.metrics import area_under_roc as exact

    return exact(scored, label, score_col).select("auc")
