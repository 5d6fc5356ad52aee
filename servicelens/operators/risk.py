"""Change-risk models: Bayes over attributes, language models over text, suggesters.

``fit_risk_models`` fits, from one change history, the Bayes attribute
model, the binary character-bigram model over cleaned descriptions
(``risk``) and, on request, one character-bigram suggester per suggestible
attribute and the binary character-unigram model over joined attribute
tokens (``features``).  The scoring functions take request tables and return one row
per request (or per request, attribute and rank).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions import (
    blend_margin, clean_text, features_to_text, risk_from_margin, signed_confidence,
)
from servicelens.operators import bayes, char_lm
from servicelens.operators.history import SUGGESTED_ATTRIBUTES, attribute_values

RISK_TASK = "risk"
FEATURES_TASK = "features"
SUGGESTER_TASKS = [name for name, _, _, _ in SUGGESTED_ATTRIBUTES]


@dataclass(frozen=True)
class RiskModels:
    bayes: bayes.BayesModel
    language: char_lm.CharLanguageModel

    def persist(self) -> "RiskModels":
        return RiskModels(self.bayes.persist(), self.language.persist())


def fit_risk_models(history: DataFrame, suggesters: bool = True,
                    feature_text: bool = False) -> RiskModels:
    """Fit the change-risk models from the change history.

    Always the Bayes model and the description bigram model; with
    ``suggesters`` the five attribute suggesters, whose bigrams are counted
    once per change together with the risk model's; with ``feature_text``
    the unigram model over joined attribute tokens.
    """
    def label(task: Column, value: Column) -> Column:
        return F.struct(task.alias("task"), value.alias("class"))

    # Labels stay in the row of their text, so the history is not joined to itself.
    examples, outcome = history, F.when(F.col("result"), F.lit("true")).otherwise(F.lit("false"))
    labels = F.array(label(F.lit(RISK_TASK), outcome))
    if suggesters:
        examples = attribute_values(history, listed=True)
        labels = F.concat(labels, F.transform("values", lambda v: label(v["attribute"], v["value"])))
    texts = examples.select("change_number", clean_text("description").alias("text"), labels.alias("labels"))
    bigram = char_lm.char_lm_fit(texts, "labels", "change_number", "text", 2,
                                 [RISK_TASK] + (SUGGESTER_TASKS if suggesters else []))
    if not feature_text:
        return RiskModels(bayes.bayes_fit(history, id_col="change_number"), bigram)
    feature_texts = history.select("change_number", features_to_text("features").alias("text"),
                                   F.array(label(F.lit(FEATURES_TASK), outcome)).alias("labels"))
    unigram = char_lm.char_lm_fit(feature_texts, "labels", "change_number", "text", 1, [FEATURES_TASK])
    return RiskModels(bayes.bayes_fit(history, id_col="change_number"),
                      char_lm.union_models(bigram, unigram))


def binary_confidence(models: RiskModels, texts: DataFrame, id_col: str, task: str) -> DataFrame:
    """(id, probability of 'true', signed confidence) under a binary language model."""
    scores = char_lm.char_lm_score(models.language, texts, id_col, "text", [task])
    # A history without positive changes has no such class; its probability is then 0.
    true = F.max(F.when(F.col("class") == "true", F.col("probability")))
    positive = scores.groupBy(id_col).agg(F.coalesce(true, F.lit(0.0)).alias("probability"))
    return positive.select(id_col, "probability",
                           signed_confidence("probability").alias("confidence"))


def description_confidence(models: RiskModels, requests: DataFrame, id_col: str,
                           text_col: str = "description") -> DataFrame:
    """Signed confidence of the description bigram model; NULL text is empty."""
    texts = requests.select(id_col, clean_text(text_col).alias("text"))
    return binary_confidence(models, texts, id_col, RISK_TASK)


def feature_text_confidence(models: RiskModels, requests: DataFrame, id_col: str,
                            features_col: str = "features") -> DataFrame:
    """Signed confidence of the unigram model over the joined attribute tokens."""
    texts = requests.select(id_col, features_to_text(features_col).alias("text"))
    return binary_confidence(models, texts, id_col, FEATURES_TASK)


def change_risk(models: RiskModels, requests: DataFrame, id_col: str = "request_seq",
                features_col: str = "features", text_col: str = "description") -> DataFrame:
    """Bayes and description confidences blended into a margin, prediction and risk."""
    b = bayes.bayes_confidence(models.bayes, requests.select(id_col, features_col),
                               id_col, features_col).withColumnRenamed("confidence", "bayes")
    t = description_confidence(models, requests, id_col, text_col).select(
        id_col, F.col("confidence").alias("text"))
    joined = b.join(t, id_col)
    margin = blend_margin("bayes", "text")
    return joined.select(
        id_col, "bayes", "text", margin.alias("margin"), (margin > 0).alias("prediction"),
        risk_from_margin(margin).alias("risk"),
    )


def suggest(models: RiskModels, requests: DataFrame, id_col: str = "request_seq",
            text_col: str = "description", wanted_col: str | None = None) -> DataFrame:
    """Top values of the five attributes per request: (id, attribute, rank, value, probability).

    With ``wanted_col`` only those of the attributes that this array names.
    """
    texts = requests.select(id_col, clean_text(text_col).alias("text"), *([wanted_col] if wanted_col else []))
    scores = char_lm.char_lm_score(models.language, texts, id_col, "text", SUGGESTER_TASKS,
                                   keep=max(k for _, _, _, k in SUGGESTED_ATTRIBUTES), wanted_col=wanted_col)
    limits = F.create_map(*[x for name, _, _, k in SUGGESTED_ATTRIBUTES
                            for x in (F.lit(name), F.lit(k))])
    return scores.filter(F.col("rank") <= limits[F.col("task")]).select(
        id_col, F.col("task").alias("attribute"), "rank", F.col("class").alias("value"),
        "probability",
    )


def suggestion_features(suggestions: DataFrame, requests: DataFrame,
                        id_col: str = "request_seq") -> DataFrame:
    """Tokens of the best suggestion of each attribute, in the fixed attribute order."""
    best = suggestions.filter(F.col("rank") == 1).groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("attribute", "value"))).alias("best"))
    order = [("assignment.group", "AssignGroup"), ("cordinator", "Coordinator"),
             ("affected.item", "Logical"), ("model", "Gl"), ("category", "Category")]
    tokens = F.filter(F.array(*[
        F.when(F.col("best")[name].isNotNull(), F.concat(F.lit(prefix + " "), F.col("best")[name]))
        for name, prefix in order
    ]), lambda t: t.isNotNull())
    joined = requests.select(id_col).join(best, id_col, "left")
    return joined.select(id_col, F.coalesce(tokens, F.array().cast("array<string>")).alias("features"))


def with_best_suggestions(suggestions: DataFrame, requests: DataFrame, id_col: str = "request_seq") -> DataFrame:
    """The requests (id, description) as if the best suggestions had been their attributes."""
    best = suggestions.filter(F.col("rank") == 1).groupBy(id_col).pivot("attribute", SUGGESTER_TASKS).agg(F.first("value"))
    tokens = suggestion_features(suggestions, requests, id_col)
    return requests.join(tokens, id_col, "left").join(best, id_col, "left").select(
        id_col, "description", "features", F.lit(None).cast("string").alias("id"), "category",
        F.col("`assignment.group`").alias("assign_group"), F.col("cordinator").alias("coordinator"),
        F.lit(None).cast("string").alias("risk"), F.col("model").alias("gl"), F.col("`affected.item`").alias("logical_name"))


def suggestion_attributes(suggestions: DataFrame, requests: DataFrame,
                          id_col: str = "request_seq") -> DataFrame:
    """Per request the five attributes in order, each with its values best first."""
    per_attr = suggestions.groupBy(id_col, "attribute").agg(
        F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("ranked"))
    per_attr = per_attr.select(id_col, "attribute",
                               F.transform("ranked", lambda e: e["value"]).alias("values"))
    grouped = per_attr.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("attribute", "values"))).alias("m"))
    attrs = F.array(*[
        F.struct(F.lit(name).alias("name"),
                 F.coalesce(F.col("m")[name], F.array().cast("array<string>")).alias("values"))
        for name, _, _, _ in SUGGESTED_ATTRIBUTES
    ])
    return requests.select(id_col).join(grouped, id_col, "left").select(id_col, attrs.alias("attributes"))
