"""Jobs of the change-risk service: scoring, similar changes, suggestions, evaluation.

The service's three request kinds become batch jobs over the request table:
impact requests ('test') get a risk and the five most similar past changes,
description-only requests ('suggest') get attribute suggestions and, from
the best suggestions, a risk and three similar changes, and requests with
user-chosen attributes ('suggestWithCate') get a risk and three similar
changes.  Models are fitted once per job and persisted while it runs.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions import uniform_draw
from servicelens.operators import char_lm, metrics, risk, similarity
from servicelens.operators.history import (
    SUGGESTED_ATTRIBUTES, attribute_values, change_history, eligible_changes,
)
from servicelens.session import scratch_path
from servicelens.sources.models import load_risk_models, save_risk_models
from servicelens.sources.requests import parse_requests, with_request_features
from servicelens.sources.sinks import write_results_json
from servicelens.sources.tables import read_table


def history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_history(read_table(spark, tables_dir, "change_records"),
                          read_table(spark, tables_dir, "change_incident_counts")).persist()


def requests_of(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    """Accepted requests of one endpoint with their attribute tokens."""
    parsed = parse_requests(read_table(spark, tables_dir, "api_requests")).accepted
    # Read by the Bayes scorer, the language model and the neighbour search.
    return with_request_features(parsed.filter(F.col("endpoint") == endpoint)).persist()


def fitted_models(spark: SparkSession, tables_dir: str, suggesters: bool = True,
                  feature_text: bool = False) -> risk.RiskModels:
    return risk.fit_risk_models(history_table(spark, tables_dir), suggesters, feature_text).persist()


# -- model tables -------------------------------------------------------------

def char_lm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of all seven character language models of the change history."""
    return fitted_models(spark, tables_dir, feature_text=True).language.table()


def train_risk_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None
                      ) -> DataFrame:
    """Fit and store every change-risk model; returns one summary row per stored model part."""
    path = model_dir or scratch_path(spark, "risk-models")
    save_risk_models(fitted_models(spark, tables_dir, feature_text=True), path)
    models = load_risk_models(spark, path)
    lm = models.language.examples.groupBy("task").agg(
        F.count("*").alias("classes"), F.sum("examples").alias("examples"))
    bayes_rows = models.bayes.class_counts.agg(
        F.count("*").alias("classes"), F.sum("n_class").alias("examples")
    ).select(F.lit("bayes").alias("task"), "classes", "examples")
    return bayes_rows.unionByName(lm).withColumn("path", F.lit(path))


# -- scoring ------------------------------------------------------------------

def char_lm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log joint and posterior of each impact request's description under the risk model."""
    models = fitted_models(spark, tables_dir, suggesters=False)
    reqs = requests_of(spark, tables_dir, "test")
    texts = reqs.select("request_seq", risk.clean_text("description").alias("text"))
    return char_lm.char_lm_score(models.language, texts, "request_seq", "text",
                                 [risk.RISK_TASK]).select(
        "request_seq", "class", "log_joint", "probability")


def description_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed confidence of the description model for every impact request."""
    models = fitted_models(spark, tables_dir, suggesters=False)
    return risk.description_confidence(models, requests_of(spark, tables_dir, "test"), "request_seq")


def feature_text_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed confidence of the attribute-token model for every impact request."""
    models = fitted_models(spark, tables_dir, suggesters=False, feature_text=True)
    return risk.feature_text_confidence(models, requests_of(spark, tables_dir, "test"), "request_seq")


def score_change_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blended risk in [0, 1] of every impact request."""
    models = fitted_models(spark, tables_dir, suggesters=False)
    return risk.change_risk(models, requests_of(spark, tables_dir, "test"))


def _impact(spark: SparkSession, tables_dir: str, endpoint: str, k: int) -> DataFrame:
    hist = history_table(spark, tables_dir)
    models = risk.fit_risk_models(hist, suggesters=False).persist()
    reqs = requests_of(spark, tables_dir, endpoint).persist()
    scored = risk.change_risk(models, reqs)
    near = similarity.nearest_changes(reqs, hist, k=k)
    related = similarity.related_array(near)
    out = reqs.select("request_seq").join(scored.select("request_seq", "risk"), "request_seq", "left")
    out = out.join(related, "request_seq", "left")
    empty = F.array().cast("array<struct<rank:int,change_number:string,distance:double,score:double>>")
    return out.select("request_seq", "risk", F.coalesce("related", empty).alias("related"))


def estimate_change_impact(spark: SparkSession, tables_dir: str, output_dir: str | None = None
                           ) -> DataFrame:
    """Risk and the five most similar past changes of every impact request.

    The answers are also written as one JSON document per request.
    """
    answers = _impact(spark, tables_dir, "test", 5).persist()
    write_results_json(answers, output_dir or scratch_path(spark, "impact-answers"))
    return answers


def rescore_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk and three similar past changes for requests with user-chosen attributes."""
    return _impact(spark, tables_dir, "suggestWithCate", 3)


def similar_changes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most similar eligible changes of every impact request."""
    hist = history_table(spark, tables_dir)
    return similarity.nearest_changes(requests_of(spark, tables_dir, "test"), hist, k=k)


def suggest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "api_requests")
    return raw.filter(F.col("endpoint") == "suggest").select(
        "request_seq", F.col("body").alias("description"), F.lit(None).cast("string").alias("id"))


def similar_texts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k eligible changes with the most similar descriptions, per suggestion request."""
    changes = eligible_changes(read_table(spark, tables_dir, "change_records")).select(
        "change_number", "description")
    near = similarity.nearest_changes(suggest_requests(spark, tables_dir), changes, k=k,
                                      with_affinity=False, exclude_self=False)
    return near.select("request_seq", "rank", "change_number", "distance")


def attribute_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affinity of every (impact request, change) pair sharing an attribute token."""
    hist = history_table(spark, tables_dir)
    return similarity.attribute_affinity(requests_of(spark, tables_dir, "test"), hist)


def description_char_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted 1- and 2-grams of each eligible change's cleaned description."""
    changes = eligible_changes(read_table(spark, tables_dir, "change_records"))
    return similarity.description_grams(changes)


def suggest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top values of the five attributes for every description-only request."""
    models = fitted_models(spark, tables_dir)
    return risk.suggest(models, suggest_requests(spark, tables_dir))


def suggestions_to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute tokens from the best suggestions of every description-only request."""
    models = fitted_models(spark, tables_dir)
    reqs = suggest_requests(spark, tables_dir)
    return risk.suggestion_features(risk.suggest(models, reqs), reqs)


def suggest_change_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions, then risk and three similar changes from the best suggestions."""
    hist = history_table(spark, tables_dir)
    models = risk.fit_risk_models(hist).persist()
    reqs = suggest_requests(spark, tables_dir).persist()
    suggestions = risk.suggest(models, reqs).persist()
    enriched = risk.with_best_suggestions(suggestions, reqs).persist()
    scored = risk.change_risk(models, enriched)
    near = similarity.nearest_changes(enriched, hist, k=3, exclude_self=False, empty_values=True)
    related = similarity.related_array(near)
    attrs = risk.suggestion_attributes(suggestions, reqs)
    empty = F.array().cast("array<struct<rank:int,change_number:string,distance:double,score:double>>")
    return (
        attrs.join(scored.select("request_seq", "risk"), "request_seq", "left")
        .join(related, "request_seq", "left")
        .select("request_seq", "attributes", "risk", F.coalesce("related", empty).alias("related"))
    )


# -- evaluation ---------------------------------------------------------------

def split_history(hist: DataFrame, ratio: float, seed: int) -> tuple[DataFrame, DataFrame]:
    draw = uniform_draw(seed, "train", F.col("change_number"))
    marked = hist.withColumn("train", draw < ratio)
    return marked.filter("train").drop("train"), marked.filter(~F.col("train")).drop("train")


def evaluate_risk_models(spark: SparkSession, tables_dir: str, ratio: float = 0.8,
                         seed: int = 12345) -> DataFrame:
    """Confusion counts and metrics of the Bayes, description and blended models on held-out changes."""
    hist = history_table(spark, tables_dir)
    train, test = split_history(hist, ratio, seed)
    models = risk.fit_risk_models(train, suggesters=False).persist()
    test = test.persist()
    scored = risk.change_risk(models, test, id_col="change_number").join(
        test.select("change_number", "result"), "change_number")
    label = F.col("result").cast("double")
    per_model = scored.select(
        label.alias("label"),
        F.explode(F.array(
            F.struct(F.lit("bayes").alias("model"), (F.col("bayes") > 0).alias("p")),
            F.struct(F.lit("text").alias("model"), (F.col("text") > 0).alias("p")),
            F.struct(F.lit("combined").alias("model"), F.col("prediction").alias("p")),
        )).alias("m"),
    ).select("label", "m.model", F.col("m.p").cast("double").alias("prediction"))
    models_df = spark.createDataFrame([("bayes",), ("text",), ("combined",)], "model string")
    result = metrics.binary_metrics(per_model, "label", "prediction", ["model"], with_f=True)
    return models_df.join(result, "model", "left").select(
        "model", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        "accuracy", "precision", "recall", "f1", "f_accuracy_recall")


def evaluate_attribute_suggestions(spark: SparkSession, tables_dir: str, ratio: float = 0.8,
                                   seed: int = 12345) -> DataFrame:
    """Hit rate of each attribute suggester on held-out changes."""
    hist = history_table(spark, tables_dir)
    train, test = split_history(hist, ratio, seed)
    models = risk.fit_risk_models(train).persist()
    test = test.persist()
    suggestions = risk.suggest(models, test, id_col="change_number")
    truth = attribute_values(test)
    limits = F.create_map(F.lit("category"), F.lit(1))
    hits = suggestions.join(truth, ["change_number", "attribute", "value"]).filter(
        F.col("rank") <= F.coalesce(limits[F.col("attribute")], F.lit(5)))
    return metrics.hit_rates(test, hits, "change_number",
                             [name for name, _, _, _ in SUGGESTED_ATTRIBUTES])


def fit_blend_weights(spark: SparkSession, tables_dir: str, with_features: bool = False,
                      c: float = 100.0) -> DataFrame:
    """Linear SVM weights that blend the Bayes and description confidences.

    The soft-margin objective 1/2 |w|^2 + C sum hinge is Spark's hinge loss
    with regParam = 1 / (C n), on unscaled features.
    """
    hist = history_table(spark, tables_dir)
    models = risk.fit_risk_models(hist, suggesters=False, feature_text=with_features).persist()
    scored = risk.change_risk(models, hist, id_col="change_number")
    rows = scored.drop("prediction").join(hist.select("change_number", "result", "features"),
                                          "change_number")
    cols = ["bayes", "text"]
    if with_features:
        f = risk.feature_text_confidence(models, hist, "change_number").select(
            "change_number", F.col("confidence").alias("features_conf"))
        rows = rows.join(f, "change_number")
        cols.append("features_conf")
    from servicelens.operators.text_models import sized_for_fit

    data = sized_for_fit(VectorAssembler(inputCols=cols, outputCol="x").transform(
        rows.withColumn("label", F.col("result").cast("double"))))
    n = data.count()
    svm = LinearSVC(featuresCol="x", labelCol="label", regParam=1.0 / (c * max(n, 1)),
                    standardization=False, maxIter=100, tol=1e-4)
    model = svm.fit(data)
    w = model.coefficients.toArray().tolist()
    out = [(w[0], w[1], w[2] if with_features else None, float(model.intercept))]
    return spark.createDataFrame(out, "w_bayes double, w_text double, w_features double, intercept double")
