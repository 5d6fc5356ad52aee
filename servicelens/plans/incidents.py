"""Jobs over incident tickets: preparation, sampling, SLA-breach models and scoring.

Per service, prepared rows are balanced, split 0.8 to train (leftovers to
test) and capped; one text classifier per service is fitted, saved and
evaluated on its test rows.  Scoring loads the saved models and writes
label, probability and prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions import row_key, uniform_draw
from servicelens.operators import incidents, metrics, sampling, service_models
from servicelens.session import scratch_path
from servicelens.sources import versions
from servicelens.sources.models import load_pipeline, load_model_table, save_pipeline, save_model_table
from servicelens.sources.sinks import write_predictions_csv
from servicelens.sources.tables import read_table

ROW_KEY = ["incident_id", "service", "text", "label"]
CAPS = {"train": 5000, "test": 2000}

#: Rows at the overall rate that each category's breach rate starts from.
RATE_PRIOR_ROWS = 10


def prepared_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled text rows of every incident ticket export."""
    return incidents.prepare_incident_text(read_table(spark, tables_dir, "incident_tickets"))


def prepare_incident_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_text(spark, tables_dir)


def prepare_incident_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.prepare_incident_categories(read_table(spark, tables_dir, "incident_tickets"))


def incident_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and total prepared rows per service."""
    return metrics.label_stats(prepared_text(spark, tables_dir), "label", ["service"])


def label_from_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw breach flag with its label and number of ticket rows."""
    return incidents.label_from_flag_counts(read_table(spark, tables_dir, "incident_tickets"))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of every word of the prepared texts."""
    return incidents.idf_weights(prepared_text(spark, tables_dir))


def _key() -> F.Column:
    return row_key(ROW_KEY)


def random_split(spark: SparkSession, tables_dir: str, ratio: float = 0.8,
                 seed: int = 12345) -> DataFrame:
    return sampling.random_split(prepared_text(spark, tables_dir), _key(), ratio, seed)


def balance_classes(spark: SparkSession, tables_dir: str, seed: int = 12345) -> DataFrame:
    return sampling.balance_classes(prepared_text(spark, tables_dir), _key(), seed=seed)


def _balanced_split(rows: DataFrame, ratio: float, seed: int) -> DataFrame:
    balanced = sampling.balance_classes(rows, _key(), seed=seed)
    return sampling.balanced_split(balanced, _key(), ratio, seed)


def balanced_split(spark: SparkSession, tables_dir: str, ratio: float = 0.8,
                   seed: int = 12345) -> DataFrame:
    return _balanced_split(prepared_text(spark, tables_dir), ratio, seed).drop("side")


def sla_training_rows(rows: DataFrame, ratio: float = 0.8, seed: int = 12345,
                      caps: dict[str, int] = CAPS) -> DataFrame:
    """Balanced, split and capped rows per service with their ``split``."""
    return sampling.capped_split(_balanced_split(rows, ratio, seed), _key(), caps, seed=seed)


def capped_split(spark: SparkSession, tables_dir: str, ratio: float = 0.8,
                 seed: int = 12345) -> DataFrame:
    return sla_training_rows(prepared_text(spark, tables_dir), ratio, seed).drop("side")


def train_sla_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                     evaluate_on: str = "test") -> DataFrame:
    """Fit, save and evaluate one breach model per service; returns the report.

    The tickets are read once for all services.  Services lacking a class are
    reported as skipped.
    """
    model_dir = model_dir or scratch_path(spark, "sla-models")
    rows = sla_training_rows(prepared_text(spark, tables_dir)).persist()

    def number(split: str, label: int) -> F.Column:
        return F.count_if((F.col("split") == split) & (F.col("label") == label))

    counts = rows.groupBy("service").agg(
        number("train", 1).alias("train_positive"), number("train", 0).alias("train_negative"),
        number("test", 1).alias("test_positive"), number("test", 0).alias("test_negative"))
    trainable = counts.filter("train_positive > 0 and train_negative > 0").select("service")
    train = rows.filter(F.col("split") == "train").join(trainable, "service", "left_semi")
    folder = save_model_table(service_models.fit_service_models(train), model_dir)
    models = load_model_table(spark, model_dir)
    scored = service_models.score_rows(rows.filter("split = 'test'") if evaluate_on == "test" else rows, models)
    result = metrics.binary_metrics(scored, "label", "prediction", ["service"]).select(
        "service", "accuracy", "precision", "recall")
    trained = models.select("service", F.lit("trained").alias("status"))
    report = (
        counts.join(trained, "service", "left").join(result, "service", "left")
        .select("service", F.coalesce("status", F.lit("skipped")).alias("status"),
                "train_positive", "train_negative", "test_positive", "test_negative",
                "accuracy", "precision", "recall")
    ).persist()
    report.write.partitionBy("service").json(f"{folder}-report")
    return report


def service_models_for(spark: SparkSession, tables_dir: str, model_dir: str | None) -> DataFrame:
    """The stored breach models of ``model_dir``; without it they are trained first into a new folder."""
    if model_dir is None:
        model_dir = scratch_path(spark, "sla-models")
        train_sla_models(spark, tables_dir, model_dir)
    return load_model_table(spark, model_dir)


def score_sla_breach(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Score every prepared incident with its service's saved model and write a CSV folder."""
    models = service_models_for(spark, tables_dir, model_dir)
    scored = service_models.score_rows(prepared_text(spark, tables_dir), models).persist()
    write_predictions_csv(scored, output_dir or scratch_path(spark, "sla-scores"))
    return scored.select("incident_id", "service", "label", "probability", "prediction")


def preview_breach_predictions(spark: SparkSession, tables_dir: str, n: int = 20,
                               positive_only: bool = True, model_dir: str | None = None) -> DataFrame:
    """The first n scored incidents (predicted breaches only by default) by incident ID and text."""
    scored = service_models.score_rows(prepared_text(spark, tables_dir), service_models_for(spark, tables_dir, model_dir))
    if positive_only:
        scored = scored.filter(F.col("prediction") == 1.0)
    return scored.orderBy("incident_id", "text").limit(n).select(
        "incident_id", "service", "label", "probability", "prediction")


def incident_breach_scores_by_priority(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Observed breach rate and mean predicted probability for each service and priority.

    Where the two differ, the breach models are off for tickets of that priority.
    """
    models = service_models_for(spark, tables_dir, model_dir)
    rows = incidents.prepare_incident_text(read_table(spark, tables_dir, "incident_tickets"), keep=("priority",))
    breaches = F.count_if(F.col("label") == 1)
    return service_models.score_rows(rows, models, "left").groupBy("service", "priority").agg(
        F.count("*").alias("tickets"), breaches.alias("breaches"), (breaches / F.count("*")).alias("breach_rate"),
        F.avg("probability").alias("mean_probability"))


def tune_text_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per service, the hashed-feature count and iteration limit with the best 2-fold AUC."""
    model_dir = model_dir or scratch_path(spark, "tuned-models")
    prepared = prepared_text(spark, tables_dir)
    both = prepared.groupBy("service").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).filter("lo < hi")
    train = sla_training_rows(prepared).filter("split = 'train'").join(both, "service", "left_semi")
    save_model_table(service_models.tune_service_models(train), model_dir)
    return load_model_table(spark, model_dir).select("service", "num_features", "max_iter", "cv_auc")


def _with_rates(rows: DataFrame, counts: DataFrame, overall: float) -> DataFrame:
    """Adds the counted breach rate of each category, drawn towards the overall rate."""
    for column in incidents.CATEGORY_COLUMNS:
        own = counts.filter(F.col("column") == column).select(F.col("value").alias(column), "breaches", "rows")
        rate = (F.coalesce("breaches", F.lit(0.0)) + RATE_PRIOR_ROWS * overall) / (F.coalesce("rows", F.lit(0)) + RATE_PRIOR_ROWS)
        rows = rows.join(own, column, "left").withColumn(f"{column}_rate", rate).drop("breaches", "rows")
    return rows


def train_category_predictor(spark: SparkSession, tables_dir: str, model_dir: str | None = None
                             ) -> DataFrame:
    """Decision tree over the prepared categorical columns; returns held-out metrics.

    Each category is replaced by its breach rate, drawn towards the overall rate
    where it has few rows, so a column may have any number of values.  Unseen values
    get the overall rate.  Half of the training rows give the rates and the other
    half the tree, so that no row's own label is among its features.  The split is a
    seeded 0.8.  The rates are stored with the tree; ``score_categories`` applies both.
    """
    model_dir = model_dir or scratch_path(spark, "category-model")
    rows = incidents.prepare_incident_categories(read_table(spark, tables_dir, "incident_tickets"))
    key = row_key(["incident_id"] + incidents.CATEGORY_COLUMNS + ["label"])
    rows = sampling.random_split(rows, key, 0.8, 12345).withColumn("counts", uniform_draw(12345, "rates", key) < 0.5).persist()
    train = rows.filter(F.col("side") == "train")
    counted = train.filter("counts")
    overall = counted.agg(F.avg("label")).first()[0] or 0.0
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in incidents.CATEGORY_COLUMNS]))
    counts = counted.select(values.alias("c"), "label").groupBy("c.column", "c.value").agg(
        F.sum("label").alias("breaches"), F.count("*").alias("rows"), F.lit(overall).alias("overall"))
    folder = versions.new_folder(model_dir)
    counts.write.parquet(f"{folder}/rates")
    save_pipeline(Pipeline(stages=[
        VectorAssembler(inputCols=[f"{c}_rate" for c in incidents.CATEGORY_COLUMNS], outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=8, minInstancesPerNode=20, seed=12345),
    ]).fit(_with_rates(train.filter("not counts"), spark.read.parquet(f"{folder}/rates"), overall)), f"{folder}/tree")
    versions.publish(spark, model_dir, {"folder": folder})
    return metrics.binary_metrics(score_categories(spark, rows.filter("side = 'test'"), model_dir), "label", "prediction")


def score_categories(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Predictions for prepared categorical rows by the newest stored rates and tree."""
    folder = versions.latest(spark, model_dir)["folder"]
    counts = spark.read.parquet(f"{folder}/rates")
    overall = counts.agg(F.coalesce(F.max("overall"), F.lit(0.0))).first()[0]
    return load_pipeline(f"{folder}/tree").transform(_with_rates(rows, counts, overall))
