"""Jobs over raw exports and labelled points: parsing, text models, matrices, regression,
and the keyed ticket and count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import linear, matrix, metrics, text_models
from servicelens.operators.sampling import random_split
from servicelens.session import scratch_path
from servicelens.sources import exports, store
from servicelens.sources.tables import read_table

N_FEATURES = 8


def parse_incident_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.parse_incident_export(read_table(spark, tables_dir, "incident_export_lines")).rows


def incident_export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.parse_incident_export(
        read_table(spark, tables_dir, "incident_export_lines")).quarantine


def parse_change_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.parse_change_export(read_table(spark, tables_dir, "change_export_lines")).rows


def load_labelled_csv(spark: SparkSession, tables_dir: str, text_col: str = "DESCRIPTION",
                      count_col: str = "count_day_90") -> DataFrame:
    """Any text column of the change export with a binary label from a count column."""
    return exports.labelled_texts(read_table(spark, tables_dir, "change_export_lines"), text_col, count_col)


def change_export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.parse_change_export(read_table(spark, tables_dir, "change_export_lines")).quarantine


def label_from_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw 90-day count text (NULL included) with its label and valid rows."""
    rows = parse_change_export(spark, tables_dir)
    return rows.groupBy(F.col("count_day_90").alias("count_text")).agg(
        F.first("label").alias("label"), F.count("*").alias("rows"))


def parse_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.parse_labeled_points(read_table(spark, tables_dir, "point_lines"), N_FEATURES).rows


def point_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.parse_labeled_points(read_table(spark, tables_dir, "point_lines"),
                                        N_FEATURES).quarantine


def _text_report(spark: SparkSession, rows: DataFrame, ratio: float, seed: int,
                 max_iter: int, with_confusion: bool) -> DataFrame:
    rows = random_split(rows, F.col("line_no").cast("string"), ratio, seed).persist()
    train = text_models.sized_for_fit(rows.filter(F.col("side") == "train"))
    test = rows.filter(F.col("side") == "test")
    model = text_models.text_pipeline(max_iter=max_iter, min_doc_freq=0).fit(train)
    scored = text_models.score(model, test, ["line_no", "label"]).persist()
    counts = rows.agg(F.count("*").alias("rows_valid"),
                      F.count_if(F.col("side") == "train").alias("train_rows"),
                      F.count_if(F.col("side") == "test").alias("test_rows"),
                      F.count_if((F.col("side") == "test") & (F.col("label") == 1)).alias("test_positive"))
    auc = metrics.area_under_roc(scored, "label", "probability").select("auc")
    counts_row = counts.first().asDict()
    auc_rows = auc.collect()
    counts_row["auc"] = auc_rows[0]["auc"] if auc_rows else None
    names = ["rows_valid", "train_rows", "test_rows", "test_positive", "auc"]
    schema = ("rows_valid long, train_rows long, test_rows long, test_positive long, auc double")
    if with_confusion:
        m = metrics.binary_metrics(scored, "label", "prediction").first().asDict()
        counts_row.update({k: m[k] for k in ("accuracy", "precision", "recall")})
        names += ["accuracy", "precision", "recall"]
        schema += ", accuracy double, precision double, recall double"
    return spark.createDataFrame([tuple(counts_row[n] for n in names)], schema)


def train_sla_from_change_export(spark: SparkSession, tables_dir: str, ratio: float = 0.8,
                                 seed: int = 12345) -> DataFrame:
    """Text classifier over change descriptions labelled by their 90-day incident count."""
    rows = parse_change_export(spark, tables_dir).select(
        "line_no", F.coalesce("description", F.lit("")).alias("text"), "label")
    out = _text_report(spark, rows, ratio, seed, 10, with_confusion=False)
    return out.select(*[F.col(c).cast("long").alias(c) for c in
                        ("rows_valid", "train_rows", "test_rows", "test_positive")],
                      F.col("auc").cast("double").alias("auc"))


def train_sla_from_incident_export(spark: SparkSession, tables_dir: str, ratio: float = 0.9,
                                   seed: int = 12345) -> DataFrame:
    """Breach classifier over incident titles of the tab-separated export."""
    rows = parse_incident_export(spark, tables_dir).select(
        "line_no", F.coalesce("title", F.lit("")).alias("text"),
        F.when(F.col("label") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"))
    out = _text_report(spark, rows, ratio, seed, 10, with_confusion=True)
    return out.select(*[F.col(c).cast("long").alias(c) for c in ("rows_valid", "train_rows", "test_rows")],
                      *[F.col(c).cast("double").alias(c) for c in ("accuracy", "precision", "recall", "auc")])


def point_matrix(spark: SparkSession, tables_dir: str) -> tuple[matrix.CoordMatrix, DataFrame]:
    """Feature matrix X of the valid points (row = line_no) and their labels y as (i, v)."""
    points = parse_labeled_points(spark, tables_dir).persist()
    x = matrix.from_array_rows(points, "line_no", "features", N_FEATURES)
    y = points.select(F.col("line_no").alias("i"), F.col("label").alias("v"))
    return x, y


def matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    x, _ = point_matrix(spark, tables_dir)
    return matrix.transpose(x).entries


def matrix_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """X^T X of the points' features."""
    x, _ = point_matrix(spark, tables_dir)
    g = matrix.multiply(matrix.transpose(x), x).entries
    return g.select(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"), "v")


def vector_matrix_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """y^T X: label-weighted feature sums."""
    x, y = point_matrix(spark, tables_dir)
    out = matrix.vector_matrix(y, x, x.n_rows)
    return out.select(F.col("j").cast("int").alias("j"), "v")


def fit_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weights of the points without intercept, with the mean squared error."""
    return linear.weights_and_mse(parse_labeled_points(spark, tables_dir), N_FEATURES)


def ingest_incident_tickets(spark: SparkSession, tables_dir: str, table_dir: str | None = None
                            ) -> DataFrame:
    """Merge the ticket exports into the keyed, service-partitioned ticket table."""
    path = table_dir or scratch_path(spark, "tickets")
    store.upsert_tickets(spark, read_table(spark, tables_dir, "incident_tickets"), path)
    return store.read_store(spark, path).select(*store.TICKET_COLUMNS)


def merge_incident_counts(spark: SparkSession, tables_dir: str, table_dir: str | None = None
                          ) -> DataFrame:
    """Upsert the stored incident counts into one row per change ID."""
    path = table_dir or scratch_path(spark, "incident-counts")
    store.upsert_counts(spark, read_table(spark, tables_dir, "change_incident_counts"), path)
    return store.read_store(spark, path).select("change_id", "amount")
