"""Incident preparation: labelled text rows, categorical rows, flag mapping, word weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import concat_text, fill_category, label_from_flag

CATEGORY_COLUMNS = ["logical_name", "subcategory", "product_type", "dept", "issue_type_id",
                    "prod_spec_id", "assignment"]


def prepare_incident_text(tickets: DataFrame, text_cols: tuple[str, ...] = ("title", "description"),
                          flag: str = "sla_breach", service: str = "affected_item",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (incident_id, service, text, label) and ``keep``: joined text, flag label.

    Text is kept byte for byte; a NULL part makes the text NULL.  Exact
    repeated exports collapse; a later version that differs in text or
    label stays a separate row.
    """
    return tickets.select(
        "incident_id",
        F.col(service).alias("service"),
        concat_text(list(text_cols)).alias("text"),
        label_from_flag(flag).alias("label"),
        *keep,
    ).distinct()


def prepare_incident_categories(tickets: DataFrame, flag: str = "sla_breach") -> DataFrame:
    """Distinct categorical rows with NULL or empty categories as 'N/A' and the flag label."""
    return tickets.select(
        "incident_id", *[fill_category(c).alias(c) for c in CATEGORY_COLUMNS],
        label_from_flag(flag).alias("label"),
    ).distinct()


def label_from_flag_counts(tickets: DataFrame, flag: str = "sla_breach") -> DataFrame:
    """Each distinct raw flag value (NULL included) with its label and row count."""
    return tickets.groupBy(F.col(flag).alias("flag")).agg(F.count("*").alias("rows")).select(
        "flag", label_from_flag("flag").alias("label"), "rows")


def words(text_col: str = "text") -> F.Column:
    """Words of a text: split at every character outside [A-Za-z0-9_], empty pieces dropped,
    then lower-cased; NULL text has no words."""
    pieces = F.split(F.coalesce(F.col(text_col), F.lit("")), "[^A-Za-z0-9_]")
    return F.transform(F.filter(pieces, lambda w: F.length(w) > 0), lambda w: F.lower(w))


def whitespace_words(text_col: str = "text") -> F.Column:
    """Lower-cased text split at white space (the plain tokenizer); NULL text has no words."""
    pieces = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s")
    return F.filter(pieces, lambda w: F.length(w) > 0)


def idf_weights(docs: DataFrame, text_col: str = "text", min_doc_freq: int = 5) -> DataFrame:
    """Document frequency and inverse document frequency of every word.

    idf = ln((N + 1) / (df + 1)), 0 when df < ``min_doc_freq``.  Each document
    contributes each word once, and the counts aggregate map-side.
    """
    n_docs = docs.count()
    per_doc = docs.select(F.explode(F.array_distinct(words(text_col))).alias("word"))
    df_counts = per_doc.groupBy("word").agg(F.count("*").alias("df"))
    idf = F.when(F.col("df") >= min_doc_freq,
                 F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1.0))).otherwise(F.lit(0.0))
    return df_counts.select("word", "df", idf.alias("idf"))
