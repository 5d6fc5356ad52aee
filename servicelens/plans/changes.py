"""Jobs over the change history: history, Bayes model, near-incident outcomes.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected except the class list of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import bayes, history, links, replay
from servicelens.session import scratch_path
from servicelens.sources.store import latest_versions
from servicelens.sources.requests import parse_requests, request_features
from servicelens.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.change_history(
        read_table(spark, tables_dir, "change_records"),
        read_table(spark, tables_dir, "change_incident_counts"),
    ).persist()


def history_model(spark: SparkSession, tables_dir: str) -> bayes.BayesModel:
    """The Bayes change model fitted on the whole change history."""
    return bayes.bayes_fit(_history(spark, tables_dir))


def build_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible changes with attribute tokens, incident outcome and stored count."""
    return history.build_change_history(
        read_table(spark, tables_dir, "change_records"),
        read_table(spark, tables_dir, "change_incident_counts"),
    )


def bayes_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted Bayes change model as one table of (result, feature, n, n_class)."""
    return history_model(spark, tables_dir).table()


def bayes_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood and smoothed weight of every token under each class."""
    return bayes.bayes_weights(history_model(spark, tables_dir))


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests accepted by the parser."""
    return parse_requests(read_table(spark, tables_dir, "api_requests")).accepted


def parsed_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of the accepted requests."""
    return accepted_requests(spark, tables_dir)


def api_request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose body is not one JSON object."""
    return parse_requests(read_table(spark, tables_dir, "api_requests")).quarantine


def request_feature_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered attribute tokens of every accepted impact and re-scoring request."""
    accepted = accepted_requests(spark, tables_dir).filter(
        F.col("endpoint").isin("test", "suggestWithCate")
    )
    return request_features(accepted)


def bayes_request_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bayes score, posterior, rank and confidence of every impact and re-scoring request."""
    return bayes.bayes_score(history_model(spark, tables_dir),
                             request_feature_lists(spark, tables_dir))


def score_open_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open changes ranked by the Bayes confidence that they come with incidents."""
    records = read_table(spark, tables_dir, "change_records")
    model = history_model(spark, tables_dir)
    candidates = history.history_features(history.open_changes(records)).select(
        "change_number", "features"
    )
    scores = bayes.bayes_confidence(model, candidates, id_col="change_number")
    return scores.orderBy(F.desc(F.round("confidence", 9)), F.asc("change_number"))


def bayes_fit_recent(spark: SparkSession, tables_dir: str, capacity: int = 1000) -> DataFrame:
    """Bayes model of the latest ``capacity`` changes by implementation end, then number."""
    order = [F.desc_nulls_last("latest_impl_end"), F.desc("change_number")]
    return bayes.bayes_fit_recent(_history(spark, tables_dir), order, capacity).table()


def incidents_near_change(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Distinct incidents on the change's CI opened in the days up to its end."""
    return history.incidents_near_change(
        read_table(spark, tables_dir, "change_records"),
        read_table(spark, tables_dir, "incident_tickets"), days, "before",
    )


def incidents_after_change(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Distinct incidents on the change's CI opened from its end day onward."""
    return history.incidents_near_change(
        read_table(spark, tables_dir, "change_records"),
        read_table(spark, tables_dir, "incident_tickets"), days, "after",
    )


def frequent_incident_changes(spark: SparkSession, tables_dir: str, above: int = 2) -> DataFrame:
    """Changes with more than ``above`` incidents in the 30 days before their end."""
    return history.frequent_incident_changes(incidents_near_change(spark, tables_dir), above)


def label_changes_by_near_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change history with outcomes computed from nearby incidents."""
    return history.label_by_near_incidents(
        read_table(spark, tables_dir, "change_records"),
        read_table(spark, tables_dir, "incident_tickets"),
    )


def attribute_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the five suggestible attributes."""
    return history.attribute_domains(read_table(spark, tables_dir, "change_records"))


def link_incidents_to_changes(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """The change that most likely caused each incident: the last one completed on its CI."""
    tickets = latest_versions(read_table(spark, tables_dir, "incident_tickets"))
    return links.last_change_before(tickets, read_table(spark, tables_dir, "change_records"), days)


def replay_bayes_by_month(spark: SparkSession, tables_dir: str, capacity: int = 1000,
                          model_dir: str | None = None) -> DataFrame:
    """How well each month's changes were predicted by what was known before, with and without forgetting."""
    return replay.replay(_history(spark, tables_dir), model_dir or scratch_path(spark, "replay"), capacity)
