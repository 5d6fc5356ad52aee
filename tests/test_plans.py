"""Physical plans: pushed filters, pruned scans, top-k limits, no row-at-a-time Python."""

import pytest

from servicelens.plans import changes, incidents, risk


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """Tables that other jobs left in the cache would take the place of scans."""
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(changes.build_change_history(spark, small_dir))
    scan = [line for line in plan.splitlines() if "change_records.parquet" in line][0]
    assert "EqualTo(status,closed)" in scan
    assert "opened_at" not in scan and "current_phase" not in scan


def test_neighbour_top_k_uses_group_limit(spark, small_dir):
    plan = _plan(risk.similar_changes(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_row_at_a_time_python(spark, small_dir):
    for df in (changes.bayes_request_scores(spark, small_dir), incidents.idf_weights(spark, small_dir),
               changes.incidents_near_change(spark, small_dir), risk.description_risk(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
