"""Publishing the dashboard: every table equals its own job, and readers only ever see whole sets."""

from __future__ import annotations

import pytest

from servicelens.plans import history, publish
from servicelens.plans.reference import reference_sql
from tests.compare import assert_same_rows

TABLES = ("clean_requests", "validate_requests", "default_view", "dashboard_kpis", "monthly_history", "urgency_breakdown",
          "top_users", "top_machines", "top_locations", "top_providers", "export_report")


def test_published_tables_equal_their_jobs(spark, sf001, scratch_dir):
    rows = publish.publish_dashboard(spark, sf001, scratch_dir).collect()
    assert [r.table_name for r in rows] == list(TABLES)
    for row in rows:
        table = publish.published_table(spark, scratch_dir, row.table_name)
        assert_same_rows(table, sf001, reference_sql(row.table_name))
        assert table.count() == row.row_count
    found = {r.table_name: r for r in rows}
    assert {(found[n].requests, found[n].spend) for n in publish.AGREEING} == {
        (found["default_view"].row_count, found["default_view"].spend)}
    assert found["validate_requests"].requests is None and found["top_users"].requests > 0


def test_readers_keep_the_old_set_when_a_run_fails(spark, sf0001, scratch_dir, monkeypatch):
    with pytest.raises(FileNotFoundError):
        publish.published_table(spark, scratch_dir, "default_view")
    publish.publish_dashboard(spark, sf0001, scratch_dir)
    old = publish.published_table(spark, scratch_dir, "monthly_history").inputFiles()
    history = publish.metrics.monthly_history
    monkeypatch.setattr(publish.metrics, "monthly_history", lambda view: history(view).limit(1))
    with pytest.raises(publish.InconsistentDashboard):
        publish.publish_dashboard(spark, sf0001, scratch_dir)
    assert publish.published_table(spark, scratch_dir, "monthly_history").inputFiles() == old
    monkeypatch.undo()
    publish.publish_dashboard(spark, sf0001, scratch_dir)
    assert publish.published_table(spark, scratch_dir, "monthly_history").inputFiles() != old


def test_problems_are_found_in_compiled_code(spark, sf0001):
    plan = history.validate_requests(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan  # functions over arrays are interpreted, with all that they read
