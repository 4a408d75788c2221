"""Plan shape (no Python outside the model call, no cartesian products, pruned scans) and cross-query laws."""

from __future__ import annotations

from decimal import Decimal

import pytest

from servicelens.plans import dashboard, diagnosis, history

PLAN_JOBS = {
    "monthly_history": dashboard.monthly_history,
    "default_view": dashboard.default_view,
    "top_providers": dashboard.top_providers,
    "top_machines_per_location": history.top_machines_per_location,
    "repeat_failures": history.repeat_failures,
    "validate_requests": history.validate_requests,
    "failure_count_check": diagnosis.failure_count_check,
    "pack_prompts": diagnosis.pack_prompts,
    "provider_names": history.provider_names,
}


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLAN_JOBS))
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, name):
    plan = _plan(PLAN_JOBS[name](spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_feed_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(history.requests_by_location_month(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "request_id" in line]
    assert scans and all("description" not in s and "folio" not in s for s in scans)


def test_lookup_filters_reach_the_scan(spark, sf0001):
    plan = _plan(dashboard.clean_requests(spark, sf0001).where("location IS NOT NULL"))
    assert "PushedFilters: [IsNotNull(location_id)" in plan or "PushedFilters: [IsNotNull(name), IsNotNull(location_id)" in plan


def test_breakdowns_add_up_to_the_indicators(spark, sf001):
    kpis = dashboard.dashboard_kpis(spark, sf001).first()
    months = dashboard.monthly_history(spark, sf001).collect()
    levels = dashboard.urgency_breakdown(spark, sf001).collect()
    assert sum(r.requests for r in months) == sum(r.requests for r in levels) == kpis.requests
    assert sum((r.spend for r in months), Decimal(0)) == sum((r.spend for r in levels), Decimal(0)) == kpis.spend
    assert dashboard.urgent_requests(spark, sf001).count() == kpis.urgent <= kpis.requests
    latest = max(history_row.year for history_row in dashboard.yearly_kpis(spark, sf001).collect())
    yearly = {r.year: r for r in dashboard.yearly_kpis(spark, sf001).collect()}[latest]
    assert (yearly.requests, yearly.spend, yearly.urgent) == (kpis.requests, kpis.spend, kpis.urgent)


def test_external_requests_group_into_the_provider_ranking(spark, sf001):
    from pyspark.sql import functions as F

    groups = {r.provider: r["count"] for r in dashboard.external_requests(spark, sf001).groupBy("provider").count()
              .orderBy(F.desc("count"), "provider").limit(10).collect()}
    assert groups == {r.provider: r.requests for r in dashboard.top_providers(spark, sf001).collect()}


def test_feed_summary_law(spark, sf001):
    r = history.feed_quality_summary(spark, sf001).first()
    assert r.feed_rows == r.requests + r.superseded + r.exact_repeats


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in history.requests_by_location_month(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(tuple(r) for r in history.requests_by_location_month(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
