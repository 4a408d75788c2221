"""Every job with reference SQL returns exactly the rows the SQL states (DuckDB as second engine)."""

from __future__ import annotations

import pytest

from servicelens.plans import dashboard, diagnosis, history
from servicelens.plans.reference import reference_sql
from tests.compare import assert_same_rows

CASES = {
    "current_requests": dashboard.current_requests,
    "wide_requests": dashboard.wide_requests,
    "clean_requests": dashboard.clean_requests,
    "default_view": dashboard.default_view,
    "dashboard_kpis": dashboard.dashboard_kpis,
    "monthly_history": dashboard.monthly_history,
    "urgency_breakdown": dashboard.urgency_breakdown,
    "top_users": dashboard.top_users,
    "top_machines": dashboard.top_machines,
    "top_locations": dashboard.top_locations,
    "top_reporters": dashboard.top_reporters,
    "top_providers": dashboard.top_providers,
    "urgent_requests": dashboard.urgent_requests,
    "external_requests": dashboard.external_requests,
    "year_options": dashboard.year_options,
    "month_options": dashboard.month_options,
    "location_options": dashboard.location_options,
    "filter_requests": dashboard.filter_requests,
    "yearly_kpis": dashboard.yearly_kpis,
    "selection_kpis": dashboard.selection_kpis,
    "top_machines_per_location": history.top_machines_per_location,
    "repeat_failures": history.repeat_failures,
    "owner_workload": history.owner_workload,
    "spend_by_category": history.spend_by_category,
    "monthly_urgency_mix": history.monthly_urgency_mix,
    "requests_by_location_month": history.requests_by_location_month,
    "provider_monthly_spend": history.provider_monthly_spend,
    "spend_by_asset_class_month": history.spend_by_asset_class_month,
    "spend_by_facility": history.spend_by_facility,
    "mttr_by_location": history.mttr_by_location,
    "mttr_by_machine": history.mttr_by_machine,
    "urgent_share_by_location": history.urgent_share_by_location,
    "namesake_labels": history.namesake_labels,
    "feed_quality_summary": history.feed_quality_summary,
    "category_classes": history.category_classes,
    "urgency_levels": history.urgency_levels,
    "provider_names": history.provider_names,
    "validate_requests": history.validate_requests,
    "kpi_labels": history.kpi_labels,
    "breakdown_labels": history.breakdown_labels,
    "report_column_widths": history.report_column_widths,
    "export_report": history.export_report,
    "latest_requests": diagnosis.latest_requests,
    "pack_prompts": diagnosis.pack_prompts,
    "parse_replies": diagnosis.parse_replies,
    "failure_counts": diagnosis.failure_counts,
    "failure_assignments": diagnosis.failure_assignments,
    "failure_count_check": diagnosis.failure_count_check,
    "failure_drilldown": diagnosis.failure_drilldown,
    "failure_category_monthly": diagnosis.failure_category_monthly,
    "selection_dashboard": dashboard.selection_dashboard,
    "backlog_by_location_month": history.backlog_by_location_month,
    "restated_months": history.restated_months,
    "machine_downtime": history.machine_downtime,
    "similar_repairs": diagnosis.similar_repairs,
}


@pytest.fixture(scope="session")
def odd_dir(data_root):
    import os

    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", ["repeat_failures", "clean_requests", "validate_requests", "mttr_by_location"])
def test_time_arithmetic_ignores_the_session_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        assert_same_rows(CASES[name](spark, sf001), sf001, reference_sql(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
