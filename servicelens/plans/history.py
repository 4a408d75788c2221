"""Jobs over the whole request history, lookups profiles, data quality and approximate answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators.facets import Selection
from servicelens.operators import approx, downtime, history, lookups, quality, report, restated, sequences, spelling
from servicelens.operators import clean as clean_ops
from servicelens.operators import metrics
from servicelens.operators.current import current_requests, feed_quality_summary as feed_summary
from servicelens.functions import rules
from servicelens.plans.dashboard import normalised_of, stored_view
from servicelens.session import job_dir
from servicelens.sources.tables import read_table, read_tables


def _clean(spark: SparkSession, tables_dir: str, optional=()) -> DataFrame:
    return clean_ops.clean_requests(read_tables(spark, tables_dir), optional)


def _normalised(spark: SparkSession, tables_dir: str, optional=()) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return clean_ops.with_normalised(clean_ops.clean_requests(t, optional), t.provider_aliases)


def top_machines_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's ten most-serviced machines over all years."""
    return history.top_machines_per_location(_clean(spark, tables_dir, ("machine",)))


def repeat_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests following an earlier request for the same machine within 30 days."""
    t = read_tables(spark, tables_dir)
    return sequences.repeat_failures(current_requests(t.service_requests), t.machines)


def owner_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, undelivered requests, spend and mean repair days per responsible employee."""
    return history.owner_workload(_clean(spark, tables_dir))


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and spend per maintenance category."""
    return history.spend_by_category(_clean(spark, tables_dir))


def monthly_urgency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and spend per month and urgency level."""
    return history.monthly_urgency_mix(_normalised(spark, tables_dir))


def requests_by_location_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and spend per location and month."""
    return history.requests_by_location_month(_clean(spark, tables_dir))


def provider_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and spend per outside provider and month."""
    return history.provider_monthly_spend(_normalised(spark, tables_dir))


def spend_by_asset_class_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and spend per month and asset class."""
    return history.spend_by_asset_class_month(_clean(spark, tables_dir))


def spend_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, spend and mean repair days per facility."""
    return history.spend_by_facility(_clean(spark, tables_dir, ("facility",)))


def mttr_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time to repair per location."""
    return history.mttr_by_location(_clean(spark, tables_dir))


def mttr_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time to repair per machine label."""
    return history.mttr_by_machine(_clean(spark, tables_dir, ("machine",)))


def urgent_share_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of urgent requests per location."""
    return history.urgent_share_by_location(_normalised(spark, tables_dir))


def namesake_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person labels shared by several employees."""
    return lookups.namesake_labels(read_table(spark, tables_dir, "employees"))


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, requests, exact repeats and superseded versions of the change feed."""
    return feed_summary(read_table(spark, tables_dir, "service_requests"))


def category_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset class of every maintenance category."""
    return lookups.category_classes(read_table(spark, tables_dir, "categories"))


def urgency_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised level of every raw urgency text, with request counts."""
    return lookups.urgency_levels(current_requests(read_table(spark, tables_dir, "service_requests")))


def provider_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical name and external flag of every raw provider text, with request counts."""
    t = read_tables(spark, tables_dir)
    return lookups.provider_names(current_requests(t.service_requests), t.provider_aliases)


def validate_requests(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every problem cleaning finds in the current requests to a quarantine table, and return that table."""
    t = read_tables(spark, tables_dir)
    path = path or job_dir(spark, "quarantine")
    quality.write_quarantine(quality.validate_requests(current_requests(t.service_requests), t), path)
    return quality.read_quarantine(spark, path)


def approx_distinct_machines_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct machines serviced per month."""
    return approx.distinct_machines_by_month(_clean(spark, tables_dir, ("machine",)))


def approx_repair_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile repair days per asset class."""
    return approx.repair_days_quantiles(_clean(spark, tables_dir))


def approx_top_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside providers holding at least 1% of outside-provider requests."""
    return approx.heavy_provider_counts(_normalised(spark, tables_dir))


def kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts of the indicator cards."""
    return report.kpi_labels(metrics.view_kpis(normalised_of(read_tables(spark, tables_dir))))


def breakdown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value labels of the user, location, urgency and provider bars."""
    parts = metrics.view_breakdowns(
        normalised_of(read_tables(spark, tables_dir)), ["user_name", "location", "urgency", "provider"]
    )
    return report.breakdown_labels(
        metrics.top_k_of(parts["user_name"], "user_name"),
        metrics.top_k_of(parts["location"], "location"),
        metrics.ordered_levels(parts["urgency"]),
        metrics.top_k_of(parts["provider"], "provider", excluded=rules.EXCLUDED_PROVIDERS),
    )


def export_report(spark: SparkSession, tables_dir: str, selection: Selection | None = None,
                  cleaned: DataFrame | None = None) -> DataFrame:
    """The 16-column report of the default view or a selection, as exported text."""
    return report.export_report(stored_view(spark, tables_dir, selection, cleaned))


def report_column_widths(spark: SparkSession, tables_dir: str, selection: Selection | None = None,
                         cleaned: DataFrame | None = None) -> DataFrame:
    """Display width of each report column."""
    return report.column_widths(export_report(spark, tables_dir, selection, cleaned))


def provider_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside provider names grouped by probable spelling variants, to suggest new aliases."""
    names = _normalised(spark, tables_dir).where(~F.col("provider").isin(list(rules.EXCLUDED_PROVIDERS)))
    return spelling.spelling_groups(names.select("provider"))


def backlog_by_location_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests registered, delivered and still open at the end of every month, per location."""
    return history.backlog_by_location_month(_clean(spark, tables_dir))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's requests and spend when it closed and as corrected since."""
    return restated.restated_months(read_tables(spark, tables_dir))


def machine_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each machine stood still for repairs in every month, overlapping repairs counted once."""
    t = read_tables(spark, tables_dir)
    return downtime.machine_downtime(current_requests(t.service_requests), t.machines)
