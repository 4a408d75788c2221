"""Publishing the whole dashboard as one consistent set of tables.

A run writes every table into a version of its own, from one state of the sources.  It compares the totals that must agree
and only then marks the version as published.  Readers take the newest published version, so they see the whole old set or
the whole new one, and a failed run changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions import rules
from servicelens.functions.parsing import SPEND_TYPE
from servicelens.operators import facets, metrics, quality, report
from servicelens.operators.clean import CLEAN_COLUMNS, CLEAN_SCHEMA, clean, with_normalised
from servicelens.operators.current import current_requests
from servicelens.operators.enrich import wide_requests
from servicelens.session import checkpointed, job_dir
from servicelens.sources import storage
from servicelens.sources.schemas import SCHEMAS
from servicelens.sources.tables import read_tables, table_path

# Tables with one row for each request, and the column that holds its cost.
_COSTS = {"clean_requests": "cost", "default_view": "cost", "export_report": dict(report.REPORT_COLUMNS)["cost"]}
# All of these describe the default view.
AGREEING = ("default_view", "dashboard_kpis", "monthly_history", "urgency_breakdown", "export_report")
SUMMARY = "table_name string, row_count bigint, requests bigint, spend decimal(29,4)"


class InconsistentDashboard(RuntimeError):
    """The written tables don't belong together; they were not published."""


def _summary(name: str, table: DataFrame) -> DataFrame:
    """One row: the table's rows, requests and spend."""
    rows = F.count(F.lit(1))
    if name in _COSTS:
        requests, spend = rows, F.sum(F.col(f"`{_COSTS[name]}`").cast("decimal(19,4)"))
    elif "spend" in table.columns:
        requests, spend = F.sum("requests"), F.sum("spend")
    else:
        return table.agg(F.lit(name).alias("table_name"), rows.alias("row_count"), F.lit(None).cast("bigint").alias("requests"),
                         F.lit(None).cast(SPEND_TYPE).alias("spend"))
    return table.agg(F.lit(name).alias("table_name"), rows.alias("row_count"),
                     F.coalesce(requests, F.lit(0)).cast("bigint").alias("requests"),
                     F.coalesce(spend, F.lit(0)).cast(SPEND_TYPE).alias("spend"))


def publish_dashboard(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write and publish all dashboard tables under ``root``; returns the rows, requests and spend of each.

    Fails with :class:`InconsistentDashboard`, without publishing anything, if totals differ that must agree or if a source
    file changed during the run.
    """
    root = (root or job_dir(spark, "dashboard")).rstrip("/")
    sources = [table_path(tables_dir, name) for name in SCHEMAS]
    files = [storage.signature(spark, path) for path in sources]
    t = read_tables(spark, tables_dir)
    version = storage.reserve_number(spark, f"{root}/reserved")
    written: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{root}/versions/{version}/{name}"
        rows.write.partitionBy(*partition_by).parquet(path)
        written[name] = spark.read.schema(rows.schema).parquet(path).select(*[F.col(f"`{c}`") for c in rows.columns])
        return written[name]

    # The feed is read and reduced once; every later table comes from what was written before it.
    current = checkpointed(current_requests(t.service_requests))
    cleaned = write("clean_requests", clean(wide_requests(current, t)), "year")
    write("validate_requests", quality.validate_requests(current, t))
    view = write("default_view", with_normalised(facets.default_view(cleaned), t.provider_aliases))
    write("dashboard_kpis", metrics.dashboard_kpis(view))
    write("monthly_history", metrics.monthly_history(view))
    write("urgency_breakdown", metrics.urgency_breakdown(view))
    for name, key in (("top_users", "user_name"), ("top_machines", "machine"), ("top_locations", "location")):
        write(name, metrics.top_k(view, key))
    write("top_providers", metrics.top_k_of(metrics.count_and_spend(view, "provider"), "provider",
                                            excluded=rules.EXCLUDED_PROVIDERS))
    write("export_report", report.export_report(view))

    rows = [row for name, table in written.items() for row in _summary(name, table).collect()]
    totals = {(r["requests"], r["spend"]) for r in rows if r["table_name"] in AGREEING}
    if len(totals) != 1:
        raise InconsistentDashboard(f"{', '.join(AGREEING)} differ in requests and spend: {sorted(totals)}")
    if files != [storage.signature(spark, path) for path in sources]:
        raise InconsistentDashboard(f"a table under {tables_dir} changed while the dashboard was built")
    storage.create_marker(spark, f"{root}/published/{version}")
    return spark.createDataFrame(rows, SUMMARY)


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published dashboard under ``root``."""
    versions = storage.marked_numbers(spark, f"{root.rstrip('/')}/published")
    if not versions:
        raise FileNotFoundError(f"no dashboard was published under {root}")
    path = f"{root.rstrip('/')}/versions/{versions[-1]}/{name}"
    if name == "clean_requests":
        # Stored by year, which then comes last and has no files if there are no rows.
        return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)
    return spark.read.parquet(path)
