"""Streaming jobs over the request change feed.

Each ``start_*`` function starts a query and returns it with a reader of its
result table; the job functions named like the results run the stream over
everything available (``availableNow``), wait, and return the result, which
is how a scheduled run or a test uses them.  Lookups are static tables read
once per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from servicelens.functions import rules
from servicelens.functions.classify import urgency_level
from servicelens.operators.clean import CLEAN_COLUMNS, clean, with_normalised
from servicelens.operators.enrich import wide_requests
from servicelens.session import job_dir
from servicelens.sources.schemas import SERVICE_REQUESTS
from servicelens.sources.tables import Tables, read_tables, table_path
from servicelens.sources.upsert import UpsertTable, changed_rows
from servicelens.streaming.aggregates import RetractingAggregate
from servicelens.streaming.feed import feed_stream, maybe_compact, run_batches

Reader = Callable[[], DataFrame]


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return (work_dir or job_dir(spark, name)).rstrip("/")


def start_request_changes(spark: SparkSession, source: str, work_dir: str,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, Reader]:
    """Keep ``<work_dir>/current`` equal to the current state of the feed at ``source``."""
    current = UpsertTable(spark, f"{work_dir}/current", SERVICE_REQUESTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current.merge(batch, batch_id)
        maybe_compact(current, batch_id)

    query = run_batches(
        feed_stream(spark, source, max_files_per_trigger), apply, f"{work_dir}/_checkpoints/current", processing_time
    )
    return query, current.read


def _monthly_contribution(t: Tables) -> Callable[[DataFrame], DataFrame]:
    def contribution(rows: DataFrame) -> DataFrame:
        cleaned = clean(wide_requests(rows, t, ()))
        return (
            cleaned.where(F.col("month_start").isNotNull())
            .groupBy("month_start", "month_label")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("cost").alias("spend"))
        )
    return contribution


def _provider_contribution(t: Tables) -> Callable[[DataFrame], DataFrame]:
    def contribution(rows: DataFrame) -> DataFrame:
        named = with_normalised(clean(wide_requests(rows, t, ())), t.provider_aliases)
        return (
            named.where(~F.col("provider").isin(list(rules.EXCLUDED_PROVIDERS)))
            .groupBy("provider")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("cost").alias("spend"))
        )
    return contribution


def start_retracting(spark: SparkSession, source: str, t: Tables, work_dir: str, name: str,
                     keys: list[str], contribution: Callable[[DataFrame], DataFrame], schema: str,
                     processing_time: str | None = None,
                     max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, Reader]:
    """Keep a requests-and-spend aggregate over current request state, retracting superseded versions."""
    current = UpsertTable(spark, f"{work_dir}/current", SERVICE_REQUESTS)
    aggregate = RetractingAggregate(spark, f"{work_dir}/{name}", keys, contribution, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        aggregate.apply(current, batch, batch_id)
        maybe_compact(current, batch_id)

    query = run_batches(
        feed_stream(spark, source, max_files_per_trigger), apply, f"{work_dir}/_checkpoints/{name}", processing_time
    )
    return query, aggregate.read


def start_urgent_alerts(spark: SparkSession, source: str, work_dir: str,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, Reader]:
    """Alert once per request the first time any version of it is rated urgent.

    The alert table keeps, per request, its urgent version with the smallest
    ``updated_at``, so a late earlier version moves the alert time back but
    never withdraws or repeats the alert.  New alerts of each micro-batch are
    also written to ``<work_dir>/raised/batch=<id>``.
    """
    kept = StructType([SERVICE_REQUESTS[c] for c in ("request_id", "updated_at", "location_id")])
    alerts = UpsertTable(spark, f"{work_dir}/alerts", kept, newest=False)

    def apply(batch: DataFrame, batch_id: int) -> None:
        urgent = batch.where(urgency_level(F.col("urgency_raw")) == rules.URGENT)
        later, first = changed_rows(alerts, urgent, batch_id)
        raised = first.join(later, "request_id", "left_anti")
        raised.select("request_id", F.col("updated_at").alias("first_urgent_at"), "location_id").write.mode(
            "overwrite"
        ).parquet(f"{work_dir}/raised/batch={batch_id}")
        maybe_compact(alerts, batch_id)

    query = run_batches(
        feed_stream(spark, source, max_files_per_trigger), apply, f"{work_dir}/_checkpoints/alerts", processing_time
    )

    def read() -> DataFrame:
        return alerts.read().select("request_id", F.col("updated_at").alias("first_urgent_at"), "location_id")

    return query, read


_CLEAN_VERSIONED = CLEAN_COLUMNS + ["updated_at", "_present"]


def start_snapshot_refresh(spark: SparkSession, source: str, t: Tables, work_dir: str,
                           processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, Reader]:
    """Refresh the cleaned request table on a timer from newly arrived feed rows only.

    Each micro-batch cleans just the requests whose current version changed
    and upserts them into a cleaned table keyed by request id; a request whose
    new version loses a required lookup is upserted as absent, so it leaves
    the cleaned table.
    """
    current = UpsertTable(spark, f"{work_dir}/current", SERVICE_REQUESTS)
    probe = clean(wide_requests(current.read().limit(0), t))
    cleaned_schema = probe.withColumn("updated_at", F.lit(None).cast("timestamp_ntz")).withColumn(
        "_present", F.lit(True)
    ).select(*_CLEAN_VERSIONED).schema
    cleaned = UpsertTable(spark, f"{work_dir}/cleaned", cleaned_schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _, new = changed_rows(current, batch, batch_id)
        kept = clean(wide_requests(new, t, keep=["updated_at"]), keep=["updated_at"]).withColumn("_present", F.lit(True))
        dropped = new.select("request_id", "updated_at").join(kept.select("request_id"), "request_id", "left_anti")
        gone = dropped.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in cleaned_schema.fields
              if f.name not in ("request_id", "updated_at", "_present")],
            "request_id", "updated_at", F.lit(False).alias("_present"),
        )
        cleaned.merge(kept.select(*_CLEAN_VERSIONED).unionByName(gone.select(*_CLEAN_VERSIONED)), batch_id, unique=True)
        maybe_compact(cleaned, batch_id)
        maybe_compact(current, batch_id)

    query = run_batches(
        feed_stream(spark, source, max_files_per_trigger), apply, f"{work_dir}/_checkpoints/cleaned", processing_time
    )

    def read() -> DataFrame:
        return cleaned.read().where(F.col("_present")).select(*CLEAN_COLUMNS)

    return query, read


def _finish(started: tuple[StreamingQuery, Reader]) -> DataFrame:
    query, read = started
    query.awaitTermination()
    return read()


def stream_request_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current-request table kept by streaming the whole feed."""
    work = _work(spark, work_dir, "stream_request_changes")
    return _finish(start_request_changes(spark, table_path(tables_dir, "service_requests"), work))


def stream_monthly_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly requests and spend over all current requests, kept by streaming the feed."""
    t = read_tables(spark, tables_dir)
    work = _work(spark, work_dir, "stream_monthly_history")
    result = _finish(start_retracting(
        spark, table_path(tables_dir, "service_requests"), t, work, "monthly",
        ["month_start", "month_label"], _monthly_contribution(t),
        "month_start date, month_label string, requests bigint, spend decimal(29,4)",
    ))
    return result.select("month_start", "month_label", "requests", "spend")


def stream_provider_spend(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Requests and spend per outside provider over all current requests, kept by streaming the feed."""
    t = read_tables(spark, tables_dir)
    work = _work(spark, work_dir, "stream_provider_spend")
    return _finish(start_retracting(
        spark, table_path(tables_dir, "service_requests"), t, work, "providers",
        ["provider"], _provider_contribution(t), "provider string, requests bigint, spend decimal(29,4)",
    ))


def stream_urgent_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """One alert per request ever rated urgent, with the time of its first urgent version."""
    work = _work(spark, work_dir, "stream_urgent_alerts")
    return _finish(start_urgent_alerts(spark, table_path(tables_dir, "service_requests"), work))


def stream_snapshot_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The cleaned request table, refreshed incrementally from the streamed feed."""
    t = read_tables(spark, tables_dir)
    work = _work(spark, work_dir, "stream_snapshot_refresh")
    return _finish(start_snapshot_refresh(spark, table_path(tables_dir, "service_requests"), t, work))
