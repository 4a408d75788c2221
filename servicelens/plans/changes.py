"""Jobs that keep state between runs: the upserted current-request table and the cleaned snapshot."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators.clean import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_requests
from servicelens.session import job_dir, shared_dir
from servicelens.sources import storage
from servicelens.sources.schemas import SCHEMAS, SERVICE_REQUESTS
from servicelens.sources.snapshot import DEFAULT_TTL_SECONDS, Snapshot
from servicelens.sources.tables import read_table, read_tables, table_path
from servicelens.sources.upsert import UpsertTable
from servicelens.streaming.feed import maybe_compact


def upsert_feed(spark: SparkSession, feed: DataFrame, table_root: str) -> UpsertTable:
    """Upsert the feed into the table at ``table_root``, which is compacted after every twentieth run."""
    table = UpsertTable(spark, table_root, SERVICE_REQUESTS)
    maybe_compact(table, table.merge(feed))
    return table


def merge_request_changes(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The current-request table after upserting the whole change feed into it."""
    root = table_root or job_dir(spark, "merge_request_changes")
    feed = read_table(spark, tables_dir, "service_requests")
    return upsert_feed(spark, feed, root).read()


def request_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None,
                     ttl_seconds: float = DEFAULT_TTL_SECONDS) -> DataFrame:
    """The cleaned request table from a year-partitioned snapshot reused for ``ttl_seconds``.

    Without ``root`` the snapshot lives under the shared folder, in a place
    derived from ``tables_dir`` so that different sources never share one.
    """
    if root is None:
        digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
        root = f"{shared_dir(spark)}/servicelens/request_snapshot/{digest}"
    snap = Snapshot(spark, root, lambda: clean_requests(read_tables(spark, tables_dir)), CLEAN_COLUMNS,
                    schema=CLEAN_SCHEMA, ttl_seconds=ttl_seconds)
    return snap.get()


def cleaned_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned request table of the sources as they are now, stored by year.

    The first job that asks for it reads and cleans the change feed once; all others read the years that they need
    from there, until a source file changes.
    """
    files = [storage.signature(spark, table_path(tables_dir, name)) for name in SCHEMAS]
    digest = hashlib.sha1(repr((tables_dir.rstrip("/"), files)).encode()).hexdigest()[:16]
    snap = Snapshot(spark, f"{shared_dir(spark)}/servicelens/cleaned/{digest}",
                    lambda: clean_requests(read_tables(spark, tables_dir)), CLEAN_COLUMNS, schema=CLEAN_SCHEMA,
                    ttl_seconds=float("inf"))
    return snap.get()
