"""Stateful jobs: upserts in any order, streams that restart, and the snapshot's lifetime."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from servicelens.plans import changes
from servicelens.plans.reference import reference_sql
from servicelens.sources.schemas import SERVICE_REQUESTS
from servicelens.sources.upsert import UpsertTable, changed_rows
from servicelens.streaming import jobs
from servicelens.streaming.jobs import start_request_changes
from tests.compare import assert_same_rows


def test_upserts_in_any_order_and_repeated_give_one_table(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/service_requests.parquet")
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=7)
    table = UpsertTable(spark, f"{scratch_dir}/t", SERVICE_REQUESTS)
    numbers = [table.merge(p) for p in reversed(parts)]
    table.merge(parts[2], batch=numbers[0])  # re-running a batch replaces it with the same rows
    table.compact()
    table.merge(parts[1])  # a batch applied twice after compaction changes nothing either
    assert_same_rows(table.read(), sf001, reference_sql("current_requests"))


def _split_feed(src: str, out_dir: str, pieces: int) -> list[str]:
    tbl = pq.read_table(src)
    n = tbl.num_rows
    paths = []
    for i in range(pieces):
        part = tbl.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        path = os.path.join(out_dir, f"part-{i}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_stream_restart_resumes_without_loss_or_duplication(spark, sf001, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(feed_dir)
    os.makedirs(staging)
    files = _split_feed(f"{sf001}/service_requests.parquet", staging, 4)
    for f in files[:2]:
        os.rename(f, os.path.join(feed_dir, os.path.basename(f)))
    work = os.path.join(scratch_dir, "work")
    q, _ = start_request_changes(spark, feed_dir, work, max_files_per_trigger=1)
    q.awaitTermination()
    for f in files[2:]:
        os.rename(f, os.path.join(feed_dir, os.path.basename(f)))
    q, read = start_request_changes(spark, feed_dir, work, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same_rows(read(), sf001, reference_sql("current_requests"))


def test_snapshot_reuses_within_lifetime_and_rebuilds_after(spark, sf0001, scratch_dir):
    from servicelens.sources.snapshot import Snapshot

    now = [1_000_000.0]
    builds = []

    def build():
        builds.append(now[0])
        return spark.read.parquet(f"{sf0001}/locations.parquet").selectExpr(
            "location_id", "name", "cast(location_id % 3 as int) as year")

    snap = Snapshot(spark, f"{scratch_dir}/snap", build, ["location_id", "name", "year"], clock=lambda: now[0])
    first = snap.current()
    old_rows = snap.read_build(first)
    now[0] += 599
    assert snap.current() == first and len(builds) == 1
    now[0] += 2
    second = snap.current()
    assert second != first and len(builds) == 2
    assert old_rows.count() == snap.read_build(second).count() == 40
    assert sorted(snap.builds()) == [first, second]


def _write_one_file(df, staging: str, target: str) -> None:
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet"))
    os.rename(os.path.join(staging, part), target)


def test_snapshot_refresh_drops_a_request_whose_new_version_loses_a_lookup(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from servicelens.operators.clean import clean_requests
    from servicelens.operators.current import current_requests
    from servicelens.sources.tables import read_tables

    t = read_tables(spark, sf0001)
    kept = clean_requests(t).select("request_id").orderBy("request_id").limit(2)
    rows = current_requests(t.service_requests).join(kept, "request_id").select(*t.service_requests.columns)
    ids = sorted(r.request_id for r in rows.collect())
    # A newer version made up for the test: the second request moves to a location that does not
    # exist, so it must leave the cleaned table.
    newer = (rows.where(F.col("request_id") == ids[1])
             .withColumn("location_id", F.lit(-1).cast("bigint"))
             .withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY")))
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    _write_one_file(rows, os.path.join(scratch_dir, "s1"), os.path.join(feed_dir, "a.parquet"))
    work = os.path.join(scratch_dir, "work")
    q, read = jobs.start_snapshot_refresh(spark, feed_dir, t, work)
    q.awaitTermination()
    assert sorted(r.request_id for r in read().collect()) == ids
    _write_one_file(newer, os.path.join(scratch_dir, "s2"), os.path.join(feed_dir, "b.parquet"))
    q, read = jobs.start_snapshot_refresh(spark, feed_dir, t, work)
    q.awaitTermination()
    assert sorted(r.request_id for r in read().collect()) == ids[:1]


def test_monthly_stream_retracts_moved_requests_and_ignores_late_old_versions(spark, sf0001, scratch_dir):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from servicelens.operators.clean import clean_requests
    from servicelens.operators.current import current_requests
    from servicelens.sources.tables import read_tables

    t = read_tables(spark, sf0001)
    kept = clean_requests(t).select("request_id").orderBy("request_id").limit(1)
    row = current_requests(t.service_requests).join(kept, "request_id").select(*t.service_requests.columns)
    # Versions made up for the test from one real request: registered in January at cost 10, then
    # corrected to February at cost 25; the January version arrives again, late, after the correction.
    jan = (row.withColumn("registered_at", F.lit(dt.datetime(2030, 1, 15, 8, 0)))
           .withColumn("cost", F.lit("10")).withColumn("updated_at", F.lit(dt.datetime(2030, 1, 15, 9, 0))))
    feb = (row.withColumn("registered_at", F.lit(dt.datetime(2030, 2, 3, 8, 0)))
           .withColumn("cost", F.lit("25")).withColumn("updated_at", F.lit(dt.datetime(2030, 2, 3, 9, 0))))
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    work = os.path.join(scratch_dir, "work")

    def run():
        q, read = jobs.start_retracting(
            spark, feed_dir, t, work, "monthly", ["month_start", "month_label"], jobs._monthly_contribution(t),
            "month_start date, month_label string, requests bigint, spend decimal(29,4)")
        q.awaitTermination()
        return {(r.month_label, r.requests, r.spend) for r in read().collect()}

    _write_one_file(jan, os.path.join(scratch_dir, "s1"), os.path.join(feed_dir, "a.parquet"))
    assert run() == {("Jan-30", 1, Decimal("10.0000"))}
    _write_one_file(feb, os.path.join(scratch_dir, "s2"), os.path.join(feed_dir, "b.parquet"))
    assert run() == {("Feb-30", 1, Decimal("25.0000"))}
    _write_one_file(jan, os.path.join(scratch_dir, "s3"), os.path.join(feed_dir, "c.parquet"))
    assert run() == {("Feb-30", 1, Decimal("25.0000"))}


def test_snapshot_without_rows_keeps_its_columns(spark, sf0001, scratch_dir):
    from servicelens.operators.clean import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_requests
    from servicelens.sources.snapshot import Snapshot
    from servicelens.sources.tables import read_tables

    cleaned = clean_requests(read_tables(spark, sf0001))
    snap = Snapshot(spark, f"{scratch_dir}/snap", lambda: cleaned.where("false"), CLEAN_COLUMNS, schema=CLEAN_SCHEMA)
    rows = snap.get()
    assert rows.count() == 0 and rows.dtypes == cleaned.dtypes


def test_lookup_of_keys_reads_the_compacted_table_and_later_batches(spark, scratch_dir):
    schema = SERVICE_REQUESTS.__class__([SERVICE_REQUESTS[c] for c in ("request_id", "updated_at", "folio")])
    table = UpsertTable(spark, f"{scratch_dir}/t", schema)

    def rows(ids, day, folio):
        return spark.createDataFrame([(i, dt.datetime(2024, 1, day), folio) for i in ids], schema)

    table.merge(rows(range(100), 1, "old"))
    assert table.compact() == 0 and table.compact() == 0
    table.merge(rows([5, 200], 2, "new"))
    keys = spark.createDataFrame([(5,), (7,), (300,)], "request_id long")
    assert sorted((r.request_id, r.folio) for r in table.read(keys=keys).collect()) == [(5, "new"), (7, "old")]
    assert table.read(keys=keys.where("false")).count() == 0
    assert [r.folio for r in table.read(as_of=0, keys=keys.where("request_id = 5")).collect()] == ["old"]


def test_view_jobs_read_only_the_last_year_of_a_snapshot(spark, sf001, scratch_dir):
    from servicelens.plans import dashboard, diagnosis, history

    snapshot = changes.request_snapshot(spark, sf001, f"{scratch_dir}/by_year")
    jobs_of = {
        "default_view": dashboard.default_view, "urgent_requests": dashboard.urgent_requests,
        "external_requests": dashboard.external_requests, "selection_dashboard": dashboard.selection_dashboard,
        "export_report": history.export_report, "report_column_widths": history.report_column_widths,
        "latest_requests": diagnosis.latest_requests,
    }
    for name, job in jobs_of.items():
        assert_same_rows(job(spark, sf001, cleaned=snapshot), sf001, reference_sql(name))
    view = dashboard.default_view(spark, sf001, cleaned=snapshot)
    assert not any("service_requests" in f for f in view.inputFiles())
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_late_batches_are_read_after_a_compaction(spark, scratch_dir):
    from pyspark.sql import functions as F

    schema = "request_id long, folio string, updated_at long"
    table = UpsertTable(spark, f"{scratch_dir}/t", spark.createDataFrame([], schema).schema)

    def batch(number, *rows):
        table.merge(spark.createDataFrame(rows, schema), number)

    batch(5, (1, "five", 5), (2, "five", 5))
    table.compact()
    batch(3, (3, "three", 3), (1, "three", 3), (2, "newest", 9))
    expected = [(1, "five"), (2, "newest"), (3, "three")]
    assert sorted((r.request_id, r.folio) for r in table.read().collect()) == expected
    batch(7, (4, "seven", 7))
    table.compact()
    assert sorted((r.request_id, r.folio) for r in table.read().collect()) == [*expected, (4, "seven")]
    assert table.read(as_of=5).where(F.col("folio") == "seven").isEmpty()


def test_writers_at_the_same_time_take_different_batches(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    schema = "request_id long, updated_at long"
    table = UpsertTable(spark, f"{scratch_dir}/t", spark.createDataFrame([], schema).schema)
    with ThreadPoolExecutor(6) as pool:
        numbers = list(pool.map(lambda i: table.merge(spark.createDataFrame([(i, 1)], schema)), range(6)))
    assert len(set(numbers)) == 6 and table.read().count() == 6


def test_readers_of_an_old_snapshot_share_one_build(spark, scratch_dir):
    import time
    from concurrent.futures import ThreadPoolExecutor

    from servicelens.sources import storage
    from servicelens.sources.snapshot import Snapshot

    builds = []

    def build():
        builds.append(1)
        time.sleep(1)
        if len(builds) == 1:
            raise RuntimeError("made to fail")
        return spark.range(3).selectExpr("id", "1 AS year")

    def reader():
        return Snapshot(spark, f"{scratch_dir}/s", build, ["id", "year"], lease_seconds=3, poll_seconds=0.1)

    with pytest.raises(RuntimeError):
        reader().get()
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda _: reader().get().count(), range(4))) == [3] * 4
    assert len(builds) == 2
    # A builder that was lost leaves a lease that nobody renews.
    storage.create_marker(spark, f"{scratch_dir}/lost/_leases/after=None/0")
    begin = time.time()
    assert Snapshot(spark, f"{scratch_dir}/lost", build, ["id", "year"], lease_seconds=3).get().count() == 3
    assert time.time() - begin > 2


def test_view_jobs_read_the_feed_once(spark, sf0001):
    from servicelens.plans import dashboard

    view = dashboard.default_view(spark, sf0001)
    assert not any("service_requests" in f for f in view.inputFiles())
    assert set(view.inputFiles()) == set(dashboard.default_view(spark, sf0001).inputFiles())


def test_a_snapshot_is_written_without_dealing_out_its_rows(spark, scratch_dir):
    from pathlib import Path

    from servicelens.sources.snapshot import Snapshot

    rows = spark.range(0, 40, 1, 4).selectExpr("id", "2024 AS year")
    assert Snapshot(spark, f"{scratch_dir}/s", lambda: rows, ["id", "year"]).get().count() == 40
    assert len(list(Path(scratch_dir).glob("s/v=*/year=2024/*.parquet"))) == 4


def test_a_batch_is_reduced_to_one_row_per_key_only_once(spark, scratch_dir):
    schema = "request_id long, folio string, updated_at long"
    table = UpsertTable(spark, f"{scratch_dir}/t", spark.createDataFrame([], schema).schema)
    old, new = changed_rows(table, spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], schema), 0)
    assert old.isEmpty() and sorted(r.folio for r in new.collect()) == ["b", "c"]
    for rows in (new, table.read()):
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    for _ in range(2):  # a repeated batch gives the same
        old, new = changed_rows(table, spark.createDataFrame([(1, "late", 1), (2, "d", 2), (3, "e", 1)], schema), 1)
        assert [r.folio for r in old.collect()] == ["c"] and sorted(r.folio for r in new.collect()) == ["d", "e"]
    assert sorted(r.folio for r in table.read().collect()) == ["b", "d", "e"]
