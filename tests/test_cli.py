"""The command line runs a job and writes its result."""

from __future__ import annotations

import collections

import pytest

from servicelens.cli import available_jobs, main
from servicelens.plans import dashboard


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"monthly_history", "validate_requests", "stream_monthly_history"} <= set(jobs)
    assert "diagnose" not in jobs


def test_job_result_is_written(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/kpis"
    assert main(["dashboard_kpis", sf0001, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1


def test_job_takes_a_selection(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/machines"
    assert main(["top_machines", sf0001, "--years", "2023", "2024", "--classes", "Otros", "--out", out]) == 0
    rows = [r for r in dashboard.clean_requests(spark, sf0001).collect()
            if r.year in (2023, 2024) and r.asset_class == "Otros" and None not in (r.location, r.month_label, r.machine)]
    counts = collections.Counter(r.machine for r in rows)
    best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    assert best and [(r.machine, r.requests) for r in spark.read.parquet(out).orderBy("rank").collect()] == best
    with pytest.raises(SystemExit):
        main(["wide_requests", sf0001, "--years", "2024"])
