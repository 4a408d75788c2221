"""Command line: run one job over a folder of tables, then show or write its result.

    python -m servicelens list
    python -m servicelens monthly_history /data/maintenance
    python -m servicelens top_machines /data/maintenance --years 2023 2024 --classes Otros
    python -m servicelens validate_requests /data/maintenance --out /data/quarantine --format parquet
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators.facets import Selection
from servicelens.plans import changes, dashboard, diagnosis, history
from servicelens.session import build_session
from servicelens.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every public job function: module-level functions taking (spark, tables_dir)."""
    found: dict[str, Job] = {}
    for module in (dashboard, history, diagnosis, changes, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_optional:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="servicelens", description="Run a maintenance-analytics job.")
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--years", nargs="+", type=int, help="only requests registered in these years")
    parser.add_argument("--months", nargs="+", help="only these month labels, such as Ene-24")
    parser.add_argument("--classes", nargs="+", help="only these asset classes; default: all but 'Otros'")
    parser.add_argument("--locations", nargs="+", help="only these locations")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=50, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, such as local[8]; default: the environment's")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in jobs.items():
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; run 'list' for the names")
    chosen = {"years": args.years, "month_labels": args.months, "asset_classes": args.classes, "locations": args.locations}
    chosen = {facet: values for facet, values in chosen.items() if values}
    if chosen and "selection" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} takes no years, months, classes or locations")
    options = {"selection": Selection(**chosen)} if chosen else {}
    result = jobs[args.job](build_session(args.master), args.tables_dir, **options)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
