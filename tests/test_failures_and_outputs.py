"""Model replies, model calls, report and quarantine files, and approximate answers against exact ones."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from servicelens.operators import failures, prompts, report
from servicelens.operators.quality import write_quarantine
from servicelens.plans import diagnosis, history
from servicelens.plans.dashboard import view_of
from servicelens.sources.tables import read_tables

T0 = dt.datetime(2025, 1, 1)


def replies(spark, texts):
    rows = [(i, T0, t, None if t is not None else "503 no response") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "batch_id bigint, called_at timestamp_ntz, reply string, error string")


# Replies below are made up for the test: fenced, prose-wrapped, truncated and inconsistent answers.
GOOD = '{"Categorías":{"Frenos":2,"Llantas":1},"Asignaciones":{"Frenos":[7,3],"Llantas":[5]}}'




def test_parse_replies_cases(spark):
    texts = [GOOD, "```json\n" + GOOD + "\n```", "Aquí está: " + GOOD, GOOD[:-5], GOOD + " gracias",
             '{"Categorías":{"A":5}}', None, "[1, 2]", '{"Categorías": [], "Asignaciones": {"A": "x"}}']
    got = {r.batch_id: r for r in failures.parse_replies(replies(spark, texts)).collect()}
    assert [got[i].ok for i in range(len(texts))] == [True, True, False, False, False, True, False, False, True]
    assert (got[0].n_categories, got[0].n_assigned, got[0].problem) == (2, 3, None)
    assert got[2].problem == "invalid_json" and got[6].problem == "503 no response"
    assert (got[5].n_categories, got[5].n_assigned) == (1, None)
    assert (got[8].n_categories, got[8].n_assigned) == (None, 0)


def test_counts_assignments_and_checks(spark):
    texts = [GOOD, '{"Categorías":{"Frenos":5,"Motor":"2","Luces":1.5},"Asignaciones":{"Frenos":[8,"9","9",99,"x",null]}}',
             '{"Categorías":{"Motor":4}}']
    df = replies(spark, texts)
    counts = {r.category: (r.cases, r.batches) for r in failures.failure_counts(df).collect()}
    assert counts == {"Frenos": (7, 2), "Llantas": (1, 1), "Motor": (4, 2), "Luces": (0, 1)}
    rows = sorted((r.batch_id, r.category, r.pos, r.request_id) for r in failures.failure_assignments(df).collect())
    assert rows == [(0, "Frenos", 0, 7), (0, "Frenos", 1, 3), (0, "Llantas", 0, 5),
                    (1, "Frenos", 0, 8), (1, "Frenos", 1, 9), (1, "Frenos", 2, 9), (1, "Frenos", 3, 99),
                    (1, "Frenos", 4, None), (1, "Frenos", 5, None)]
    checks = {(r.batch_id, r.category): (r.claimed, r.listed, r.distinct_ids, r.agrees)
              for r in failures.failure_count_check(df).collect()}
    assert checks[(0, "Frenos")] == (2, 2, 2, True)
    assert checks[(1, "Frenos")] == (5, 6, 3, False)
    assert checks[(1, "Motor")] == (None, 0, 0, False)
    assert checks[(2, "Motor")] == (4, 0, 0, False)


def test_latest_parsing_reply_is_chosen(spark):
    rows = [(1, T0, GOOD, None), (1, T0 + dt.timedelta(hours=1), '{"Categorías":{"Motor":1}}', None),
            (1, T0 + dt.timedelta(hours=2), "not json", None), (2, T0, None, "429 quota")]
    df = spark.createDataFrame(rows, "batch_id bigint, called_at timestamp_ntz, reply string, error string")
    assert {r.category: r.cases for r in failures.failure_counts(df).collect()} == {"Motor": 1}


def test_drilldown_keeps_list_order_and_repeats(spark):
    df = replies(spark, ['{"Categorías":{"Frenos":3},"Asignaciones":{"Frenos":[7,3,7,42]}}'])
    clean = spark.createDataFrame([(3, "m3", "d3", T0), (7, "m7", "d7", T0)],
                                  "request_id bigint, machine string, description string, registered_at timestamp_ntz")
    got = failures.failure_drilldown(failures.failure_assignments(df), clean, "Frenos").orderBy("batch_id", "pos")
    assert [(r.pos, r.request_id) for r in got.collect()] == [(0, 7), (1, 3), (2, 7)]
    assert failures.failure_drilldown(failures.failure_assignments(df), clean, "Nada").count() == 0


def test_pack_prompts_and_model_calls(spark):
    rows = [(31, "motor\nsin fuerza"), (30, None), (5, "llanta")]
    df = spark.createDataFrame(rows, "request_id bigint, description string")
    packed = {r.batch_id: (r.reports, r.n_reports) for r in prompts.pack_prompts(df).collect()}
    assert packed == {1: ("ID:30 - None | ID:31 - motor\nsin fuerza | ", 2), 0: ("ID:5 - llanta | ", 1)}

    def model(prompt: str) -> str:  # a stand-in model made up for the test
        if "llanta" in prompt:
            raise RuntimeError("quota exceeded")
        return json.dumps({"Categorías": {"Motor": 1}, "Asignaciones": {"Motor": [31]}})

    calls = {r.batch_id: r for r in prompts.classify_batches(prompts.pack_prompts(df), model).collect()}
    assert calls[1].error is None and json.loads(calls[1].reply)["Asignaciones"] == {"Motor": [31]}
    assert calls[0].reply is None and "quota exceeded" in calls[0].error


def test_prompts_shuffle_plain_rows(spark):
    # Request 31 comes twice; its texts are in the order of their entries, in which a line break sorts before the end of the other.
    rows = [(31, "motor"), (31, "motor\n"), (None, "no id"), (2, ""), (1, None)]
    packed = prompts.pack_prompts(spark.createDataFrame(rows, "request_id bigint, description string"))
    found = {r.batch_id: (r.reports, r.n_reports) for r in packed.collect()}
    assert found == {0: ("ID:1 - None | ID:2 -  | ", 2), 1: ("ID:31 - motor\n | ID:31 - motor | ", 2), None: ("", 1)}
    plan = packed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # Lists of entries take more room than the rows that they are made of.
    assert plan.count("Exchange") == 1 and "collect_list" not in plan.split("Exchange")[1]


def test_diagnosis_stores_replies_once(spark, sf0001, scratch_dir):
    seen = []

    def model(prompt: str) -> str:  # a stand-in model made up for the test
        ids = [int(x.split(" - ")[0]) for x in prompt.split("ID:")[1:]]
        seen.append(len(ids))
        return json.dumps({"Categorías": {"Todo": len(ids)}, "Asignaciones": {"Todo": ids}})

    steps = diagnosis.diagnose(spark, sf0001, model, f"{scratch_dir}/replies")
    drill = steps["drilldown"].collect()
    latest = {r.request_id for r in steps["latest"].collect()}
    assert len(latest) == 30 and {r.request_id for r in drill} == latest
    assert steps["counts"].first().cases == 30
    assert steps["checks"].first().ok


def test_report_round_trip_keeps_text_exactly(spark, sf0001, scratch_dir):
    view = view_of(read_tables(spark, sf0001))
    path = f"{scratch_dir}/report"
    assert report.write_report(view, path)
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    expected = report.export_report(view, keep_year=True)
    cols = [h for _, h in report.REPORT_COLUMNS]
    # CSV has one spelling for null and empty text, so both read back as null.
    def rows(df):
        return sorted(tuple(v if v != "" else None for v in r) for r in df.select(*[F.col(f"`{c}`") for c in cols]).collect())

    got, want = rows(back), rows(expected)
    assert got == want
    assert not report.write_report(view.limit(0), f"{scratch_dir}/empty")


def test_quarantine_is_written_by_problem(spark, sf0001, scratch_dir):
    problems = history.validate_requests(spark, sf0001)
    write_quarantine(problems, f"{scratch_dir}/quarantine")
    back = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert back.count() == problems.count() > 0


def test_approximate_answers_are_within_their_bounds(spark, sf001):
    from servicelens.operators.clean import clean_requests, with_normalised

    t = read_tables(spark, sf001)
    clean = clean_requests(t)
    exact_machines = {r[0]: r[1] for r in clean.where("machine is not null and month_start is not null")
                      .groupBy("month_start").agg(F.count_distinct("machine")).collect()}
    for r in history.approx_distinct_machines_by_month(spark, sf001).collect():
        assert abs(r.machines - exact_machines[r.month_start]) <= 0.05 * exact_machines[r.month_start]

    for r in history.approx_repair_days_quantiles(spark, sf001).collect():
        values = sorted(x[0] for x in clean.where(F.col("asset_class") == r.asset_class)
                        .where("repair_days is not null").select("repair_days").collect())
        assert r.repaired == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * len(values)

    norm = with_normalised(clean, t.provider_aliases)
    from servicelens.functions import rules

    external = norm.where(~F.col("provider").isin(list(rules.EXCLUDED_PROVIDERS)))
    n = external.count()
    exact = {r[0]: r[1] for r in external.groupBy("provider").count().collect()}
    got = {r.provider: r.requests for r in history.approx_top_providers(spark, sf001).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.005 * n for p, c in got.items())
