"""Machine downtime and similar repairs on small built tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from servicelens.operators.downtime import machine_downtime
from servicelens.operators.sequences import previous_request
from servicelens.operators.similar import similar_repairs


def _downtime(spark, rows):
    current = spark.createDataFrame(rows, "machine_id long, serviced_at string, delivered_at string")
    machines = spark.createDataFrame([(1,), (2,)], "machine_id long")
    return {(r.machine_id, r.month_start): (r.repairs, r.down_seconds, r.down_pct)
            for r in machine_downtime(current, machines).collect()}


def test_overlapping_repairs_count_once_and_months_split(spark):
    found = _downtime(spark, [
        (1, "30/01/2024 12:00:00", "02/02/2024 00:00:00"),
        (1, "31/01/2024 00:00:00", "31/01/2024 06:00:00"),  # inside the first
        (1, "01/02/2024 12:00:00", "02/02/2024 12:00:00"),  # overlaps its end
        (2, "01/03/2024", "01/04/2024"),  # a whole month and nothing of the next
        (2, "05/03/2024", "05/03/2024"),
        (2, "06/03/2024", "sin fecha"),
        (3, "01/03/2024", "02/03/2024"),  # no such machine
        (None, "01/03/2024", "02/03/2024"),
    ])
    assert set(found) == {(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 2, 1)), (2, dt.date(2024, 3, 1))}
    assert found[1, dt.date(2024, 1, 1)][:2] == (2, 36 * 3600)
    assert found[1, dt.date(2024, 2, 1)][:2] == (2, 36 * 3600)
    assert found[2, dt.date(2024, 3, 1)] == (1, 31 * 86400, 100.0)


def test_no_repairs_give_no_rows(spark):
    assert _downtime(spark, []) == {}


def _similar(spark, rows):
    schema = "request_id long, description string, delivered_at timestamp_ntz, repair_days long, cost decimal(19,4)"
    done = dt.datetime(2024, 1, 1)
    table = spark.createDataFrame([(i, text, done if closed else None, i, None) for i, text, closed in rows], schema)
    found = {}
    for r in similar_repairs(table).orderBy("request_id", "rank").collect():
        assert r.repair_days == r.similar_id
        found.setdefault(r.request_id, []).append((r.rank, r.similar_id, round(r.similarity, 9)))
    return found


def test_case_accents_order_and_repeats_do_not_matter(spark):
    found = _similar(spark, [
        (1, "Fuga de ACEITE, fuga", False), (2, "aceité de fuga", False), (3, None, False), (4, " -- ", False),
        (5, "nada igual", False), (6, "de fuga aceite", True), (7, "fuga", True), (8, "", True), (9, None, True),
    ])
    assert found == {1: [(1, 6, 1.0), (2, 7, round(1 / 3, 9))], 2: [(1, 6, 1.0), (2, 7, round(1 / 3, 9))]}


@pytest.mark.parametrize("vocabulary", [6, 40])
def test_finds_the_best_of_all_pairs(spark, vocabulary):
    draw = random.Random(vocabulary)
    rows = [(i, " ".join(f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(draw.randint(1, 12))), i % 3 > 0)
            for i in range(240)]
    sets = {i: set(text.split()) for i, text, _ in rows}
    expected = {}
    for i, _, closed in rows:
        if not closed:
            scored = sorted(((len(sets[i] & sets[j]) / len(sets[i] | sets[j]), j) for j, _, c in rows if c), reverse=True)
            best = [(rank, j, round(s, 9)) for rank, (s, j) in enumerate(scored[:5], 1) if s > 0]
            if best:
                expected[i] = best
    assert _similar(spark, rows) == expected


def test_repair_quantiles_read_each_date_once_per_row(spark, sf0001):
    from servicelens.plans.history import approx_repair_days_quantiles

    plan = approx_repair_days_quantiles(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2


def test_previous_request_shuffles_every_request_once(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 2, None]), rng.choice([None, *(dt.datetime(2024, 1, d, h) for d in (1, 2, 9) for h in (0, 5))])) for i in range(60)]
    rows += rows[:9]
    found = previous_request(spark.createDataFrame(rows, "request_id long, machine_id long, at timestamp_ntz").select(
        "request_id", "machine_id", F.col("at").alias("registered_at")))
    expected, last = [], {}
    for i, machine, at in sorted(rows, key=lambda r: (r[2] or dt.datetime.min, r[0])):
        before = last.get(machine)
        # Requests of no machine follow one another only within a day, undated ones only each other.
        follows = before and (before[1] and at and before[1].date() == at.date() or before[1] is at is None or machine and at)
        expected.append((i, machine, at, *(before if follows else (None, None))))
        last[machine] = (i, at)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # By machine and day; then the first of each day by machine.
    assert plan.count("+- Exchange hashpartitioning") == 2
