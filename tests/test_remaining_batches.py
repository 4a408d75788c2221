"""Classifying the rest of a history: only unanswered batches are asked about, and stopped runs are resumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from servicelens.operators import prompts

GOOD = '{"Categorías": {"Motor": 1}, "Asignaciones": {"Motor": [1]}}'


def _called(spark, path):
    return sorted(r.batch_id for r in prompts.stored_replies(spark, path).collect())


def test_only_batches_without_a_usable_reply_are_asked(spark, scratch_dir):
    packed = spark.createDataFrame([(i, f"ID:{i} - bomba | ", 1) for i in range(8)], "batch_id long, reports string, n_reports long")
    at = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    # Made-up replies: answered, failed, unreadable, answered and then failed, answered twice, and one of no batch.
    earlier = spark.createDataFrame(
        [(0, at[0], GOOD, None), (1, at[0], None, "Timeout"), (2, at[0], "sorry", None), (3, at[0], GOOD, None), (3, at[1], None, "x"),
         (4, at[2], f"```json{GOOD}```", None), (4, at[1], GOOD, None), (99, at[0], GOOD, None)], prompts.REPLY_SCHEMA)

    def model(text):
        if "ID:5" in text:
            raise TimeoutError("no answer")
        return "unreadable" if "ID:6" in text else GOOD + " "

    path = f"{scratch_dir}/replies"
    rows = {r.batch_id: r for r in prompts.classify_remaining(packed, earlier, model, path, calls_per_commit=2).collect()}
    assert {i for i, r in rows.items() if r.called} == {1, 2, 5, 6, 7} and set(rows) == set(range(8))
    assert [rows[i].stored_calls for i in range(8)] == [1, 1, 1, 2, 2, 0, 0, 0]
    assert rows[4].reply == f"```json{GOOD}```" and rows[3].reply == GOOD and rows[1].reply == GOOD + " "
    assert rows[5].reply is None and rows[6].reply == "unreadable"
    assert _called(spark, path) == [1, 2, 5, 6, 7]
    again = prompts.classify_remaining(packed, earlier, lambda text: GOOD, path).where("called").collect()
    assert sorted(r.batch_id for r in again) == [5, 6]
    assert prompts.classify_remaining(packed, earlier, lambda text: GOOD, path).where("called").count() == 0
    assert prompts.classify_remaining(packed.where("false"), earlier, model, path).count() == 0


def test_a_stopped_run_is_resumed(spark, scratch_dir, monkeypatch):
    packed = spark.createDataFrame([(i, "ID:1 - motor | ", 1) for i in range(40)], "batch_id long, reports string, n_reports long")
    none, path = spark.createDataFrame([], prompts.REPLY_SCHEMA), f"{scratch_dir}/replies"
    ask, asked = prompts.classify_batches, []

    def stops(*args):
        asked.append(1)
        if len(asked) == 3:
            raise KeyboardInterrupt
        return ask(*args)

    monkeypatch.setattr(prompts, "classify_batches", stops)
    try:
        prompts.classify_remaining(packed, none, lambda text: GOOD, path, calls_per_commit=10)
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    before = _called(spark, path)
    rest = prompts.classify_remaining(packed, none, lambda text: GOOD, path)
    assert 0 < len(before) < 40 and rest.where("called").count() == 40 - len(before)
    assert _called(spark, path) == list(range(40)) and rest.where(F.col("reply") == GOOD).count() == 40
