"""Failure categories learned from classified requests.  All descriptions are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from servicelens.operators.labelling import label_failures
from servicelens.plans import dashboard, diagnosis
from servicelens.operators.facets import Selection

REQUESTS = [
    (1, "Llanta ponchada"), (2, "  llanta PONCHADA "), (3, "Llanta rota del tractor"), (4, "Fuga de aceite"),
    (5, "Fuga de aceite en el motor"), (6, "ponchada otra llanta"), (7, "aceite: fuga"), (8, None), (9, " \n "),
    (10, "¿?"),
]
LISTED = [(1, "Llantas"), (3, "Llantas"), (4, "Motor"), (5, "Motor"), (5, "Motor"), (None, "Motor"), (99, "Otros")]


def _labels(spark, listed, requests=REQUESTS):
    found = label_failures(spark.createDataFrame(requests, "request_id bigint, description string"),
                           spark.createDataFrame(listed, "request_id bigint, category string"))
    return {r.request_id: (r.listed, r.category) for r in found.collect()}


def test_categories_follow_the_words(spark):
    found = _labels(spark, LISTED)
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7, 10]
    assert {k for k, (listed, _) in found.items() if listed} == {1, 3, 4, 5}
    assert {k for k, (_, category) in found.items() if category == "Llantas"} >= {1, 2, 3, 6}
    assert {k for k, (_, category) in found.items() if category == "Motor"} >= {4, 5, 7}


def test_one_category_and_no_examples(spark):
    assert {category for _, category in _labels(spark, [(1, "Llantas")]).values()} == {"Llantas"}
    assert _labels(spark, [(None, "Motor"), (99, "Motor")]) == {}
    assert _labels(spark, []) == {}
    assert _labels(spark, LISTED, []) == {}


def test_labels_match_at_least_as_many_as_one_category_would(spark, sf001):
    found = diagnosis.label_failures(spark, sf001).cache()
    listed = diagnosis.failure_assignments(spark, sf001).select("request_id", "category").distinct()
    examples = listed.join(found.select("request_id"), "request_id")
    best = examples.groupBy("category").count().agg(F.max("count")).first()[0]
    assert found.join(listed, ["request_id", "category"]).count() >= best
    assert found.count() == found.select("request_id").distinct().count()


@pytest.mark.parametrize("selection", [Selection(years=[]), Selection(locations=[])])
def test_empty_selection_leaves_a_zero_total(spark, sf001, selection):
    rows = dashboard.selection_dashboard(spark, sf001, selection).collect()
    assert [(r.section, r.position, r.requests, r.spend, r.urgent_pct, r.mttr_days) for r in rows] == [
        ("total", 1, 0, 0, 0.0, 0.0)]
