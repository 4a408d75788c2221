"""Connected components against union-find on small graphs."""

from __future__ import annotations

import random

import pytest

from servicelens.operators.components import connected_components


def _expected(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = sorted((find(a), find(b)))
            parent[rb] = ra
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(150)],
    [(0, i) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5), (None, 3), (7, None)],
    [tuple(random.Random(7).sample(range(300), 2)) for _ in range(1)]
    + [tuple(random.Random(i).sample(range(200), 2)) for i in range(120)],
], ids=["chain", "star", "random"])
def test_components_match_union_find(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(df).collect()
    assert {r.node: r.component for r in rows} == _expected(links)
    assert len(rows) == len({r.node for r in rows})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
