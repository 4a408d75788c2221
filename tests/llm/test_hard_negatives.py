"""Hard negatives against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicelens.llm import hard_negatives


def _all_pairs(rows, anchors):
    whole = {i: np.floor(np.array(v) * 256).astype(np.int64) for i, _, v in rows}
    found = set()
    for a, label, _ in rows:
        if a not in anchors:
            continue
        scores = sorted((-int(whole[a] @ whole[i]), i, other == label) for i, other, _ in rows if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            fit = [(i, -n) for n, i, same in scores if not same and -80 * p <= -100 * n <= -100 * p][:5]
            found |= {(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 40, "block_rows": 30, "anchor_rows": 7, "sample_rows": 50}])
def test_same_as_all_pairs(spark, sizes):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 8))
    data = np.round(centres[rng.integers(0, 9, 600)] + rng.normal(size=(600, 8)) * 0.4, 2) * 0.3
    data[100:250] = data[100]  # many equal vectors, so ties
    data[300] = 0
    rows = [(i * 3 - 50, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(data)]
    odd = [(5001, None, rows[0][2]), (5002, 1, None), (5003, 1, [float("nan")] * 8), (5004, 1, [None] * 8), (5005, 1, [1.0]),
           (None, 1, rows[0][2]), (5006, 1, [float("inf")] * 8), (5007, 1, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("x"))
    rows = [(r.vec_id, r.label, r.embedding) for r in df.limit(600).collect()]
    found = hard_negatives.mine(df, F.col("vec_id") % 5 == 0, **sizes).collect()
    expected = _all_pairs(rows, {i for i, _, _ in rows if i % 5 == 0})
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_members_stop_before_the_end_of_the_list():
    rng = np.random.default_rng(7)
    vectors = np.floor(np.repeat(rng.normal(size=(20, 16)), 500, axis=0) * 256 + rng.normal(size=(10_000, 16)) * 20)
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and at.ndim == 1:
                seen.append(len(at))
            return super().__getitem__(at)

    rows = hard_negatives.Rows(np.arange(10_000), np.zeros(10_000, np.int64), vectors.view(Counted))
    own = hard_negatives.Rows(np.arange(3), np.zeros(3, np.int64), vectors[:3])
    wishes = hard_negatives.Wishes(np.full((3, 1), -np.inf), np.full((3, 1), np.inf), True, 5)
    centres = hard_negatives.fit_centres(vectors, 20)
    clusters = np.argmin(hard_negatives._angles(own.vectors, centres), axis=1)
    place, _, ids, scores, _ = hard_negatives.walk(own, wishes, clusters, centres, rows)
    for a in range(3):
        products = vectors @ vectors[a]
        products[a] = -np.inf
        assert sorted(scores[place == a]) == sorted(np.sort(products)[-5:])
    assert sum(seen) < 8_000


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.9]), (4, 2, [0.1])], "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 65536, 58880)]
    assert hard_negatives.mine(df, F.lit(False)).count() == 0
    assert hard_negatives.mine(df.where("vec_id > 9"), F.lit(True)).count() == 0
