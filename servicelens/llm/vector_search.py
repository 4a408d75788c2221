"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, turned to their principal axes, and rotated so that the signs of the axes lose as little as
possible (iterative quantisation); several such rotations together give a code.  A code is cut into equal substrings, each
with an index of its own.  If two codes differ in at most r bits, then in one of m substrings they differ in at most
r/m bits, so probing every index within that distance finds all codes within r.  These are then ranked by the distance of
the original vectors.

Rotations and radius are fitted on a bounded sample.  All vectors are indexed, in blocks of bounded size; each query
searches every block and keeps the best results overall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART_BITS = 16


@dataclass(frozen=True)
class BinaryCodes:
    """A fitted encoder: the centre, the axes whose signs are a code's bits, and the radius to search."""

    centre: np.ndarray
    axes: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        signs = (vectors - self.centre) @ self.axes > 0
        return np.packbits(signs, axis=1).view(np.uint16)


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: np.ndarray, k: int = 10, rotations: int = 4, rounds: int = 30, reached: float = 0.99,
        seed: int = 42) -> BinaryCodes:
    """Learn codes from sample ``vectors``; the radius reaches the share ``reached`` of the sample's k nearest."""
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    length = -(-size // _PART_BITS) * _PART_BITS  # whole substrings; the bits beyond the axes repeat some of them
    centre = vectors.mean(axis=0)
    centred = vectors - centre
    _, principal = np.linalg.eigh(centred.T @ centred)
    turned = centred @ principal
    axes = []
    for _ in range(rotations):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
            rotation = (left @ right).T
        axes.append((principal @ rotation)[:, np.arange(length) % size])
    codes = BinaryCodes(centre, np.concatenate(axes, axis=1), 0)
    packed = codes.encode(vectors)
    distances = []
    for i in rng.choice(len(vectors), min(len(vectors), 200), replace=False):
        apart = ((vectors - vectors[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        near = np.argsort(apart)[:min(k, len(vectors) - 1)]
        distances.append(np.bitwise_count(packed[near] ^ packed[i]).sum(axis=1))
    return BinaryCodes(centre, codes.axes, int(np.quantile(np.concatenate(distances), reached)) if len(vectors) > 1 else 0)


class BlockIndex:
    """An index for each substring of a block's codes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.parts = codes, []
        for j in range(codes.shape[1]):
            order = np.argsort(codes[:, j], kind="stable")
            values, first = np.unique(codes[order, j], return_index=True)
            self.parts.append((order, values, first, np.diff(np.append(first, len(order)))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        for bits, (order, values, first, count) in zip(code, self.parts):
            near = np.flatnonzero(np.bitwise_count(values ^ bits) <= radius // len(code))
            sizes = count[near]
            steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found[order[np.repeat(first[near], sizes) + steps]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def _search_block(queries: pd.DataFrame, rows: pd.DataFrame, codes: BinaryCodes, k: int) -> pd.DataFrame:
    """The k nearest rows of one block that its indexes find for each query, the query's own id left out."""
    found: list[tuple[int, int, float]] = []
    if len(queries) and len(rows):
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
        index = BlockIndex(codes.encode(vectors))
        asked = np.stack(queries["vector"]).astype(np.float64)
        for query, vector, code in zip(queries["id"].tolist(), asked, codes.encode(asked)):
            radius, bits = codes.radius, _PART_BITS * len(code)
            near = index.within(code, radius)
            near = near[ids[near] != query]
            while len(near) < k and radius < bits:
                radius = min(radius + len(code), bits)
                near = index.within(code, radius)
                near = near[ids[near] != query]
            score = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            for i in np.lexsort((ids[near], score))[:k]:
                found.append((query, int(ids[near[i]]), float(score[i])))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def nearest(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
            sample_rows: int = 10_000, block_rows: int = 20_000, query_rows: int = 5_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows found for each row where ``queries`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.  Rows with an equal id count as
    the query's own and aren't its neighbours.  Rows without an id and vectors that are null, zero, of another length
    than the most frequent one, or hold null or non-finite components take no part.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    vector = F.col(f"`{vector_col}`")
    valid = vectors.where(F.col(f"`{id_col}`").isNotNull() & _usable(vector)).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), vector.cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    valid = valid.where(F.size("vector") == lengths["length"])
    share = min(1.0, sample_rows / lengths["count"])
    sample = valid.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("vector").toArrow()
    if not sample.num_rows:
        sample = valid.limit(sample_rows).select("vector").toArrow()
    codes = fit(np.stack(sample["vector"].to_numpy()), k)
    shared = vectors.sparkSession.sparkContext.broadcast(codes)

    blocks = -(-lengths["count"] // block_rows)
    asked = valid.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    groups = max(1, -(-asked.count() // query_rows))
    block_of = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    rows = valid.select("id", "vector", block_of.alias("block"), _each(groups).alias("group"))
    asking = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "block", _each(blocks))
    found = asking.groupBy("block", "group").cogroup(rows.groupBy("block", "group")).applyInPandas(
        lambda a, b: _search_block(a, b, shared.value, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
