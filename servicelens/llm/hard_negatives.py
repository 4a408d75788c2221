"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives are.

Scores are integer inner products.  Anchors are clustered by direction.  For a cluster, no row can score higher with any
member than its length times the cosine of its angle to the cluster's centre less the widest angle of a member (times the
member's length).  Rows are sorted by this bound once for each cluster, and every member walks the same list until the bound
proves that no later row can matter.

Rows lie in cells around the same centres, in blocks of bounded size.  Each anchor first walks a bounded sample, which
gives scores that its results reach at least, and is then sent only to blocks whose cells can hold as much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.session import checkpointed

_CELLS = 1024  # at most
_MEMBERS = 1_000  # anchors that walk together
_SLACK = 1e-6  # of a bound, for rounding
_FOUND = "anchor_id long, wish int, id long, score double"


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors ** 2).sum(axis=1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_lengths(vectors), 1e-300)[:, None]


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Between each vector and each centre; 0 for a zero vector, whose scores are all the same."""
    angles = np.arccos(np.clip(_directions(vectors) @ centres.T, -1, 1))
    angles[_lengths(vectors) == 0] = 0
    return angles


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8, seed: int = 42) -> np.ndarray:
    """Directions of ``count`` centres, or fewer, by spherical k-means."""
    rng = np.random.default_rng(seed)
    units = np.unique(_directions(vectors[_lengths(vectors) > 0]), axis=0)
    if not len(units):
        return np.eye(1, vectors.shape[1])
    centres = units[rng.choice(len(units), min(count, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(_lengths(sums)[:, None] > 1e-9, _directions(sums), centres)
    return centres


@dataclass
class Rows:
    """Ids, labels and whole-number vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> Rows:
        vectors = table["vector"]
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        return cls(table["id"].to_numpy(), table["label"].to_numpy(),
                   vectors.flatten().to_numpy().reshape(len(table["id"]), -1))


@dataclass
class Wishes:
    """What each anchor looks for: for each wish the ``k`` best scores from ``low`` to ``high``, with its label or others."""

    low: np.ndarray  # (anchors, wishes)
    high: np.ndarray
    same_label: bool
    k: int


def walk(anchors: Rows, wishes: Wishes, clusters: np.ndarray, centres: np.ndarray, rows: Rows) -> tuple[np.ndarray, ...]:
    """Anchor's place, wish, id and score of the best rows, and the least score that would still change each wish."""
    least = wishes.low.copy()
    least[wishes.low > wishes.high] = np.inf
    found = []
    lengths, row_lengths = _lengths(anchors.vectors), _lengths(rows.vectors)
    for cluster in np.unique(clusters):
        centre = centres[cluster:cluster + 1]
        members = np.flatnonzero(clusters == cluster)
        widest = _angles(anchors.vectors[members], centre).max()
        bounds = row_lengths * np.cos(np.maximum(_angles(rows.vectors, centre)[:, 0] - widest, 0)) + _SLACK * row_lengths
        order = np.argsort(-bounds, kind="stable")
        for at in range(0, len(members), _MEMBERS):
            own = members[at:at + _MEMBERS]
            found.append(_walk_together(anchors, wishes, own, lengths, rows, order, bounds, least))
    return *(np.concatenate([f[i] for f in found]) for i in range(4)), least


def _walk_together(anchors: Rows, wishes: Wishes, own: np.ndarray, lengths: np.ndarray, rows: Rows, order: np.ndarray,
                   bounds: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Walk the list ``order`` with the anchors ``own`` and raise their ``least`` scores on the way."""
    count = wishes.low.shape[1]
    wish, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    lo, step = 0, 256
    while lo < len(order):
        active = own[lengths[own] * bounds[order[lo]] >= least[own].min(axis=1)]
        if not len(active):
            break
        part = order[lo:lo + step]
        products = anchors.vectors[active] @ rows.vectors[part].T
        fits = (anchors.labels[active][:, None] == rows.labels[part]) == wishes.same_label
        fits &= anchors.ids[active][:, None] != rows.ids[part]
        new = [(active[a] * count + j, rows.ids[part[r]], products[a, r]) for j in range(count)
               for a, r in [np.nonzero(fits & (products >= least[active, j, None]) & (products <= wishes.high[active, j, None]))]]
        wish, ids, scores = (np.concatenate([old, *more]) for old, more in zip((wish, ids, scores), zip(*new)))
        best = np.lexsort((ids, -scores, wish))
        wish, ids, scores = wish[best], ids[best], scores[best]
        rank = np.arange(len(wish)) - np.searchsorted(wish, wish)
        kept = rank < wishes.k
        wish, ids, scores, rank = wish[kept], ids[kept], scores[kept], rank[kept]
        full = rank == wishes.k - 1
        least[wish[full] // count, wish[full] % count] = scores[full]
        lo, step = lo + step, min(2 * step, 2048)
    return wish // count, wish % count, ids, scores


@dataclass
class Cells:
    """Centres with the widest angle, the greatest length and the number of blocks of the rows around each."""

    centres: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray
    blocks: np.ndarray

    def block_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return (np.cumsum(self.blocks) - self.blocks)[cells] + (spread % self.blocks[cells].astype(np.uint64)).astype(np.int64)

    def may_matter(self, anchors: Rows, least: np.ndarray) -> np.ndarray:
        """Whether each cell may hold a score of ``least`` or more, as (anchors, cells)."""
        apart = np.maximum(_angles(anchors.vectors, self.centres) - self.angles, 0)
        bound = _lengths(anchors.vectors)[:, None] * self.lengths * (np.cos(apart) + _SLACK)
        return (bound >= least[:, None]) & (self.blocks > 0)


def _best_rows(anchors: DataFrame, rows: DataFrame, cells: Cells, sample: Rows, same_label: bool, k: int,
               anchor_rows: int) -> DataFrame:
    """(anchor_id, wish, id, score, rank) of the ``k`` best rows for each wish of each anchor.

    ``anchors`` have id, label, vector, cell, and ``low`` and ``high`` with a score for each wish.
    """
    shared = anchors.sparkSession.sparkContext.broadcast((cells, sample))

    def asked(table: pa.Table | pa.RecordBatch) -> tuple[Rows, Wishes]:
        limits = [np.array(table[c].to_pylist(), dtype=np.float64).reshape(table.num_rows, -1) for c in ("low", "high")]
        return Rows.of(table), Wishes(*limits, same_label, k)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, sample = shared.value
        first = np.cumsum(cells.blocks) - cells.blocks
        for batch in batches:
            if batch.num_rows:
                own, wishes = asked(batch)
                least = walk(own, wishes, batch["cell"].to_numpy(), cells.centres, sample)[-1].min(axis=1)
                blocks = [[b for z in np.flatnonzero(row) for b in range(first[z], first[z] + cells.blocks[z])]
                          for row in cells.may_matter(own, least)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "blocks"])

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, wishes = asked(anchors)
        found = [np.zeros(0, np.int64)] * 4
        if anchors.num_rows and rows.num_rows:
            found = walk(own, wishes, anchors["cell"].to_numpy(), shared.value[0].centres, Rows.of(rows))
        return pa.table([pa.array(own.ids[found[0]], pa.int64()), pa.array(found[1], pa.int32()),
                         pa.array(found[2], pa.int64()), pa.array(found[3], pa.float64())],
                        names=["anchor_id", "wish", "id", "score"])

    # Anchors of one cluster stay together in groups of bounded size.
    groups = max(1, -(-anchors.count() // anchor_rows))
    grouped = anchors.withColumn("team", F.when(F.lit(groups == 1), 0).otherwise(
        F.pmod(F.col("cell") + F.pmod(F.xxhash64("id"), F.lit(max(1, groups // 8))), F.lit(groups))).cast("int"))
    schema = grouped.withColumn("blocks", F.array(F.lit(0).cast("long"))).schema
    sent = checkpointed(grouped.mapInArrow(send, schema).withColumn("block", F.explode("blocks")).drop("blocks"))
    wanted = sent.select("block", F.col("team").alias("for_team")).distinct()
    found = sent.groupBy("block", "team").cogroup(rows.join(wanted, "block").groupBy("block", "for_team")).applyInArrow(
        search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, sample_rows: int = 5_000,
         cell_rows: int = 2_000, block_rows: int = 20_000, anchor_rows: int = 20_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row where ``anchors`` holds.

    Components x count as floor(``scale`` * x); a score is the inner product of these, which must stay below 2**46.  An
    anchor's positives are the best rows of its label.  The negatives for a positive are the best rows of other labels with
    at most its score and at least ``least_percent`` of it; a positive without any gives no row.  Ties go to the smaller id.

    Rows with a null id or label take no part, nor do vectors that are null, of another length than the most frequent one, or
    hold null or non-finite components.  Of anchors with an equal id one counts, and all rows with that id are its own.
    """
    spark, vector = vectors.sparkSession, F.col(f"`{vector_col}`")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & finite).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
        vector.cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")).where("size(vector) > 0")
    usual = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    valid = valid.where(F.size("vector") == usual["length"])
    sample = valid.drop("asks").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    sample = Rows.of(sample)
    sample.vectors = np.floor(sample.vectors * scale)
    centres = fit_centres(sample.vectors, min(_CELLS, -(-usual["count"] // cell_rows)))
    shared = spark.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.floor(Rows.of(batch).vectors * scale)
            angles = _angles(rows, shared.value)
            cell = angles.argmin(axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], lists, batch["asks"], pa.array(cell), pa.array(_lengths(rows)),
                 pa.array(angles[np.arange(len(rows)), cell])], names=["id", "label", "vector", "asks", "cell", "long", "angle"])

    placed = checkpointed(valid.mapInArrow(
        place, "id long, label long, vector array<double>, asks boolean, cell long, long double, angle double"))
    own = placed.groupBy("cell").agg(F.max("angle"), F.max("long"), F.count("*")).toArrow()
    cells = Cells(centres, *np.zeros((2, len(centres))), np.zeros(len(centres), dtype=np.int64))
    at = own["cell"].to_numpy()
    cells.angles[at], cells.lengths[at] = own[1].to_numpy(), own[2].to_numpy()
    cells.blocks[at] = -(-own[3].to_numpy() // block_rows)
    all_cells = spark.sparkContext.broadcast(cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = all_cells.value.block_of(batch["cell"].to_numpy(), batch["id"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(block)], names=["id", "label", "vector", "block"])

    rows = placed.select("id", "label", "vector", "cell").mapInArrow(deal, "id long, label long, vector array<double>, block long")
    asking = placed.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector", "cell")).alias("a")).select("id", "a.*")
    near = checkpointed(_best_rows(
        asking.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf")))),
        rows, cells, sample, True, positives, anchor_rows))
    best = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"),
                                                                              "score"))).alias("best"))
    # A fixed number of wishes for each anchor; those without a positive can't be met.
    def limit(value) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), value)

    scores = F.transform("best", lambda b: b["score"])
    limits = asking.join(best.withColumnRenamed("anchor_id", "id"), "id").select(
        *asking.columns, limit(lambda i: F.coalesce(F.ceil(F.get(scores, i) * least_percent / 100).cast("double"),
                                                    F.lit(float("inf")))).alias("low"),
        limit(lambda i: F.coalesce(F.get(scores, i), F.lit(float("-inf")))).alias("high"))
    hard = _best_rows(limits, rows, cells, sample, False, negatives, anchor_rows)
    return hard.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        near.select("anchor_id", (F.col("rank") - 1).alias("wish"), F.col("id").alias("positive_id"),
                    F.col("score").cast("long").alias("positive_score")), ["anchor_id", "wish"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("negative_score").cast("long"))
