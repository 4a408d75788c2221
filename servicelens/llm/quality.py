"""Quality of texts by a byte-level convolutional network in numpy.

Learned filters of eight bytes slide over the whole text.  Their strongest answers are kept in each of overlapping
chunks, so a chunk is described by what occurs in it anywhere.  A hidden layer judges each chunk; the mean and the
maximum of these judgements over all chunks give one probability.

The network is trained on the driver, on a bounded sample of labelled texts.  Texts are scored where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.words import text_slices

WIDTH, STRIDE = 8, 2  # bytes of a filter, and between its places
BLOCK = 128  # bytes; a chunk is two neighbouring blocks
_SLICE = 1 << 18  # bytes scored at once, so that they stay in the processor's cache


def _blocks(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in whole blocks, each with zeros after its end, and how many blocks each has."""
    counts = np.array([(len(g) + WIDTH) // BLOCK + 1 for g in group])
    data = np.zeros(counts.sum() * BLOCK + WIDTH, dtype=np.uint8)
    for start, text in zip((np.cumsum(counts) - counts) * BLOCK, group):
        data[start:start + len(text)] = np.frombuffer(text, dtype=np.uint8)
    return data, counts


def _last_blocks(counts: np.ndarray) -> np.ndarray:
    last = np.zeros(counts.sum(), dtype=bool)
    last[np.cumsum(counts) - 1] = True
    return last


@dataclass
class QualityNetwork:
    """Byte vectors, filters over them, and the layers that judge chunks and texts."""

    bytes: np.ndarray  # (256, size of a byte's vector)
    filters: np.ndarray  # (WIDTH, size of a byte's vector, filters)
    floor: np.ndarray
    hidden: np.ndarray
    hidden_floor: np.ndarray
    last: np.ndarray  # for the mean, then for the maximum of each hidden unit
    last_floor: np.ndarray

    @classmethod
    def start(cls, rng: np.random.Generator, size: int = 8, filters: int = 24, hidden: int = 16) -> QualityNetwork:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.normal(size=shape) * scale).astype(np.float32)

        return cls(normal(256, size, scale=0.5), normal(WIDTH, size, filters, scale=0.3), np.zeros(filters, np.float32),
                   normal(filters, hidden, scale=0.3), np.zeros(hidden, np.float32), normal(2 * hidden, scale=0.3),
                   np.zeros(1, np.float32))

    def answers(self, data: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Each filter's answer at each of its places, as (blocks, places, filters); ``last`` are texts' last blocks."""
        tables = np.einsum("be,kef->kbf", self.bytes, self.filters)
        places = (len(data) - WIDTH) // STRIDE
        total = np.broadcast_to(self.floor, (places, len(self.floor))).copy()
        for k, table in enumerate(tables):
            total += table.take(data[k:k + places * STRIDE:STRIDE], axis=0)
        total = total.reshape(-1, BLOCK // STRIDE, total.shape[1])
        # Places that reach into the next text repeat the one before them, which is all zeros.
        reaching = (WIDTH - 1) // STRIDE
        total[last, -reaching:] = total[last, -reaching - 1, None]
        return total

    def judge(self, pooled: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Chunks, hidden units, their mean and maximum over each text, and the log odds of each text."""
        starts = np.cumsum(counts) - counts
        after = np.minimum(np.arange(len(pooled)) + 1, np.repeat(starts + counts - 1, counts))
        chunks = np.maximum(pooled, pooled[after])
        units = np.maximum(np.maximum(chunks, 0) @ self.hidden + self.hidden_floor, 0)
        mean, most = np.add.reduceat(units, starts) / counts[:, None], np.maximum.reduceat(units, starts)
        return after, chunks, units, mean, most, np.concatenate([mean, most], axis=1) @ self.last + self.last_floor

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each text; a null text counts as empty."""
        found = [np.zeros(0)]
        for _, group in text_slices(texts, _SLICE):
            data, counts = _blocks(group)
            step = _SLICE // BLOCK
            last = _last_blocks(counts)
            pooled = [self.answers(data[i * BLOCK:(i + step) * BLOCK + WIDTH], last[i:i + step]).max(axis=1)
                      for i in range(0, counts.sum(), step)]
            odds = self.judge(np.concatenate(pooled), counts)[-1]
            found.append(1 / (1 + np.exp(-np.clip(odds.astype(np.float64), -30, 30))))
        return np.concatenate(found)


def _gradients(net: QualityNetwork, group: list[bytes], good: np.ndarray) -> list[np.ndarray]:
    """Of the mean log loss, in the order of the network's fields."""
    data, counts = _blocks(group)
    answers = net.answers(data, _last_blocks(counts))
    best = answers.argmax(axis=1)
    pooled = np.take_along_axis(answers, best[:, None], axis=1)[:, 0]
    after, chunks, units, mean, most, odds = net.judge(pooled, counts)
    error = ((1 / (1 + np.exp(-odds)) - good) / len(good)).astype(np.float32)
    text, size = np.repeat(np.arange(len(counts)), counts), units.shape[1]
    of_units = (error[:, None] * net.last[:size] / counts[:, None])[text]
    of_units += (units == most[text]) * (error[:, None] * net.last[size:])[text]
    of_units *= units > 0
    of_chunks = (of_units @ net.hidden.T) * (chunks > 0)
    own = pooled >= pooled[after]
    of_pooled = of_chunks * own
    np.add.at(of_pooled, after, of_chunks * ~own)
    # Only the places of the strongest answers have a share in the loss.
    places = np.arange(len(best))[:, None] * BLOCK + best * STRIDE
    filters = np.broadcast_to(np.arange(best.shape[1]), best.shape)
    of_tables = np.stack([np.bincount((data[places + k].astype(np.int64) * best.shape[1] + filters).ravel(),
                                      of_pooled.ravel(), 256 * best.shape[1]).reshape(256, -1) for k in range(WIDTH)])
    return [np.einsum("kbf,kef->be", of_tables, net.filters), np.einsum("kbf,be->kef", of_tables, net.bytes),
            of_pooled.sum(axis=0), np.maximum(chunks, 0).T @ of_units, of_units.sum(axis=0),
            np.concatenate([mean, most], axis=1).T @ error, error.sum(keepdims=True)]


def train_network(texts: list[bytes], good: np.ndarray, steps: int = 800, batch: int = 32, rate: float = 0.01,
                  seed: int = 42) -> QualityNetwork:
    """Fit a network by ``steps`` of Adam's method; ``good`` holds 0 or 1 for each text."""
    rng = np.random.default_rng(seed)
    net = QualityNetwork.start(rng)
    values = list(vars(net).values())
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    order: list[int] = []
    for step in range(1, steps + 1 if texts else 1):
        if not order:
            order = rng.permutation(len(texts)).tolist()
        rows, order = order[:batch], order[batch:]
        now = rate * (1 - step / (steps + 1))
        for v, g, m, s in zip(values, _gradients(net, [texts[i] for i in rows], good[rows]), first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        sample_rows: int = 4_000, sample_chars: int = 16_000) -> QualityNetwork:
    """Train on at most ``sample_rows`` labelled texts, chosen by a hash of their id.

    Of texts longer than ``sample_chars``, eight stretches from the begin to the end are used.  Labels are 0 or 1; rows
    without one are left out, as are null texts.  Without any labelled text every score is 0.5.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("good")).where(
        "id IS NOT NULL AND good IN (0, 1)").dropDuplicates()
    own = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text IS NOT NULL")
    chosen = known.join(own.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id", "good").limit(sample_rows)
    part = sample_chars // 8
    parts = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substring(
        F.col("text"), (i * (F.length("text") - part) / 7).cast("int") + 1, F.lit(part)))
    # A bounded number of rows is sent to the texts, so these aren't shuffled.
    rows = own.join(F.broadcast(chosen), "id").select("id", "good", F.when(
        F.length("text") > sample_chars, F.array_join(parts, "")).otherwise(F.col("text")).alias("text")).toArrow()
    rows = rows.sort_by([("id", "ascending"), ("good", "ascending"), ("text", "ascending")])
    texts = [t.encode("utf-8", "replace") for t in rows["text"].to_pylist()]
    network = train_network(texts, rows["good"].to_numpy().astype(np.float32))
    if not texts:
        network.last[:] = 0
    return network


def score(docs: DataFrame, network: QualityNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with ``score``, the probability of label 1; a null text counts as empty."""
    kept = [c for c in docs.columns if c not in (text_col, "score")]
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(shared.value.scores(batch.column(len(kept)).to_pylist()))],
                names=[*kept, "score"])

    own = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*own, F.lit(0.0).alias("score")).schema
    return docs.select(*own, F.col(f"`{text_col}`").alias("_text")).mapInArrow(run, schema)
