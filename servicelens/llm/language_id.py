"""Language of a text, which may mix several, by expectation-maximisation over n-gram likelihoods.

Training counts, for each language, three-byte windows around letters; digits, marks and spaces count as one
boundary character.  To identify a text, it is cut into short segments.  Each segment is written in one of the
text's languages, and expectation-maximisation finds the proportions that make all segments most likely.  This is done
for the likeliest language alone, then for the likeliest two and so on; each further language must raise the
likelihood by more than a penalty, or it is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.words import joined_bytes, text_slices

UNDETERMINED = "und"
SLOT_BITS = 18
_SEGMENT = 64  # bytes
_ROUNDS = 12
_LEAST_SHARE = 1e-6  # of a language that a text is written in

# Code of each byte: letters and the bytes of non-ASCII characters stand for themselves, all others are a boundary.
_CODES = np.zeros(256, dtype=np.uint32)
_CODES[97:123] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)


def _slots(data: np.ndarray) -> np.ndarray:
    """Table slot of the window around each byte; -1 where the byte is a boundary."""
    codes = np.zeros(len(data) + 2, dtype=np.uint32)
    codes[1:-1] = _CODES[data]
    windows = (codes[:-2] * np.uint32(155) + codes[1:-1]) * np.uint32(155) + codes[2:]
    slots = ((windows * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)).astype(np.int32)
    slots[codes[1:-1] == 0] = -1
    return slots


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[k]`` holds the log likelihood of each slot in ``languages[k]``."""

    languages: list[str]
    log_probs: np.ndarray


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the windows of all rows with a text and a language.

    What reaches the driver is one count for each language and slot, whatever the number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            texts = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                total = counts.setdefault(lang, np.zeros(1 << SLOT_BITS, dtype=np.int64))
                for _, group in text_slices(texts[langs == lang].tolist()):
                    slots = _slots(joined_bytes(group)[0])
                    total += np.bincount(slots[slots >= 0], minlength=1 << SLOT_BITS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])],
                names=["lang", "slot", "n"])

    rows = labelled.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    found = rows.dropna().mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toArrow()
    names = np.array(found["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    table = np.full((len(languages), 1 << SLOT_BITS), 0.5)
    for k, lang in enumerate(languages):
        own = names == lang
        table[k, found["slot"].to_numpy()[own]] += found["n"].to_numpy()[own]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixtures(group: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language proportions of each text, its number of letters, and its log likelihood under the mixture."""
    data, begins = joined_bytes(group)
    slots = _slots(data)
    pieces = (np.diff(begins) + _SEGMENT - 1) // _SEGMENT
    doc_at = np.concatenate([[0], np.cumsum(pieces)])[:-1]
    doc = np.repeat(np.arange(len(group)), pieces)
    starts = begins[doc] + (np.arange(len(doc)) - doc_at[doc]) * _SEGMENT
    letters = slots >= 0
    weight = np.add.reduceat(letters.astype(np.float64), starts)
    fit = np.stack([np.add.reduceat(np.where(letters, row[slots], np.float32(0)), starts, dtype=np.float64)
                    for row in model.log_probs], axis=1)
    best = fit.max(axis=1, keepdims=True)
    likelihood = np.exp(fit - best)
    total = np.maximum(np.add.reduceat(weight, doc_at), 1e-9)

    def estimate(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(_ROUNDS):
            mixed = share[doc] * likelihood + 1e-300
            mixed *= (weight / mixed.sum(axis=1))[:, None]
            share = np.add.reduceat(mixed, doc_at, axis=0) / total[:, None] * allowed + 1e-12 * allowed
            share /= share.sum(axis=1, keepdims=True)
        fitted = np.log((share[doc] * likelihood).sum(axis=1) + 1e-300) + best[:, 0]
        return share, np.add.reduceat(fitted, doc_at)

    share, _ = estimate(np.ones((len(group), len(model.languages))))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    chosen, score = estimate((rank < 1).astype(float))
    for size in range(2, (share > _LEAST_SHARE).sum(axis=1).max() + 1):
        more, fitted = estimate((rank < size).astype(float))
        fitted = fitted - (size - 1) * np.log(pieces + 1.0)
        better = fitted > score
        chosen[better], score[better] = more[better], fitted[better]
    return chosen, np.add.reduceat(weight, doc_at), score


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with lang_pred, score, languages and fits.

    ``languages`` holds the chosen languages, largest share first; ``lang_pred`` is the first of them and ``score`` its
    share of the letters.  A null text, one without letters, and any text under a model without languages give
    ``und``, score 0 and no languages.  ``fits`` says whether the languages explain the text better than windows drawn
    at random would.
    """
    added = ("lang_pred", "score", "languages", "fits")
    kept = [c for c in docs.columns if c not in (text_col, *added)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            found = []
            for first, group in text_slices(texts):
                if not model.languages:
                    found += [(UNDETERMINED, 0.0, [], False)] * len(group)
                    continue
                shares, letters, fitted = _mixtures(group, model)
                for k, (share, n) in enumerate(zip(shares, letters)):
                    if not n or not _has_letter(texts[first + k]):
                        found.append((UNDETERMINED, 0.0, [], False))
                        continue
                    order = [i for i in np.argsort(-share, kind="stable") if share[i] > _LEAST_SHARE]
                    found.append((model.languages[order[0]], min(float(share[order[0]]), 1.0),
                                  [model.languages[i] for i in order], bool(fitted[k] > -n * SLOT_BITS * np.log(2))))
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(
                (pa.string(), pa.float64(), pa.list_(pa.string()), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(len(kept))], *columns],
                                             names=[*kept, *added])

    own = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*own, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.array(F.lit("")).alias("languages"), F.lit(True).alias("fits")).schema
    return docs.select(*own, F.col(f"`{text_col}`").alias("_text")).mapInArrow(run, schema)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text[:1000])) or any(map(str.isalpha, text))
