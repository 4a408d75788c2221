"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that adds what they miss.

The field tags the words of a text as the begin of a secret, its inside or outside.  A word's scores come from its own
shape, the shapes of and credential words in its neighbours, and how much of the whole text looks like code.  It learns
from the spans that the patterns find in a bounded sample of texts, and Viterbi's algorithm finds the best tags.

Only stretches within three words of a digit or a sign that prose lacks are tagged; all other words are outside.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.words import joined_bytes, text_slices, word_spans
from servicelens.session import checkpointed

KINDS = ("assign", "access", "hex", "learned")
# A credential's name with a value of eight or more characters; only the name ignores case, and only of ASCII letters.
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Tells without Python which texts are likely to hold what the patterns find.
_HINT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""
         "|AKIA[A-Z0-9]{12}|[0-9a-f]{32}")
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")

Span = tuple[str, int, int]

_OUTSIDE, _BEGIN, _INSIDE = range(3)
_FEATURES = 1 << 12
_REACH = 3
_PIECE = 12  # words of a stretch that are learned from together
_SIGN = np.zeros(256, dtype=np.int64)
_SIGN[list(b"0123456789=:_+/@#$%&*<>{}[]\\~^")] = 1


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by start, then in the order of :data:`KINDS`; ends are exclusive."""
    spans: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@dataclass(frozen=True)
class SecretField:
    """Weights of each feature for the three tags, and of each pair of neighbouring tags."""

    features: np.ndarray
    steps: np.ndarray


def _feature(*parts: object) -> int:
    return 1 + zlib.crc32(repr(parts).encode()) % (_FEATURES - 1)


def _traits(word: str) -> tuple[list[tuple], list[tuple]]:
    """What describes a word: all of it, and the part that matters to its neighbours."""
    core = word.strip("\"'.,;:!?()|")
    shape = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a" if m[0].islower() else "m", core)
    shape = re.sub(r"\d+", "0", shape)
    name = next((n for n in _NAMES if n in word.lower()), "")
    outer = [("shape", shape[:6]), ("name", name), ("sets", word[-1:] in "=:" or "=" in word)]
    digits = sum(map(str.isdigit, core)) / max(len(core), 1)
    return [*outer, ("length", int(math.log2(len(core) + 1) * 2)), ("digits", round(digits * 5)),
            ("changes", min(len(shape), 12)), ("variety", min(len(set(core)) // 4, 5))], outer


def _stretches(group: list[bytes]) -> Iterator[tuple[int, list[str], np.ndarray, np.ndarray, int]]:
    """For each stretch to tag: its text's index, words, their first and end bytes, and the text's code-likeness."""
    data, begins = joined_bytes(group, lower=False)
    starts, ends = word_spans(data)
    signs = np.concatenate([[0], np.cumsum(_SIGN[data])])
    odd = np.flatnonzero(signs[ends] > signs[starts])
    if not len(odd):
        return
    doc = np.searchsorted(begins, starts[odd], side="right") - 1
    first_word = np.searchsorted(starts, begins)
    apart = np.flatnonzero((np.diff(doc) > 0) | (np.diff(odd) > 2 * _REACH)) + 1
    for part in np.split(np.arange(len(odd)), apart):
        k = doc[part[0]]
        lo = max(odd[part[0]] - _REACH, first_word[k])
        hi = min(odd[part[-1]] + _REACH + 1, first_word[k + 1])
        s, e = starts[lo:hi] - begins[k], ends[lo:hi] - begins[k]
        words = [group[k][a:b].decode("utf-8", "replace") for a, b in zip(s, e)]
        share = (signs[begins[k + 1]] - signs[begins[k]]) / (begins[k + 1] - begins[k])
        yield k, words, s, e, min(int(share * 50), 5)


@lru_cache(maxsize=1 << 16)
def _word_features(word: str) -> tuple[list[int], list[int], list[int]]:
    """Features that a word gives itself, the word after it and the word before it."""
    own, outer = _traits(word)
    return ([_feature("own", *t) for t in own], [_feature("before", *t) for t in outer],
            [_feature("after", *t) for t in outer])


def _features_of(words: list[str], code_like: int) -> list[list[int]]:
    found = [_word_features(w) for w in words]
    start, end, whole = _feature("start"), _feature("end"), _feature("file", code_like)
    rows = []
    for i, (own, _, _) in enumerate(found):
        before = found[i - 1][1] if i else [start]
        after = found[i + 1][2] if i + 1 < len(found) else [end]
        rows.append([whole, *own, *before, *after])
    return rows


def _tags(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The best tags by Viterbi's algorithm."""
    best, back = scores[0], []
    for row in scores[1:]:
        through = best[:, None] + steps
        back.append(through.argmax(axis=0))
        best = through.max(axis=0) + row
    tags = [int(best.argmax())]
    for came in reversed(back):
        tags.append(int(came[tags[-1]]))
    return tags[::-1]


def _learned_spans(group: list[bytes], field: SecretField) -> dict[int, list[tuple[int, int]]]:
    """For each text with any, the tagged spans in characters."""
    found: dict[int, list[tuple[int, int]]] = {}
    for k, words, starts, ends, code_like in _stretches(group):
        scores = np.array([field.features[f].sum(axis=0) for f in _features_of(words, code_like)])
        tags = _tags(scores, field.steps)
        i = 0
        while i < len(tags):
            j = i + 1
            if tags[i] != _OUTSIDE:
                while j < len(tags) and tags[j] == _INSIDE:
                    j += 1
                at = len(group[k][:starts[i]].decode("utf-8", "replace"))
                length = len(group[k][starts[i]:ends[j - 1]].decode("utf-8", "replace"))
                found.setdefault(k, []).append((at, at + length))
            i = j
    return found


def fit(docs: DataFrame, text_col: str = "text", sample_rows: int = 5_000, rounds: int = 40) -> SecretField | None:
    """Learn the field from a sample of texts; None if the patterns find nothing in the whole table.

    About ``sample_rows`` texts are chosen by a hash from all, and as many from those that seem to hold secrets, so that
    rare secrets are learned from as well.  At most ``sample_rows`` pieces of 12 words without a secret, and a fifth as
    many with one, reach the driver.
    """
    text = F.col(f"`{text_col}`")
    likely = text.rlike(_HINT)
    counts = docs.where(text.isNotNull()).agg(F.count(F.lit(1)).alias("all"), F.count_if(likely).alias("likely")).first()
    place = F.pmod(F.xxhash64(text), F.lit(1 << 40))

    def among(total: int) -> Column:
        return place < int(min(1.0, sample_rows / max(total, 1)) * (1 << 40))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[list[list[int]], list[int]]] = []
            for _, group in text_slices(batch.column(0).to_pylist()):
                spans: dict[int, list[tuple[int, int]]] = {}
                for k, words, starts, ends, code_like in _stretches(group):
                    if k not in spans:
                        text = group[k].decode("utf-8", "replace")
                        spans[k] = [(len(text[:a].encode()), len(text[:b].encode())) for _, a, b in pattern_spans(text)]
                    tags, open_span = [], None
                    for a, b in zip(starts, ends):
                        span = next((s for s in spans[k] if s[0] < b and a < s[1]), None)
                        tags.append(_OUTSIDE if span is None else _INSIDE if span == open_span else _BEGIN)
                        open_span = span
                    features = _features_of(words, code_like)
                    rows += [(features[i:i + _PIECE], tags[i:i + _PIECE]) for i in range(0, len(tags), _PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.list_(pa.int64()))),
                                              pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
                                             names=["features", "tags"])

    if not counts["likely"]:
        return None
    chosen = docs.where(text.isNotNull() & (among(counts["all"]) | (among(counts["likely"]) & likely)))
    labelled = chosen.select(text.alias("text")).mapInArrow(run, "features array<array<long>>, tags array<long>")
    labelled = checkpointed(labelled.distinct().withColumn("secret", F.exists("tags", lambda t: t != _OUTSIDE)))
    pieces = [(r["features"], r["tags"]) for secret, most in ((True, sample_rows // 5), (False, sample_rows))
              for r in labelled.where(F.col("secret") == secret).orderBy(F.xxhash64("features", "tags")).limit(most).collect()]
    if not any(any(tags) for _, tags in pieces):
        return None
    return _maximise(pieces, rounds)


def _maximise(pieces: list[tuple[list[list[int]], list[int]]], rounds: int) -> SecretField:
    """Raise the conditional likelihood of all tags by scaled gradient steps."""
    n, length = len(pieces), max(len(t) for _, t in pieces)
    width = max(len(f) for rows, _ in pieces for f in rows)
    ids = np.zeros((n, length, width), dtype=np.int64)
    truth = np.zeros((n, length, 3))
    real = np.zeros((n, length), dtype=bool)
    for i, (rows, tags) in enumerate(pieces):
        for t, (features, tag) in enumerate(zip(rows, tags)):
            ids[i, t, :len(features)] = features
            truth[i, t, tag] = 1
            real[i, t] = True
    weights, steps = np.zeros((_FEATURES, 3)), np.zeros((3, 3))
    square_w, square_s = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)
    both = real[:, 1:] & real[:, :-1]
    true_steps = np.einsum("nti,ntj->ij", truth[:, :-1] * both[..., None], truth[:, 1:])
    for _ in range(rounds):
        scores = weights[ids].sum(axis=2) * real[..., None]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            through = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
            forward[:, t] = np.where(real[:, t, None], through + scores[:, t], forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            through = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], through, 0)
        norm = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        chance = np.exp(forward + backward - norm) * real[..., None]
        pair = np.exp(forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None, :] - norm[..., None])
        error = truth - chance
        gradient = np.stack([np.bincount(ids.ravel(), np.repeat(error[..., s].ravel(), width), _FEATURES)
                             for s in range(3)], axis=1) - 0.05 * weights
        gradient[0] = 0  # padding
        step_gradient = true_steps - (pair * both[..., None, None]).sum(axis=(0, 1)) - 0.05 * steps
        square_w += gradient ** 2
        square_s += step_gradient ** 2
        weights += 0.5 * gradient / np.sqrt(square_w)
        steps += 0.5 * step_gradient / np.sqrt(square_s)
    return SecretField(weights, steps)


def scan(docs: DataFrame, field: SecretField | None, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with ``secrets``: (kind, start, end) of every secret, in characters.

    Spans stand by start, then in the order of :data:`KINDS`.  A learned span is left out where it overlaps one of a
    pattern.  A null text counts as empty.
    """
    kept = [c for c in docs.columns if c not in (text_col, "secrets")]
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            spans = [pattern_spans(t or "") for t in texts]
            for first, group in text_slices(texts) if field else ():
                for k, learned in _learned_spans(group, field).items():
                    own = spans[first + k]
                    own += [("learned", a, b) for a, b in learned if all(b <= s or e <= a for _, s, e in own)]
                    own.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            found = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], pa.list_(span))
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(len(kept))], found],
                                             names=[*kept, "secrets"])

    own = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*own, F.array(F.struct(F.lit("").alias("kind"), F.lit(0).cast("long").alias("start"),
                                                F.lit(0).cast("long").alias("end"))).alias("secrets")).schema
    return docs.select(*own, F.col(f"`{text_col}`").alias("_text")).mapInArrow(run, schema)
