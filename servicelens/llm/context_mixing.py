"""Log probability of texts under a model that mixes bit predictions from the contexts of each byte.

A text is scored as its words in lower case, one space between them and an end mark.  Each byte is a path of bits in a
fixed prefix code that gives frequent bytes short paths.  For every bit, predictors look up how often it was set in
training after the last 2, 3 and 4 bytes and after the word so far.  Their predictions are combined in the logistic domain.
The weights are those of a gate, which is how many contexts were seen in training; they are refined by gradient steps as
a text goes on, so each text adapts them to itself.

What is learned grows with the corpus and stays distributed.  Texts are packed into chunks.  Each chunk sends its
different pairs of context and byte, with their counts, to the bucket of the context; the bucket adds up all chunks and
returns to each its own pairs with their predictions.  A word's count is that of its end after all of its bytes, which the
same buckets know.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.words import joined_bytes, mix, text_slices, word_spans
from servicelens.session import checkpointed

ORDERS = (2, 3, 4)
_PREDICTORS = len(ORDERS) + 1  # the last one is that of the word so far
_SCALE = 12  # predictions are kept in whole twelfths
_RATE = 0.006
_SLICE = 1 << 17  # bytes scored at once, so that they stay in the processor's cache
_COUNTED = 1 << 21  # bytes counted at once
_CHUNK = 1 << 24  # bytes of text that share one request for predictions
_LEAST_BUCKETS = 64
_LEVEL = 3  # of compression
# Bytes by falling frequency in European languages; the accented letters share their first byte.
_COMMON = " enatirhosdlu\xc3cmpgwfb.,vyqzkjx\n"


def _prefix_code() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rank of each byte among the leaves; for each rank the length of its path, and for each step node and bit."""
    weights = {b: 0.01 if 33 <= b < 127 or b >= 160 else 0.0001 for b in range(256)}
    weights.update({ord(c): 0.86 ** i for i, c in enumerate(_COMMON)})
    heap = [(w, b, b) for b, w in weights.items()]
    heapq.heapify(heap)
    children, node = {}, 256
    while len(heap) > 1:
        (a, _, x), (b, _, y) = heapq.heappop(heap), heapq.heappop(heap)
        children[node] = (x, y)
        heapq.heappush(heap, (a + b, node, node))
        node += 1
    rank, length = np.zeros(256, dtype=np.uint8), np.zeros(256, dtype=np.int64)
    nodes, bits = np.zeros((256, 64), dtype=np.int64), np.zeros((256, 64), dtype=bool)
    stack, leaves = [(node - 1, [])], 0
    while stack:
        at, path = stack.pop()
        if at < 256:
            rank[at], length[leaves] = leaves, len(path)
            nodes[leaves, :len(path)] = [n for n, _ in path]
            bits[leaves, :len(path)] = [b for _, b in path]
            leaves += 1
        else:
            stack += [(child, [*path, (at, bool(b))]) for b, child in enumerate(children[at])]
    return rank, length, nodes.ravel(), bits.ravel()


_RANK, _LENGTH, _NODES, _BITS = _prefix_code()
_OF_WORD = np.uint64(256)  # set in the keys of the word predictor, clear in all others
# The stretch of a text that each of its first bytes is in: they end after 64, 192, 448 ... bytes.
_STRETCHES = np.log2(np.arange(4033) / 64 + 1).astype(np.int64)


@dataclass
class _Texts:
    """Texts as scored: their bytes, which text each byte is of, and its place there."""

    data: np.ndarray
    doc: np.ndarray
    place: np.ndarray


def _prepare(group: list[bytes]) -> _Texts:
    data, begins = joined_bytes(group)
    starts, ends = word_spans(data)
    first_word = np.searchsorted(starts, begins)
    kept = np.zeros(len(data), dtype=bool)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts], inside[ends] = 1, -1
    kept[np.cumsum(inside[:-1], dtype=np.int8) > 0] = True
    kept[ends] = True
    data[ends] = 32
    empty = np.diff(first_word) == 0
    last = np.where(empty, begins[1:] - 1, ends[np.maximum(first_word[1:] - 1, 0)] if len(ends) else begins[1:] - 1)
    kept[last] = True
    data[last] = 10
    places = np.flatnonzero(kept)
    first = np.searchsorted(places, begins)
    doc = np.repeat(np.arange(len(group)), np.diff(first))
    return _Texts(data[places], doc, np.arange(len(places)) - first[doc])


def _words_so_far(data: np.ndarray) -> np.ndarray:
    """For each byte a hash of its word's bytes before it."""
    spaces = np.flatnonzero((data == 32) | (data == 10))[:-1] + 1
    start = np.zeros(len(data), dtype=np.int64)
    start[spaces] = spaces
    start = np.maximum.accumulate(start)
    base = 0x9E3779B97F4A7C15
    powers, back = (np.full(len(data), x, dtype=np.uint64) for x in (base, pow(base, -1, 1 << 64)))
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    sums = np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64)
    before = np.concatenate([np.zeros(1, dtype=np.uint64), sums[:-1]])
    return (before - before[start]) * back[start]


def _grams(texts: _Texts) -> np.ndarray:
    """For each byte a number of that byte and, above it, the bytes before it that the longest context takes in."""
    grams = texts.data.astype(np.uint64)
    for back in range(1, ORDERS[-1] + 1):
        before = texts.data[:-back].astype(np.uint64) << np.uint64(8 * back)
        before[texts.place[back:] < back] = 0
        grams[back:] |= before
    return grams


def _gram_pairs(grams: np.ndarray) -> np.ndarray:
    """For each of ``ORDERS`` and each gram a key of context and byte: 55 mixed bits of the context, and the byte's rank."""
    contexts = np.stack([grams >> np.uint64(8) & np.uint64(2**(8 * k) - 1) | np.uint64(k << 56) for k in ORDERS])
    return mix(contexts) & np.uint64(2**64 - 512) | _RANK[grams.astype(np.uint8)]


def _word_pairs(data: np.ndarray) -> np.ndarray:
    """For each byte such a key of the word so far and the byte."""
    return mix(_words_so_far(data)) & np.uint64(2**64 - 512) | _RANK[data] | _OF_WORD


def _word_ends(keys: np.ndarray) -> np.ndarray:
    """Which keys are those of a word and its end; the end of a text without words counts as one of an empty word."""
    own = keys & np.uint64(511)
    return (own == _OF_WORD | _RANK[32]) | (own == _OF_WORD | _RANK[10])


def _packed(docs: DataFrame) -> DataFrame:
    """(chunk, learns, size, rows): rows of ``docs`` that all learn or all don't, as a compressed Arrow stream.

    The last two columns of ``docs`` are whether a row learns, and its text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[pa.RecordBatch]] = {True: [], False: []}
        sizes = {True: 0, False: 0}

        def chunk(learns: bool) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=_LEVEL))
            with pa.ipc.new_stream(sink, held[learns][0].schema, options=options) as out:
                for part in held[learns]:
                    out.write_batch(part)
            row = [pa.array([learns]), pa.array([sizes[learns]], pa.int64()), pa.array([sink.getvalue().to_pybytes()])]
            held[learns], sizes[learns] = [], 0
            return pa.RecordBatch.from_arrays(row, names=["learns", "size", "rows"])

        for batch in batches:
            for learns in held:
                rows = batch.filter(pc.equal(batch.column(batch.num_columns - 2), learns))
                ends = np.cumsum(pc.binary_length(rows.column(rows.num_columns - 1)).to_numpy(zero_copy_only=False) + 1)
                lo = 0
                while lo < rows.num_rows:
                    done = ends[lo - 1] if lo else 0
                    hi = max(int(np.searchsorted(ends, done + _CHUNK - sizes[learns], side="right")), lo + 1)
                    held[learns].append(rows.slice(lo, hi - lo))
                    sizes[learns] += int(ends[min(hi, len(ends)) - 1] - done)
                    lo = hi
                    if lo < rows.num_rows or sizes[learns] >= _CHUNK:
                        yield chunk(learns)
        for learns in held:
            if held[learns]:
                yield chunk(learns)

    return docs.mapInArrow(run, "learns boolean, size long, rows binary").withColumn(
        "chunk", F.monotonically_increasing_id())


def _unpacked(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def _added_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, their summed counts, and where each given key is among them.

    The keys of each part are in order, so that a stable sort only has to merge them.
    """
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    keys = np.concatenate([k for k, _ in found])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    starts = np.flatnonzero(new)
    at = np.empty(len(keys), dtype=np.int64)
    at[order] = np.cumsum(new) - 1
    return keys[starts], np.add.reduceat(np.concatenate([n for _, n in found])[order], starts), at


def _counted(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.concatenate(held)
    keys.sort()
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.diff(starts, append=len(keys))


def _different(texts: list[str | None], *kinds: Callable[[_Texts], np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``kinds``, which give a number for each byte, the different ones in order, and how often each occurs."""
    held, counted, size = [[] for _ in kinds], [[] for _ in kinds], 0

    def count() -> None:
        for own, parts in zip(held, counted):
            parts.append(_counted(own))
            own.clear()

    for _, group in text_slices(texts, _SLICE):
        part = _prepare(group)
        for own, kind in zip(held, kinds):
            own.append(kind(part))
        size += len(part.data)
        if size >= _COUNTED:
            count()
            size = 0
    if size:
        count()
    return [parts[0] if len(parts) == 1 else _added_up(parts)[:2] for parts in counted]


def _different_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of all texts' pairs, in order, and how often each occurs.

    Those of ``ORDERS`` follow from the different grams, which are far fewer than the bytes.
    """
    (grams, gram_times), words = _different(texts, _grams, lambda part: _word_pairs(part.data))
    keys = _gram_pairs(grams)
    orders = np.argsort(keys)
    return _added_up([*((k[o], gram_times[o]) for k, o in zip(keys, orders)), words])[:2]


def _path_odds(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log odds of the path's own bit at each step of each pair's path, in whole twelfths; 0 for contexts not in training.

    ``keys`` are in order, so the pairs of a context that pass the same node are neighbours.
    """
    context, rank = keys >> np.uint64(8), (keys & np.uint64(255)).astype(np.int64)
    lengths = _LENGTH[rank]
    first = np.cumsum(lengths) - lengths
    odds = np.zeros(lengths.sum(), dtype=np.int8)
    at = np.arange(len(keys))
    for step in range(lengths.max(initial=0)):
        at = at[lengths[at] > step]
        own, node, bit = context[at], _NODES[rank[at] * 64 + step], _BITS[rank[at] * 64 + step]
        starts = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (node[1:] != node[:-1])]))
        seen, ones = np.add.reduceat(times[at], starts), np.add.reduceat(times[at] * bit, starts)
        value = np.rint(np.log((ones + 0.02) / (seen - ones + 0.02)) * _SCALE).clip(-127, 127).astype(np.int8)
        value[(value == 0) & (seen > 0)] = 1
        value = np.repeat(value, np.diff(starts, append=len(at)))
        odds[first[at] + step] = np.where(bit, value, -value)
    return odds


def _word_totals(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, int]:
    """For each pair that ends a word, how often the word occurs, else 0; and the number of different words that do.

    ``keys`` are in order, so both ends a word may have, a space and the end of the text, are neighbours among the ends.
    """
    totals = np.zeros(len(keys), dtype=np.int64)
    ends = np.flatnonzero(_word_ends(keys))
    if not len(ends):
        return totals, 0
    word = keys[ends] >> np.uint64(9)
    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    sums = np.add.reduceat(times[ends], starts)
    totals[ends] = np.repeat(sums, np.diff(starts, append=len(ends)))
    return totals, int(np.count_nonzero(sums[word[starts] > 0]))


def _shortened(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Ordered keys with the fewest leading bytes that still tell them apart, and the mask that leaves these."""
    for kept in (24, 32, 40, 48):
        mask = 2**64 - 2**(64 - kept) + 511
        short = keys & np.uint64(mask)
        if (short[1:] > short[:-1]).all():
            return short, mask
    return keys, 2**64 - 1


def _steps(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``first``, ``first + 1`` ... of as many steps as each path has, which is one at least."""
    ends = np.cumsum(lengths)
    steps = np.ones(ends[-1] if len(ends) else 0, dtype=np.int64)
    steps[:1] = first[:1]
    steps[ends[:-1]] = first[1:] - first[:-1] - lengths[:-1] + 1
    return np.cumsum(steps, out=steps)


def _small(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), _LEVEL)


def _values(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_buffer()), dtype=kind)


def _small_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of the same weight together."""
    return _small(values.view(np.uint8).reshape(-1, 8).T)


def _numbers(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(_values(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _small_keys(keys: np.ndarray) -> bytes:
    """Ordered keys as their differences."""
    return _small_numbers(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_numbers(data), dtype=np.uint64)


def _predictions(chunks: DataFrame) -> DataFrame:
    """(chunk, bucket, mask, keys, odds, totals, words): a chunk's different pairs in order and the predictions along their paths.

    ``keys`` are cut by ``mask``.  ``totals`` are the counts of the words that pairs end; ``words`` add up to the number of
    different words in training.
    """
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # A bucket holds about as many pairs as a chunk.
    bucket_bits = max(_LEAST_BUCKETS, size // _CHUNK).bit_length() - 1
    edges = np.arange(1, 1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, learns, rows in zip(*(batch.column(i) for i in range(3))):
                keys, times = _different_pairs(_unpacked(rows.as_buffer()).columns[-1].to_pylist())
                cuts = np.searchsorted(keys, edges)
                found = [(b, _small_keys(k), _small_numbers(n * learns.as_py()))
                         for b, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(times, cuts))) if len(k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[0] for f in found], pa.int64()), pa.array([chunk.as_py()] * len(found), pa.int64()),
                     pa.array([f[1] for f in found]), pa.array([f[2] for f in found])],
                    names=["bucket", "chunk", "keys", "times"])

    def predict(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, found = [], []
        for batch in batches:
            chunks += batch.column("chunk").to_pylist()
            found += [(_keys(k), _numbers(n).view(np.int64))
                      for k, n in zip(batch.column("keys"), batch.column("times"))]
        keys, times, at = _added_up(found)
        odds = _path_odds(keys, times)
        lengths = _LENGTH[(keys & np.uint64(255)).astype(np.int64)]
        first = np.cumsum(lengths) - lengths
        totals, words = _word_totals(keys, times)
        for chunk, (own, _), places in zip(chunks, found, np.split(at, np.cumsum([len(k) for k, _ in found])[:-1])):
            short, mask = _shortened(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int64()), pa.array([key[0].as_py()], pa.int64()), pa.array([mask - 2**64], pa.int64()),
                 pa.array([_small_keys(short)]), pa.array([_small(odds[_steps(first[places], lengths[places])])]),
                 pa.array([_small_numbers(totals[places[_word_ends(own)]])]), pa.array([words], pa.int64())],
                names=["chunk", "bucket", "mask", "keys", "odds", "totals", "words"])
            words = 0

    counted = chunks.select("chunk", "learns", "rows").mapInArrow(
        count, "bucket long, chunk long, keys binary, times binary")
    return counted.groupBy("bucket").applyInArrow(
        predict, "chunk long, bucket long, mask long, keys binary, odds binary, totals binary, words long").withColumn(
        "bucket_bits", F.lit(bucket_bits))


class _Index:
    """Finds where keys are among different ones."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.shift = np.uint64(64 - max(len(keys), 1).bit_length() - 1)
        # Keys with the same slot form a chain.
        self.head = np.zeros(1 << (64 - int(self.shift)), dtype=np.int32)
        self.next = np.zeros(len(keys), dtype=np.int32)
        slots, left = self._slots(keys), np.arange(len(keys), dtype=np.int32)
        while len(left):
            own = slots[left]
            earlier = self.head[own]
            self.head[own] = left
            last = self.head[own] == left
            self.next[left[last]] = earlier[last]
            left = left[~last]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is; every one must be there."""
        at = self.head.take(self._slots(keys), mode="wrap")
        wrong = np.flatnonzero(self.keys.take(at, mode="wrap") != keys)
        while len(wrong):
            at[wrong] = self.next[at[wrong]]
            wrong = wrong[self.keys[at[wrong]] != keys[wrong]]
        return at


class _Model:
    """The predictions for all pairs of a chunk, and the counts of its words."""

    def __init__(self, predictions: pa.Table, grams: np.ndarray) -> None:
        rows = predictions.sort_by("bucket").combine_chunks()
        keys = np.concatenate([_keys(k) for k in rows["keys"]])
        self.odds = np.concatenate([_values(x, np.int8) for x in rows["odds"]])
        self.totals = np.zeros(len(keys), dtype=np.int64)
        self.totals[_word_ends(keys)] = np.concatenate([_numbers(n).view(np.int64) for n in rows["totals"]])
        bits = rows["bucket_bits"][0].as_py()
        self.bucket_shift = np.uint64(64 - bits)
        self.masks = np.full(1 << bits, 2**64 - 1, dtype=np.uint64)
        self.masks[rows["bucket"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
        lengths = _LENGTH[(keys & np.uint64(255)).astype(np.int64)]
        self.first, self.pairs = np.cumsum(lengths) - lengths, _Index(keys)
        # The predictions of all ORDERS for a gram have the same place, so that one look-up finds them.
        lengths, self.grams = _LENGTH[_RANK[grams.astype(np.uint8)]], _Index(grams)
        self.gram_first = np.cumsum(lengths) - lengths
        self.gram_odds = [self.odds[_steps(self.first[self.find(keys)], lengths)] for keys in _gram_pairs(grams)]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each pair is among those of the chunk."""
        return self.pairs.find(keys & self.masks.take((keys >> self.bucket_shift).astype(np.int64), mode="wrap"))


def _score(texts: _Texts, docs: int, grams: np.ndarray, words: np.ndarray, model: _Model) -> np.ndarray:
    """Natural log probability of each text; ``grams`` and ``words`` tell where the path of each byte starts in the model.

    All texts advance together, by stretches that grow from 64 to 4096 bytes; weights are refined after each.
    Indices here are always in range; with a mode given, numpy looks them up without a copy that checks them.
    """
    stretch = _STRETCHES.take(texts.place, mode="clip") + np.maximum(texts.place - 4032, 0) // 4096
    order = np.argsort(stretch.astype(np.min_scalar_type(stretch.max())), kind="stable")
    lengths = _LENGTH[_RANK[texts.data[order]]]
    ends = np.cumsum(lengths)
    begins = ends - lengths
    inputs = []
    for found, odds in ((grams, model.gram_odds), (words, [model.odds])):
        places = _steps(found[order], lengths)
        inputs += [x.take(places, mode="wrap") for x in odds]
    gate = sum((x != 0).view(np.int8) for x in inputs)
    # The weights take in the scale of the predictions.
    weights = np.full((_PREDICTORS, _PREDICTORS + 1, docs), 0.35 / _SCALE, dtype=np.float32).reshape(_PREDICTORS, -1)
    # In a stretch the bits of a text are neighbours.
    stretch, doc = stretch[order], texts.doc[order]
    runs = np.flatnonzero(np.concatenate([[True], (stretch[1:] != stretch[:-1]) | (doc[1:] != doc[:-1])]))
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(stretch[runs]) != 0]))
    total = np.zeros(docs)
    for a, b in zip(firsts, np.append(firsts[1:], len(runs))):
        lo, hi = begins[runs[a]], begins[runs[b]] if b < len(runs) else ends[-1]
        xs = [x[lo:hi] for x in inputs]
        if gate[lo:hi].min() == _PREDICTORS:
            # As in all texts that the model learned from.
            used, first = _PREDICTORS * docs + doc[runs[a:b]], begins[runs[a:b]] - lo
            seen = np.diff(first, append=hi - lo)
        else:
            # Bits that share weights are brought together, so that sums run over neighbours.
            parts = [np.flatnonzero(gate[lo:hi] == g) for g in range(_PREDICTORS + 1)]
            seen = np.concatenate([np.diff(np.searchsorted(part, begins[runs[a:b]] - lo), append=len(part)) for part in parts])
            own = np.flatnonzero(seen)
            used = (np.arange(_PREDICTORS + 1)[:, None] * docs + doc[runs[a:b]]).ravel()[own]
            seen, at = seen[own], np.concatenate(parts)
            first = np.cumsum(seen) - seen
            xs = [x.take(at, mode="wrap") for x in xs]
        xs = [x.astype(np.float32) for x in xs]
        mixed = np.zeros(hi - lo, dtype=np.float32)
        for w, x in zip(weights, xs):
            mixed -= np.repeat(w[used], seen) * x
        np.clip(mixed, -12, 12, out=mixed)
        wrong = np.exp(mixed, out=mixed)
        right = 1 / (1 + wrong)
        total += np.bincount(used % docs, np.add.reduceat(np.log(right).astype(np.float64), first), docs)
        wrong *= right
        rate = _RATE / _SCALE**2 / np.sqrt(seen + 1.0)
        for w, x in zip(weights, xs):
            w[used] += rate * np.add.reduceat(wrong * x, first)
    return total


def score(docs: DataFrame, learns: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    The model learns from the rows where ``learns`` holds.  Tokens are the words and one end of each text; n_known of
    them occur in training.  ``base_score`` is the log10 probability under smoothed counts of single tokens, ``score``
    that under the mixed contexts.  A null text counts as empty: its only token is the end.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    kept = [c for c in docs.columns if c not in (text_col, *added)]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text")

    def run(chunk: pa.Table, predictions: pa.Table) -> pa.Table:
        table = _unpacked(chunk["rows"][0].as_buffer())
        content = table.columns[-1].to_pylist()
        model = _Model(predictions, _different(content, _grams)[0][0])
        results = np.zeros((5, table.num_rows))
        for first, group in text_slices(content, _SLICE):
            texts, n = _prepare(group), len(group)
            keys = _word_pairs(texts.data)
            pairs = model.find(keys)
            likely = _score(texts, n, model.gram_first[model.grams.find(_grams(texts))], model.first[pairs], model)
            words = np.flatnonzero(_word_ends(keys) & (keys >> np.uint64(9) > 0))
            totals, doc = model.totals[pairs[words]], texts.doc[words]
            results[:, first:first + n] = [
                np.bincount(doc, minlength=n), np.bincount(doc[totals > 0], minlength=n),
                np.bincount(doc, np.log10(totals + 0.1), n), likely / np.log(10), np.bincount(texts.doc, minlength=n)]
        distinct = np.zeros(table.num_rows, dtype=np.int64)
        distinct[0] = pc.sum(predictions["words"]).as_py()
        return pa.table([*table.columns[:-1], *[pa.array(x.astype(np.int64)) for x in results[:2]],
                         *[pa.array(x) for x in results[2:]], pa.array(distinct)],
                        names=[*kept, "_learns", "_words", "_known", "_base", "_score", "_bytes", "_distinct"])

    own = [F.col(f"`{c}`") for c in kept]
    learning = F.coalesce(learns, F.lit(False)).alias("_learns")
    number, real = F.lit(0).cast("long"), F.lit(0.0)
    schema = docs.select(*own, learning, number.alias("_words"), number.alias("_known"), real.alias("_base"),
                         real.alias("_score"), real.alias("_bytes"), number.alias("_distinct")).schema
    chunks = checkpointed(_packed(docs.select(*own, learning, text)))
    scored = checkpointed(chunks.select("chunk", "rows").groupBy("chunk").cogroup(
        _predictions(chunks).groupBy("chunk")).applyInArrow(run, schema))

    words, ends, distinct = scored.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in (
        F.when(F.col("_learns"), F.col("_words")), F.col("_learns").cast("long"), F.col("_distinct"))]).first()
    tokens = words + ends
    norm = float(np.log10(tokens + 0.1 * (distinct + (ends > 0) + 1)))
    return scored.select(
        *own, (F.col("_words") + 1).alias("n_tokens"), (F.col("_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + float(np.log10(ends + 0.1)) - (F.col("_words") + 1) * norm).alias("base_score"),
        F.col("_score").alias("score"), (-F.col("_score") * float(np.log2(10)) / F.col("_bytes")).alias("bits_per_byte"))
