"""Benchmark items that occur in training documents, found by spaced seeds.

A seed is some words at fixed places of a short window; the words between them may differ.  Items and documents are
joined on the hashes of their seeds.  Each hit lines an item up with a document, and the words around it are compared.
A document is contaminated if it holds at least ``similarity`` of an item's words, in their places.

The masks for an item's length find it with up to a fifth of its words replaced, wherever these stand.  Items with fewer
than five words are found where all of their words stand in a row.

Documents are first checked against a bitmap of all item seeds.  Its size is fixed, so it can be sent to every task
however large the benchmark is; what passes goes through the join, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.words import joined_bytes, mix, text_slices, word_hashes, word_spans
from servicelens.session import checkpointed

# For items of eight words or more, of five to seven, and of exactly one to four.
LONG_MASKS = ("11111", "111011", "11010011")
SHORT_MASKS = ("1111", "11011", "11101", "10111")
MASKS = (*LONG_MASKS, *SHORT_MASKS, "1", "11", "111")
_FILTER_BITS = 25


def _masks(words: int) -> tuple[str, ...]:
    """The masks for an item with so many words."""
    return LONG_MASKS if words >= 8 else SHORT_MASKS if words >= 5 else ("1" * words,) if words else ()


def _seeds(words: np.ndarray, masks: Iterable[str]) -> Iterator[np.ndarray]:
    """For each mask, the seed hash at every position where the whole mask fits."""
    for mask in masks:
        places = [i for i, c in enumerate(mask) if c == "1"]
        n = max(len(words) - len(mask) + 1, 0)
        total = np.full(n, MASKS.index(mask) + 1, dtype=np.uint64)
        for place in places:
            total = (total ^ words[place:place + n]) * np.uint64(0x9E3779B97F4A7C15)
        yield mix(total)


def _text_words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of the texts: its first index, the word hashes, and where each text's words start."""
    for first, group in text_slices(texts):
        data, begins = joined_bytes(group)
        starts, ends = word_spans(data)
        yield first, word_hashes(data, starts, ends), np.searchsorted(starts, begins)


def item_seeds(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, words, seeds) of each different item: word hashes, and (hash, place) of its seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, words, begins in _text_words(batch.column(1).to_pylist()):
                for k, (lo, hi) in enumerate(zip(begins, begins[1:])):
                    own = words[lo:hi]
                    seeds = [{"hash": h, "place": i} for s in _seeds(own, _masks(len(own))) for i, h in enumerate(s.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[first + k]], pa.string()), pa.array([own.view(np.int64)], pa.list_(pa.int64())),
                         pa.array([seeds], pa.list_(pa.struct({"hash": pa.int64(), "place": pa.int64()})))],
                        names=["item", "words", "seeds"])

    rows = items.select(F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`").alias("text")).distinct()
    return rows.mapInArrow(run, "item string, words array<long>, seeds array<struct<hash long, place long>>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bytes of a bitmap in which the leading bits of every seed hash are set."""
    slot = F.shiftrightunsigned("hash", 64 - _FILTER_BITS)
    blocks = seeds.groupBy(F.shiftright(slot, 15).alias("block")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect()
    bitmap = np.zeros((1 << (_FILTER_BITS - 15), 1 << 12), dtype=np.uint8)
    for block in blocks:
        bitmap[block["block"]] = np.frombuffer(block["bits"], dtype=np.uint8)
    return bitmap.ravel()


def _suspects(docs: DataFrame, bitmap: np.ndarray, masks: list[str], reach: int) -> DataFrame:
    """(key0, key1, start, words, hits) for each stretch of a document around seeds that pass the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            found: list[tuple] = []
            keys = [batch.column(i).to_pylist() for i in (0, 1)]
            for first, words, begins in _text_words(batch.column(2).to_pylist()):
                places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for mask, seeds in zip(masks, _seeds(words, masks)):
                    slot = seeds >> np.uint64(64 - _FILTER_BITS)
                    at = np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    # Windows that run into the next document hold words of two texts.
                    end = begins[np.searchsorted(begins, at, side="right")] if len(at) else at
                    at = at[at + len(mask) <= end]
                    places.append(at)
                    hashes.append(seeds[at])
                place, code = np.concatenate(places), np.concatenate(hashes).view(np.int64)
                order = np.argsort(place, kind="stable")
                place, code = place[order], code[order]
                doc = np.searchsorted(begins, place, side="right") - 1
                apart = np.flatnonzero((np.diff(doc) > 0) | (np.diff(place) > 2 * reach)) + 1
                for part in np.split(np.arange(len(place)), apart) if len(place) else []:
                    k = doc[part[0]]
                    lo = max(place[part[0]] - reach, begins[k])
                    hi = min(place[part[-1]] + reach, begins[k + 1])
                    hits = [{"hash": h, "place": p} for h, p in zip(code[part].tolist(), (place[part] - lo).tolist())]
                    found.append((keys[0][first + k], keys[1][first + k], int(lo - begins[k]),
                                  words[lo:hi].view(np.int64), hits))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.struct({"hash": pa.int64(), "place": pa.int64()})))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)],
                                             names=["key0", "key1", "start", "words", "hits"])

    return docs.mapInArrow(run, "key0 long, key1 long, start long, words array<long>, "
                                "hits array<struct<hash long, place long>>")


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumns({f"_key{i}": F.xxhash64(F.lit(i), F.col(f"`{text_col}`")) for i in (0, 1)})


def _leaks(docs: DataFrame, items: DataFrame, text_col: str, item_id: str, item_text: str,
           similarity: float) -> DataFrame:
    """(_key0, _key1, item_id, start, matched_words, item_words) for each contaminated text and item."""
    known = checkpointed(item_seeds(items, item_id, item_text).where(F.size("words") > 0))
    seeds = known.select("item", F.inline("seeds"))
    # The masks for eight words hold for all longer items.
    reach, lengths = known.agg(F.coalesce(F.max(F.size("words")), F.lit(0)),
                               F.collect_set(F.least(F.size("words"), F.lit(8)))).first()
    masks = [m for m in MASKS if any(m in _masks(n) for n in lengths)]
    texts = _keyed(docs, text_col).select("_key0", "_key1", F.col(f"`{text_col}`").alias("text"))
    # Copies of a text are looked at once from here on.
    stretches = checkpointed(_suspects(texts, _seed_filter(seeds), masks, reach).dropDuplicates(["key0", "key1", "start"]))
    hits = stretches.select("key0", "key1", "start", F.inline("hits"))
    found = hits.join(seeds.withColumnRenamed("place", "item_place"), "hash").select(
        "key0", "key1", "start", "item", (F.col("place") - F.col("item_place")).alias("offset")).distinct()
    lined_up = found.join(stretches.drop("hits"), ["key0", "key1", "start"]).join(
        known.select("item", F.col("words").alias("item_words")), "item")

    # Both sides cut to the words that stand against each other.
    before = F.greatest(-F.col("offset"), F.lit(0)).cast("int")
    after = F.greatest(F.col("offset"), F.lit(0)).cast("int")
    length = F.greatest(F.least(F.size("item_words") - before, F.size("words") - after), F.lit(0))
    same = F.zip_with(F.slice("item_words", before + 1, length), F.slice("words", after + 1, length),
                      lambda a, b: (a == b).cast("int"))
    matched = F.aggregate(same, F.lit(0), lambda total, x: total + x)
    scored = lined_up.select("key0", "key1", "item", (F.col("start") + F.col("offset")).alias("start"),
                             matched.alias("matched_words"), F.size("item_words").alias("item_words"))
    best = F.max_by(F.struct("start", "matched_words", "item_words"), F.struct("matched_words", -F.col("start")))
    return scored.where(F.col("matched_words") >= similarity * F.col("item_words")).groupBy(
        F.col("key0").alias("_key0"), F.col("key1").alias("_key1"), F.col("item").alias("item_id")).agg(
        best.alias("b")).select("_key0", "_key1", "item_id", "b.*")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text", similarity: float = 0.8) -> DataFrame:
    """(``id_col``, item_id, start, matched_words, item_words) for each row of ``docs`` and each item it holds.

    ``start`` is the number of the document's word against the item's first one; if an item occurs more than once, it is
    that of the best match, then of the first.  ``item_id`` is text.  Null and empty texts hold nothing, items with the
    same id and text count once, and repeated rows each have their results.
    """
    leaks = _leaks(docs, items, text_col, item_id, item_text, similarity)
    rows = _keyed(docs, text_col).select("_key0", "_key1", F.col(f"`{id_col}`").alias(id_col))
    return rows.join(leaks, ["_key0", "_key1"]).drop("_key0", "_key1")


def without_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                         item_text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = _leaks(docs, items, text_col, item_id, item_text, similarity).select("_key0", "_key1").distinct()
    return _keyed(docs, text_col).join(leaks, ["_key0", "_key1"], "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
