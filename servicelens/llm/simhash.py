"""Near-duplicate texts by SimHash, with candidates from chains of similar fingerprint segments.

A text's fingerprint has 64 bits.  Each bit is set if it is set in over half of the XXH64 hashes of the
text's word shingles.  Two fingerprints are linked if they differ in at most ``max_distance`` bits.

Candidates follow the pigeonring principle.  The 64 bits form a ring of segments.  If the whole ring differs in
at most D bits, some segment starts a chain in which the first l segments together differ in at most l*D/m bits,
for every l up to the number m of segments.  The segments at the start of that chain with a budget below one bit
must be equal, so they are the join key; the remaining budgets prune the joined pairs before the full distance is
taken.  No linked pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.words import joined_bytes, text_slices, word_spans
from servicelens.operators.components import connected_components
from servicelens.session import checkpointed

# Hashes whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` without its text but with ``fingerprint`` (64 bits as a signed long).

    A-Z count as a-z.  Shingles are ``shingle_words`` words joined by a space, repeats included; a text with
    fewer words has one shingle of all its words; an empty or null text has fingerprint zero.
    """
    kept = [c for c in docs.columns if c not in (text_col, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            codes = np.zeros(len(texts), dtype=np.int64)
            for first, group in text_slices(texts):
                codes[first:first + len(group)] = _fingerprints_of(group, shingle_words, seed)
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(codes)], names=[*kept, "fingerprint"])

    wanted = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("_text"))
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("fingerprint")).schema
    return wanted.mapInArrow(run, schema)


def _fingerprints_of(group: list[bytes], shingle_words: int, seed: int) -> np.ndarray:
    data, begins = joined_bytes(group)
    starts, ends = word_spans(data)
    first_word = np.searchsorted(starts, begins)
    buffer = data.tobytes()
    out = np.zeros(len(group), dtype=np.int64)
    for k in range(len(group)):
        lo, hi = first_word[k], first_word[k + 1]
        if lo == hi:
            continue
        words = b" ".join(buffer[starts[lo]:ends[hi - 1]].split())
        lengths = ends[lo:hi] - starts[lo:hi]
        till = np.cumsum(lengths + 1) - 1
        size = min(shingle_words, hi - lo)
        begin = (till - lengths)[:len(till) - size + 1].tolist()
        end = till[size - 1:].tolist()
        ones = np.zeros(64, dtype=np.int64)
        for at in range(0, len(begin), _BLOCK):
            hashes = np.array([xxhash.xxh64_intdigest(words[i:j], seed)
                               for i, j in zip(begin[at:at + _BLOCK], end[at:at + _BLOCK])], dtype=">u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[k] = np.packbits(2 * ones > len(begin)).view(">i8")[0]
    return out


def _segment_masks(segments: int) -> list[int]:
    cuts = [round(i * 64 / segments) for i in range(segments + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _distance(a: Column, b: Column, mask: int = (1 << 64) - 1) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(_signed(mask)).cast("long")))


def fingerprint_links(codes: DataFrame, max_distance: int = 2, segments: int = 5, crowded: int = 1000) -> DataFrame:
    """Links (a, b) that connect exactly the ``fingerprint`` values of ``codes`` within ``max_distance`` bits.

    ``codes`` holds distinct fingerprints.  Where more than ``crowded`` of them agree on a join key, comparing them
    pairwise would take quadratic time.  These are linked through common neighbours instead: two values within D
    bits share a value within half of D bits of each, so linking all that share one to the smallest of them
    connects the same fingerprints with a number of rows in proportion to theirs.
    """
    masks = _segment_masks(segments)
    budgets = [length * max_distance // segments for length in range(1, segments + 1)]
    equal = sum(b == 0 for b in budgets)
    if not equal:
        raise ValueError("segments must exceed max_distance")
    chains = [[masks[(i + k) % segments] for k in range(segments)] for i in range(segments)]
    keys = [sum(chain[:equal]) for chain in chains]
    code = F.col("fingerprint")
    keyed = codes.select(code, F.posexplode(F.array(*[
        code.bitwiseAND(F.lit(_signed(m)).cast("long")) for m in keys])).alias("chain", "key"))
    sizes = keyed.groupBy("chain", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = checkpointed(keyed.join(sizes, ["chain", "key"]))

    few = shared.where(F.col("n") <= crowded)
    pairs = few.select("chain", "key", code.alias("a")).join(few.select("chain", "key", code.alias("b")),
                                                            ["chain", "key"]).where("a < b")
    within = F.lit(False)
    for i, chain in enumerate(chains):
        ok = F.col("chain") == i
        for length in range(equal + 1, segments + 1):
            ok &= _distance(F.col("a"), F.col("b"), sum(chain[:length])) <= budgets[length - 1]
        within |= ok
    close = pairs.where(within).where(_distance(F.col("a"), F.col("b")) <= max_distance).select("a", "b")

    many = shared.where(F.col("n") > crowded).select("fingerprint").distinct()
    near, far = _flips(max_distance // 2), _flips((max_distance + 1) // 2)
    around = many.select(code, F.explode(F.array(*[
        F.struct(code.bitwiseXOR(F.lit(_signed(m)).cast("long")).alias("middle"), F.lit(m in near).alias("near"))
        for m in sorted(far)])).alias("m")).select("fingerprint", "m.middle", "m.near")
    centres = around.where("near").groupBy("middle").agg(F.min("fingerprint").alias("b"))
    stars = around.join(centres, "middle").where("fingerprint != b").select(code.alias("a"), "b")
    return close.unionByName(stars)


def _flips(distance: int) -> set[int]:
    return {sum(1 << b for b in bits) for k in range(distance + 1) for bits in combinations(range(64), k)}


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_distance: int = 2, segments: int = 5, crowded: int = 1000) -> DataFrame:
    """``docs`` without its text but with fingerprint, group and component_id, one result row for each row.

    ``group`` is the same number for all rows reachable from one another over links.  ``component_id`` is the
    smallest id among them; it is null only if none of them has an id.
    """
    rows = checkpointed(fingerprints(docs, text_col, shingle_words))
    codes = checkpointed(rows.groupBy("fingerprint").agg(F.min(F.col(f"`{id_col}`")).alias("_least")))
    links = fingerprint_links(codes.select("fingerprint"), max_distance, segments, crowded)
    linked = connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    linked = checkpointed(codes.join(linked, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")))
    least = linked.groupBy("group").agg(F.min("_least").alias("component_id"))
    return rows.join(linked.drop("_least").join(least, "group"), "fingerprint")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, null ids last.

    Rows with equal id and text count as the same document, and one of them stays.
    """
    keys = [F.xxhash64(F.lit(i), F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias(f"_key{i}") for i in (0, 1)]
    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"), *keys)
    groups = near_duplicate_groups(rows, "_id", "_text", shingle_words, max_distance)
    first = groups.groupBy("group").agg(F.min(F.struct(F.isnull("_id").alias("n"), "_id", "_key0", "_key1")).alias("r"))
    keyed = docs.withColumns({f"_key{i}": k for i, k in enumerate(keys)})
    kept = keyed.join(first.select("r._key0", "r._key1"), ["_key0", "_key1"], "left_semi")
    alike = Window.partitionBy("_key0", "_key1").orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    return kept.withColumn("_copy", F.row_number().over(alike)).where("_copy = 1").select(
        *[F.col(f"`{c}`") for c in docs.columns])
