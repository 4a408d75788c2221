"""Alignment of two tokenizers' ids for the same text, and which ids belong together in the whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two are linked, and these places
cut a text into groups: the shortest stretches that both write in whole tokens.  How often a pair of ids is linked
corpus-wide tells which token of one vocabulary stands for which of the other.

The work on a batch is done by Arrow: token lists are flattened with the index of their text, running sums of token
lengths within each text give the byte where a token ends, and a hash join on text and end finds the links.  Arrow also
counts each text's links by pair of ids, and Spark adds these counts up.

Two linked tokens end together, so one is a suffix of the other.  There are thus no more different pairs than the tokens of
both vocabularies have bytes, however large the corpus is, and their counts can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.encoding import PartEncoder, PieceEncoder, SplitTexts, TextEncoder
from servicelens.session import job_dir

_SLICE = 1 << 20  # bytes of text aligned at once
_REMEMBERED = 250_000  # parts of texts, by each tokenizer
_END_BITS = 40
_ADDED = ("n_a", "n_b", "n_groups", "n_links", "groups", "links")


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class _Side:
    """One tokenizer's encoder with the bytes, their number and the decimal name of each of its ids."""

    def __init__(self, encoder: PartEncoder):
        self.encoder = encoder
        tokens = encoder.token_bytes()
        self.bytes = pa.array(tokens, pa.large_binary())
        self.lengths = pa.array(map(len, tokens), pa.int64())
        self.names = pa.array(map(str, range(len(tokens))), pa.large_string())

    def encode(self, texts: SplitTexts) -> pa.LargeListArray:
        ids = self.encoder.encode_split(texts, " ")
        return pa.LargeListArray.from_arrays(_offsets([len(i) for i in ids]), np.concatenate(ids).astype(np.int64))

    def spells(self, tokens: pa.LargeListArray, texts: pa.Array) -> pa.Array:
        """Whether the tokens' bytes are those of a space and the text."""
        parts = pa.LargeListArray.from_arrays(tokens.offsets, self.bytes.take(tokens.values))
        written = pc.binary_join_element_wise(_text(""), texts, _text(" ")).cast(pa.large_binary())
        return pc.equal(pc.binary_join(parts, pa.scalar(b"", pa.large_binary())), written)

    def ends(self, tokens: pa.LargeListArray) -> pa.Table:
        """For every token a key of its text and end byte, its id and place."""
        ids, text = tokens.flatten(), pc.list_parent_indices(tokens)
        total = pc.cumulative_sum(self.lengths.take(ids))
        before = pa.array(np.concatenate([[0], total.to_numpy()])[tokens.offsets.to_numpy()[:-1]])
        end = pc.subtract(total, before.take(text))
        return pa.table({"key": pc.bit_wise_or(pc.shift_left(text, _END_BITS), end), "id": ids, "place": np.arange(len(ids))})

    def joined(self, tokens: pa.LargeListArray, cuts: np.ndarray) -> pa.Array:
        """The ids of each group, which end at ``cuts``, with commas between them."""
        return pc.binary_join(pa.LargeListArray.from_arrays(np.concatenate([[0], cuts]), self.names.take(tokens.values)),
                              _text(","))


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[_Side, _Side]:
    return _Side(TextEncoder(definition, True, _REMEMBERED)), _Side(PieceEncoder(model, _REMEMBERED))


def _aligned(texts: pa.Array, a: _Side, b: _Side) -> list[pa.Array]:
    """The columns of :data:`_ADDED` for some texts."""
    sides, split = (a, b), SplitTexts(texts)
    tokens = [s.encode(split) for s in sides]
    same = pc.and_(*[s.spells(t, texts) for s, t in zip(sides, tokens)])
    if not pc.all(same).as_py():
        # Texts that a tokenizer changes get no tokens; an empty text has none anyway.
        texts = pc.if_else(same, texts, "")
        split = SplitTexts(texts)
        tokens = [s.encode(split) for s in sides]
    both = [s.ends(t) for s, t in zip(sides, tokens)]
    links = both[0].join(both[1], "key", join_type="inner", right_suffix="_b", use_threads=False).sort_by("place")
    text = links["key"].to_numpy() >> _END_BITS
    groups = pc.binary_join_element_wise(*[s.joined(t, links[p].to_numpy() + 1)
                                           for s, t, p in zip(sides, tokens, ("place", "place_b"))], _text("|"))
    count = np.bincount(text, minlength=len(texts))
    pairs = pa.table({"text": text, "a": links["id"], "b": links["id_b"]}).group_by(
        ["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    different = np.bincount(pairs["text"].to_numpy(), minlength=len(texts))
    columns = [pairs[c].combine_chunks().cast(pa.int32()) for c in ("a", "b", "count_all")]
    return [*[pc.list_value_length(t) for t in tokens], pa.array(count), pa.array(count),
            pc.binary_join(pa.LargeListArray.from_arrays(_offsets(count), groups), _text(";")).cast(pa.string()),
            pa.ListArray.from_arrays(_offsets(different).astype(np.int32), pa.StructArray.from_arrays(columns, ["a", "b", "n"]))]


def align(docs: DataFrame, definition: str, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with the alignment of tokenizer A (``definition``) and B (``model``).

    A is a byte-level JSON definition and encodes a space and the text; B is a piece model, which puts that space there
    itself.  Added are the numbers of tokens, groups and links (n_a, n_b, n_groups, n_links), ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``: ids of A and of B) and ``links``: each linked pair of ids (a, b) and how often it occurs (n).  Texts that are null or
    empty, or whose bytes a tokenizer doesn't keep, have no tokens.  Columns with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, *_ADDED)]
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(*shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(len(kept)).cast(pa.large_string()), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            lo = 0
            while lo < len(texts):
                hi = max(int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _SLICE, side="right")), lo + 1)
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *_aligned(texts.slice(lo, hi - lo), a, b)],
                                                 names=[*kept, *_ADDED])
                lo = hi

    own = [F.col(f"`{c}`") for c in kept]
    number = F.lit(0).cast("long")
    schema = docs.select(*own, *[number.alias(c) for c in _ADDED[:4]], F.lit("").alias("groups"),
                         F.array(F.struct(*[F.lit(0).alias(c) for c in ("a", "b", "n")])).alias("links")).schema
    return docs.select(*own, F.col(f"`{text_col}`").alias("_text")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often each pair of ids is linked in all texts, and whether no other pair of its b is more so."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of ``links``.

    ``count_sum`` adds up how often each of a text's links occurs corpus-wide.  ``n_best`` is the number of links whose
    pair is the most frequent one, ties included, of its token of B.
    """
    spark = aligned.sparkSession
    path = job_dir(spark, "token-alignment")
    stored = aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id())
    stored.write.parquet(path)
    stored = spark.read.schema(stored.schema).parquet(path)
    counts = F.broadcast(pair_counts(stored))  # bounded by the vocabularies
    sums = stored.select("_row", F.inline("links")).join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.col("n") * F.col("best").cast("long")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return stored.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
