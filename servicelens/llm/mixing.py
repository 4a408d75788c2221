"""Mixing sources to target weights by systematic sampling.

Each document has an expected number of copies: the words its source should contribute, divided by the words the
source has.  Within a source, documents stand in order of size, and the running sum of expected copies, moved by
one random offset of the source, crosses whole numbers.  A document is taken once for each whole number it
crosses.  As neighbours in this order are of similar size, each source's words come close to its target.  Where a few
long documents hold much of a source, the offset matters, so it is the best of several random draws.

The running sums are exact: expected copies are whole multiples of 2**-20, and the order is dealt out by range, so
that a source with most of the rows is summed by many tasks and results don't depend on how rows were dealt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.words import WORD_PATTERN
from servicelens.session import checkpointed

_UNIT = 1 << 20  # so that shifting right by 20 bits rounds down


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size), one row for each source.

    Sources in code point order, null last, take the weights in turn and share the sum of all sizes by them.  No
    target exceeds ``most_copies`` times its source's size; what is above is shared again by weight among the
    others.  Sources that reach their limit come first when limits are ordered by limit/weight, so one pass in
    that order finds the share of a unit of weight.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighted = weighted.withColumn("_limit", F.lit(float(most_copies)) * F.col("source_size"))
    weighted = weighted.withColumn("_fills", F.col("_limit") / F.col("_weight"))
    earlier = Window.orderBy("_fills", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    share = left / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0)))
    shared = weighted.withColumn("_share", share)
    level = F.min(F.when(F.col("_share") <= F.col("_fills"), F.struct("_fills", "_share"))).over(every)["_share"]
    target = F.coalesce(F.least("_limit", level * F.col("_weight")), F.col("_limit"))
    return shared.withColumn("target", target).select(*sources.columns, "target")


def mixed_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 42,
                 draws: int = 16) -> DataFrame:
    """(id, source, size, source_size, target, copies, key0, key1) for every row of ``docs``.

    ``copies`` is how often the mix takes the row, at most ``most_copies``.  A null text has size 0, rows without a
    source form a source of their own, and a source without any words is not taken.  The keys are hashes of id, source
    and text.
    """
    parts = [F.col(f"`{c}`") for c in (id_col, source_col, text_col)]
    rows = docs.select(parts[0].alias("id"), parts[1].alias("source"), word_count(parts[2]).alias("size"),
                       *[F.xxhash64(F.lit(i), *parts).alias(f"key{i}") for i in (0, 1)])
    order = ["size", "id", "key0", "key1"]
    # A null source gets a name that no source has, so that plain equality joins it.
    rows = rows.withColumn("_name", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    rows = checkpointed(rows.repartitionByRange("_name", *order).withColumn("_part", F.spark_partition_id()))

    pieces = rows.groupBy("_part", "_name").agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size"))
    sources = pieces.groupBy("_name").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size"))
    expected = F.coalesce(F.floor(F.try_divide("target", "source_size") * _UNIT), F.lit(0)).cast("long")
    targets = source_targets(sources, weights, most_copies).withColumn("_expected", expected).drop("source")
    earlier = Window.partitionBy("_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.join(targets, "_name").withColumn(
        "_before", F.coalesce(F.sum(F.col("_rows") * F.col("_expected")).over(earlier), F.lit(0)))

    within = Window.partitionBy("_part", "_name").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = checkpointed(rows.join(pieces.drop("source", "_rows", "_size"), ["_part", "_name"]).withColumn(
        "_through", F.col("_before") + F.sum("_expected").over(within)))

    offsets = [F.pmod(F.xxhash64(F.lit(seed + i), "_name"), F.lit(_UNIT)) for i in range(draws)]
    sums = placed.groupBy("_name").agg(F.first("target").alias("_target"), *[
        F.sum(F.col("size") * _crossed(offset)).alias(f"_taken{i}") for i, offset in enumerate(offsets)])
    best = sums.select("_name", F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"_taken{i}") - F.col("_target")), offset.alias("offset"))
        for i, offset in enumerate(offsets)]))["offset"].alias("_offset"))
    # The parts again keep a source with most of the rows from meeting in one task.
    best = placed.select("_part", "_name").distinct().join(best, "_name")
    return placed.join(best, ["_part", "_name"]).select(
        "id", "source", "size", "source_size", "target", _crossed(F.col("_offset")).alias("copies"), "key0", "key1")


def _crossed(offset: Column) -> Column:
    """Whole numbers that a row's expected copies cross, all sums moved by ``offset``."""
    through = F.col("_through") + offset
    return (F.shiftright(through, 20) - F.shiftright(through - F.col("_expected"), 20)).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 42) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mixed_counts` takes it.

    Rows equal in id, source and text share their copies evenly.
    """
    counts = mixed_counts(docs, id_col, text_col, source_col, weights, most_copies, seed)
    counts = counts.groupBy("key0", "key1").agg(
        F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_alike")).where("_copies > 0")
    parts = [F.col(f"`{c}`") for c in (id_col, source_col, text_col)]
    keyed = docs.withColumns({f"_key{i}": F.xxhash64(F.lit(i), *parts) for i in (0, 1)})
    taken = keyed.join(counts.withColumnsRenamed({"key0": "_key0", "key1": "_key1"}), ["_key0", "_key1"])
    place = F.row_number().over(Window.partitionBy("_key0", "_key1").orderBy("_key0"))
    own = F.floor((F.col("_copies") + F.col("_alike") - place) / F.col("_alike")).cast("int")
    return taken.withColumn("_own", own).where("_own > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_own")))).select(*[F.col(f"`{c}`") for c in docs.columns])
