"""Grouping provider names that are probably spellings of one business.

Two names are linked when the Levenshtein distance between their keys
(lower-cased, accents removed, punctuation runs collapsed to one space) is at
most ``max_edits``.  Candidate pairs come from equi-joins, never from
comparing all pairs:

- Short keys are joined on deletion variants: deleting at most ``max_edits``
  characters from each of two linked keys yields a common string.
- Longer keys would have too many variants.  The shorter of two keys is cut into
  ``max_edits`` + 2 segments instead.  An edit changes at most one, so two of
  them are found in the other key, moved by no more than the edits allow.  The
  number of places to look is the same for a key of any length.

Each candidate is then checked with the exact distance.  Groups are the
connected components of the links.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.text import fold_accents
from servicelens.operators.components import connected_components
from servicelens.session import checkpointed


def name_key(name: Column) -> Column:
    """Comparison key: lower-cased, accents removed, non-alphanumeric runs as one space, trimmed."""
    folded = fold_accents(F.lower(name))
    return F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " "))


def deletion_variants(key: Column, max_edits: int = 2) -> Column:
    """Every string obtained from ``key`` by deleting at most ``max_edits`` characters (1 or 2)."""
    n = F.length(key)
    parts = [F.array(key)]
    parts.append(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: _drop(key, i)))
    if max_edits >= 2:
        parts.append(F.flatten(F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(F.sequence(i + 1, F.greatest(n, i + 1)), lambda j: _drop2(key, i, j)),
        )))
    return F.array_distinct(F.concat(*parts))


def _drop(key: Column, i: Column) -> Column:
    return F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.lit(1 << 30)))


def _drop2(key: Column, i: Column, j: Column) -> Column:
    return F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, j - i - 1),
                    F.substring(key, j + 1, F.lit(1 << 30)))


# Keys of at least this many characters are cut into segments.
LONG = 16


def _moves(max_edits: int) -> list[tuple[int, ...]]:
    """(i, j, longer, move_i, move_j): two segments, how much longer the other key is, and where they may be in it.

    Moving a segment by one character against the one before it takes an edit, and so does the end of the key.
    """
    reach = range(-max_edits, max_edits + 1)
    return [(i, j, longer, a, b) for i, j in itertools.combinations(range(max_edits + 2), 2) for longer in range(max_edits + 1)
            for a in reach for b in reach if abs(a) + abs(b - a) + abs(longer - b) <= max_edits]


def _two_segments(key: Column, length: Column, count: int, i: Column, j: Column, move_i: Column, move_j: Column) -> Column:
    """A hash of the segments i and j that a key of ``length`` has, as found in ``key`` at their moved places."""
    def segment(k: Column, move: Column) -> Column:
        start, end = F.floor(k * length / count), F.floor((k + 1) * length / count)
        return F.when(start + move >= 0, F.substring(key, (start + move + 1).cast("int"), (end - start).cast("int")))

    parts = [segment(i, move_i), segment(j, move_j)]
    return F.when(parts[0].isNotNull() & parts[1].isNotNull(), F.xxhash64(length, i, j, *parts))


def _long_candidates(keys: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of keys, each of at least :data:`LONG` characters, that share two segments."""
    key, count = F.col("key"), max_edits + 2
    zero = F.lit(0)
    own = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in itertools.combinations(range(count), 2)])
    moves = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("i", "j", "longer", "a", "b"), m)]) for m in _moves(max_edits)])
    shorter = keys.select(key.alias("a"), F.explode(F.transform(own, lambda s: _two_segments(
        key, F.length(key), count, s["i"], s["j"], zero, zero))).alias("segments"))
    longer = keys.select(key.alias("b"), F.explode(F.transform(moves, lambda m: _two_segments(
        key, F.length(key) - m["longer"], count, m["i"], m["j"], m["a"], m["b"]))).alias("segments"))
    return shorter.join(longer, "segments").where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def linked_keys(keys: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct keys within ``max_edits`` edits."""
    # A short key may be linked to one that is longer by the edits.
    short = keys.where(F.length("key") < LONG + max_edits)
    variants = short.select("key", F.explode(deletion_variants(F.col("key"), max_edits)).alias("variant"))
    left = variants.select(F.col("key").alias("a"), "variant")
    right = variants.select(F.col("key").alias("b"), "variant")
    candidates = left.join(right, "variant").where(F.col("a") < F.col("b")).select("a", "b").unionByName(
        _long_candidates(keys.where(F.length("key") >= LONG), max_edits)).distinct()
    return candidates.where(F.levenshtein("a", "b", max_edits) >= 0)


def spelling_groups(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """(provider, group_name, group_size) for distinct ``provider`` names."""
    # The distinct names come from a full pass over the requests; they are
    # materialised once so that the grouping rounds do not repeat that pass.
    keyed = checkpointed(names.select("provider").distinct().withColumn("key", name_key(F.col("provider"))))
    linked = connected_components(linked_keys(keyed.select("key").distinct(), max_edits))
    grouped = keyed.join(linked.withColumnRenamed("node", "key"), "key", "left").select(
        "provider", F.coalesce("component", "key").alias("label"))
    per_group = grouped.groupBy("label").agg(
        F.min("provider").alias("group_name"), F.count(F.lit(1)).alias("group_size")
    )
    return grouped.join(per_group, "label").select("provider", "group_name", "group_size")
