"""Connected components of a graph given as a table of links.

The links are rewritten until every node points straight at the smallest node
of its component.  Each round has two steps.  The first links all larger
neighbours of a node to the smallest node known there; the second links a
node's smaller neighbours, and the node itself, to the smallest of them.  The
number of rounds grows with the logarithm of the longest path, and the number
of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is linked to another one.

    ``component`` is the smallest node that can be reached.  Links with a null
    end, links of a node to itself and repeated links have no effect.
    """
    links = checkpointed(_directed(links.select("a", "b")))
    before = _summary(links)
    while True:
        links = checkpointed(_link_smaller(_link_larger(links)))
        after = _summary(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("_node"))
    return _directed(larger.join(smallest, "a").select(F.col("_node").alias("a"), F.col("_least").alias("b")))


def _link_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return _directed(moved.unionByName(smallest.select("a", F.col("_least").alias("b"))))


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    code = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(code), F.sum(F.shiftright(code, 24))).first())
