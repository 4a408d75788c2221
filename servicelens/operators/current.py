"""The request change feed reduced to current state, and feed-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(feed: DataFrame, key: str = "request_id", version: str = "updated_at",
                    newest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or, with ``newest=False``, smallest) version.

    Rows equal in (key, version) are copies, so the pick among them does not
    matter.  ``row_number() ... = 1`` plans with a partial per-partition group
    limit before the shuffle, so exact repeats and superseded versions that
    share a partition are dropped map-side.
    """
    order = F.col(version).desc() if newest else F.col(version).asc()
    w = Window.partitionBy(key).orderBy(order)
    return feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_requests(feed: DataFrame) -> DataFrame:
    """The current state of each request: its row with the greatest ``updated_at``.

    Arrival order does not matter; a late row wins only when its ``updated_at``
    is greater.  All columns are returned unchanged.
    """
    return latest_versions(feed)


def feed_quality_summary(feed: DataFrame) -> DataFrame:
    """Rows, requests, exact repeats and superseded versions of the change feed.

    Rows are told apart by request, version and a 64-bit hash of all columns
    (nulls and NaN compare equal), so only those three are shuffled.
    """
    content = F.xxhash64(*feed.columns, *[F.col(c).isNull() for c in feed.columns])
    distinct_rows = feed.groupBy("request_id", "updated_at", content.alias("_content")).agg(F.count(F.lit(1)).alias("_n"))
    totals = distinct_rows.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("feed_rows"),
        F.count_distinct("request_id").alias("requests"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.select(
        "feed_rows",
        "requests",
        "distinct_rows",
        (F.col("feed_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("requests")).alias("superseded"),
    )
