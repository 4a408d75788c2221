"""Approximate aggregates: distinct machines, repair-time quantiles, heavy-hitter providers.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), whose partial states combine map-side, so their memory
per group stays fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import rules


def distinct_machines_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct machine labels per registration month, with the exact request count.

    ``rsd`` is the HyperLogLog++ relative standard deviation; 0.01 keeps the
    estimate within a few percent with overwhelming probability.
    """
    return (
        clean.where(F.col("month_start").isNotNull() & F.col("machine").isNotNull())
        .groupBy("month_start")
        .agg(F.approx_count_distinct("machine", rsd).alias("machines"), F.count(F.lit(1)).alias("requests"))
    )


def repair_days_quantiles(clean: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median, 90th and 99th percentile of repair days per asset class.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1/accuracy`` of the group's size.  Both aggregates skip
    nulls; a filter on the derived days would parse every date once more for each use.
    """
    q = F.percentile_approx("repair_days", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("asset_class")
        .agg(F.count("repair_days").alias("repaired"), q.alias("_q"))
        .where(F.col("repaired") > 0)
        .select(
            "asset_class",
            "repaired",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def heavy_provider_counts(normalised: DataFrame, share: float = 0.01) -> DataFrame:
    """Outside providers holding at least ``share`` of all outside-provider requests.

    Counting per provider is a partially aggregated group-by whose state is one
    counter per provider, so the counts are exact (well inside any error bound)
    at the cost of a sketch.  The total comes from the same aggregated groups
    as a scalar subquery.
    """
    external = normalised.where(~F.col("provider").isin(list(rules.EXCLUDED_PROVIDERS)))
    counts = external.groupBy("provider").agg(F.count(F.lit(1)).alias("requests"))
    total = counts.select(F.sum("requests")).scalar()
    return counts.where(F.col("requests") >= F.lit(share) * total)
