"""Breakdowns over the whole request history (every year and asset class).

All are hash aggregates with map-side partial aggregation, so the hot
location and the supervisors who own most requests are combined per task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import rules
from servicelens.operators.metrics import count_and_spend, mttr_by, spend, top_k_per_group
from servicelens.session import checkpointed


def spend_by_category(clean: DataFrame) -> DataFrame:
    """Requests and spend per category label, with the label's asset class."""
    return (
        clean.where(F.col("category").isNotNull())
        .groupBy("category", "asset_class")
        .agg(F.count(F.lit(1)).alias("requests"), spend().alias("spend"))
    )


def monthly_urgency_mix(normalised: DataFrame) -> DataFrame:
    """Requests and spend per registration month and urgency level."""
    return count_and_spend(normalised, "month_start", "urgency")


def requests_by_location_month(clean: DataFrame) -> DataFrame:
    """Requests and spend per location and registration month."""
    return count_and_spend(clean, "location", "month_start")


def provider_monthly_spend(normalised: DataFrame) -> DataFrame:
    """Requests and spend per outside provider and registration month."""
    external = normalised.where(~F.col("provider").isin(list(rules.EXCLUDED_PROVIDERS)))
    return count_and_spend(external, "provider", "month_start")


def spend_by_asset_class_month(clean: DataFrame) -> DataFrame:
    """Requests and spend per registration month and asset class ('Otros' included)."""
    return count_and_spend(clean, "month_start", "asset_class")


def spend_by_facility(clean: DataFrame) -> DataFrame:
    """Requests, spend and mean repair days per facility (requests without one are dropped)."""
    return (
        clean.where(F.col("facility").isNotNull())
        .groupBy("facility")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            spend().alias("spend"),
            F.avg("repair_days").cast("double").alias("mttr_days"),
        )
    )


def owner_workload(clean: DataFrame) -> DataFrame:
    """Per responsible employee label: requests, still undelivered, spend, mean repair days."""
    return (
        clean.where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("delivered_at").isNull()).alias("undelivered"),
            spend().alias("spend"),
            F.avg("repair_days").cast("double").alias("mttr_days"),
        )
    )


def mttr_by_location(clean: DataFrame) -> DataFrame:
    """Mean time to repair per location."""
    return mttr_by(clean, "location")


def mttr_by_machine(clean: DataFrame) -> DataFrame:
    """Mean time to repair per machine label."""
    return mttr_by(clean, "machine")


def urgent_share_by_location(normalised: DataFrame) -> DataFrame:
    """Requests, urgent requests and urgent share (percent) per location."""
    n = F.count(F.lit(1))
    urgent = F.count_if(F.col("urgency") == rules.URGENT)
    return (
        normalised.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(n.alias("requests"), urgent.alias("urgent"), (urgent * 100.0 / n).alias("urgent_pct"))
    )


def top_machines_per_location(clean: DataFrame, k: int = rules.TOP_K) -> DataFrame:
    """Each location's k most-serviced machines."""
    return top_k_per_group(clean, "location", "machine", k)


def backlog_by_location_month(clean: DataFrame) -> DataFrame:
    """Per location and month: requests registered, delivered, and still open when the month ends.

    Months run from the first to the last registration month; those without any of the three are left out.  A request
    without a delivery date stays open, one delivered in or before its registration month is never open at an end.
    Requests are first counted per location and pair of months.  Those counts are written once, and all else is
    worked out from them, so the running sums see at most a few rows for each month.
    """
    delivered = F.trunc(F.col("delivered_at").cast("date"), "month")
    groups = checkpointed(
        clean.where(F.col("location").isNotNull() & F.col("month_start").isNotNull())
        .groupBy("location", "month_start", delivered.alias("_delivered")).agg(F.count(F.lit(1)).alias("_n"))
    )
    last = groups.select(F.max("month_start")).scalar()
    none, n = F.lit(0).cast("bigint"), F.col("_n")
    opened = F.col("_delivered").isNull() | (F.col("_delivered") > F.col("month_start"))
    arrivals = groups.select("location", "month_start", n.alias("registered"), none.alias("delivered"),
                             F.when(opened, n).otherwise(none).alias("_change"))
    deliveries = groups.where(F.col("_delivered").between(groups.select(F.min("month_start")).scalar(), last)).select(
        "location", F.col("_delivered").alias("month_start"), none.alias("registered"), n.alias("delivered"),
        F.when(opened, -n).otherwise(none).alias("_change"))
    months = arrivals.union(deliveries).groupBy("location", "month_start").agg(
        *[F.sum(c).alias(c) for c in ("registered", "delivered", "_change")])
    in_order = Window.partitionBy("location").orderBy("month_start")
    following = F.coalesce(F.lead("month_start").over(in_order), F.add_months(F.col("_last"), 1))
    spans = months.withColumn("_last", last).select(
        "location", "month_start", "registered", "delivered",
        F.sum("_change").over(in_order).alias("open_at_end"), following.alias("_next"))
    # The open requests stay the same until the location's next month with a change.
    month = F.explode(F.sequence("month_start", F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH")))
    first = F.col("month") == F.col("month_start")
    return spans.withColumn("month", month).select(
        "location", F.col("month").alias("month_start"),
        F.when(first, F.col("registered")).otherwise(none).alias("registered"),
        F.when(first, F.col("delivered")).otherwise(none).alias("delivered"), "open_at_end",
    ).where("registered > 0 OR delivered > 0 OR open_at_end > 0")
