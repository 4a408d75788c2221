"""How long each machine stood still for repairs, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.parsing import parse_timestamp, wall_clock_micros

_DAY = 86_400


def _seconds(ts: Column) -> Column:
    return F.floor(wall_clock_micros(ts) / F.lit(1_000_000)).cast("long")


def machine_downtime(current: DataFrame, machines: DataFrame) -> DataFrame:
    """(machine_id, month_start, repairs, down_seconds, down_pct) for every month in which a machine was down.

    A repair lasts from service to delivery; requests without both, or with a delivery that is not later, are left out.
    Repairs are split where months end, and time that several repairs share counts once.

    Repairs that start in the same second of a month are merged first.  So a month of the busiest machine is never more
    rows than it has seconds, however many requests there are.
    """
    repairs = (
        current.where(F.col("machine_id").isNotNull())
        .select("machine_id", parse_timestamp(F.col("serviced_at")).alias("_from"),
                parse_timestamp(F.col("delivered_at")).alias("_to"))
        .where(F.col("_from") < F.col("_to"))
        .join(machines.select("machine_id"), "machine_id", "left_semi")
    )
    months = F.sequence(F.trunc(F.to_date("_from"), "month"), F.trunc(F.to_date("_to"), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    month_seconds = F.day(F.last_day("month_start")).cast("long") * _DAY
    begin = F.datediff("month_start", F.lit("1970-01-01").cast("date")).cast("long") * _DAY
    pieces = repairs.select(
        "machine_id", _seconds(F.col("_from")).alias("_from"), _seconds(F.col("_to")).alias("_to"),
        F.explode(months).alias("month_start"),
    ).select(
        "machine_id", "month_start",
        F.greatest(F.col("_from") - begin, F.lit(0)).alias("_from"),
        F.least(F.col("_to") - begin, month_seconds).alias("_to"),
    ).where("_from < _to")

    merged = pieces.groupBy("machine_id", "month_start", "_from").agg(
        F.max("_to").alias("_to"), F.count(F.lit(1)).alias("_repairs"))
    earlier = Window.partitionBy("machine_id", "month_start").orderBy("_from").rowsBetween(
        Window.unboundedPreceding, -1)
    down_until = F.greatest("_from", F.coalesce(F.max("_to").over(earlier), F.lit(0)))
    added = merged.withColumn("_added", F.greatest(F.col("_to") - down_until, F.lit(0)))
    return added.groupBy("machine_id", "month_start").agg(
        F.sum("_repairs").alias("repairs"), F.sum("_added").alias("down_seconds"),
    ).withColumn("down_pct", F.col("down_seconds") * 100.0 / month_seconds)
