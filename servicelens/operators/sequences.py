"""Order-dependent analysis of each machine's request sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.parsing import micros_between

_MICROS_PER_HOUR = 3_600_000_000


def previous_request(rows: DataFrame) -> DataFrame:
    """Add ``prev_request_id`` and ``prev_at``: the machine's request just before, by (registered_at, request_id).

    A machine with a third of all requests must not land in one task, so the
    sequence is cut into (machine, day) buckets: a window inside each bucket
    finds every predecessor but the first row's.  Only the first row of each
    day is then looked at by machine: it follows the last row of the machine's
    previous non-empty day.  Days of an unknown machine, and undated rows, are
    not continued from another day.
    """
    in_day = Window.partitionBy("machine_id", "_day").orderBy("registered_at", "request_id")
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Over the first rows only, one for each day.
    by_day = Window.partitionBy("machine_id").orderBy("registered_at")
    seq = rows.withColumn("_day", F.to_date("registered_at")).select(
        "*",
        F.row_number().over(in_day).alias("_place"),
        F.lag("request_id").over(in_day).alias("prev_request_id"),
        F.lag("registered_at").over(in_day).alias("prev_at"),
        F.last("request_id").over(whole_day).alias("_last_id"),
        F.last("registered_at").over(whole_day).alias("_last_at"),
    )
    known = F.col("machine_id").isNotNull() & F.col("registered_at").isNotNull()
    first = seq.where(F.col("_place") == 1).select(
        *rows.columns,
        F.when(known, F.lag("_last_id").over(by_day)).alias("prev_request_id"),
        F.when(known, F.lag("_last_at").over(by_day)).alias("prev_at"),
    )
    return seq.where(F.col("_place") > 1).select(*first.columns).unionByName(first)


def repeat_failures(current: DataFrame, machines: DataFrame, window_hours: int = 720) -> DataFrame:
    """Requests that follow an earlier request for the same machine within ``window_hours``.

    Only dated requests of machines that exist are considered; a machine's
    first request never appears.  ``gap_hours`` is whole hours between the two.
    """
    rows = (
        current.where(F.col("registered_at").isNotNull() & F.col("machine_id").isNotNull())
        .select("request_id", "machine_id", "registered_at")
        .join(machines.select("machine_id"), "machine_id", "left_semi")
    )
    micros = micros_between(F.col("prev_at"), F.col("registered_at"))
    return (
        previous_request(rows)
        .where(F.col("prev_request_id").isNotNull() & (micros <= F.lit(window_hours) * _MICROS_PER_HOUR))
        .select(
            "request_id",
            "machine_id",
            "prev_request_id",
            F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("bigint").alias("gap_hours"),
        )
    )
