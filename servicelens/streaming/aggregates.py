"""Running aggregates over current request state, kept correct by retraction.

When a newer version of a request arrives, its old contribution is
subtracted and its new one added, so a request always counts once, in the
group and with the cost of its current row.  Each micro-batch adds its signed
changes to the totals of the one before and writes the new totals to
``<root>/batch=<id>/``; the newest folder is the running result.  Changes and
totals are taken as they were before the micro-batch, so replaying it after a
restart rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions.parsing import SPEND_TYPE
from servicelens.sources import storage
from servicelens.sources.upsert import UpsertTable, changed_rows


class RetractingAggregate:
    """Requests and spend per ``keys`` over the current rows, with the totals stored after every micro-batch."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 contribution: Callable[[DataFrame], DataFrame], schema: str):
        """``contribution`` maps current-version rows to (keys..., requests, spend);
        ``schema`` is the result's DDL, used when nothing has been recorded yet."""
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.contribution = contribution

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        part = self.contribution(rows)
        return part.select(
            *self.keys,
            (F.col("requests") * sign).cast("bigint").alias("requests"),
            (F.col("spend") * sign).cast(SPEND_TYPE).alias("spend"),
        )

    def record(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Write the totals after replacing ``old`` rows by ``new`` rows in batch ``batch_id``."""
        parts = self.read(upto=batch_id - 1).select(*self.keys, "requests", "spend").unionByName(
            self._signed(new, 1)).unionByName(self._signed(old, -1))
        totals = parts.groupBy(*self.keys).agg(
            F.sum("requests").cast("bigint").alias("requests"), F.sum("spend").cast(SPEND_TYPE).alias("spend"))
        totals.where(F.col("requests") > 0).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read(self, upto: int | None = None) -> DataFrame:
        """The running result, after batch ``upto`` if given: one row per group that has requests."""
        last = storage.last_partition(self.spark, self.root, "batch", upto)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={last}")

    def apply(self, current: UpsertTable, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: upsert the table, and record the change against the table before it."""
        old, new = changed_rows(current, batch, batch_id)
        self.record(old, new, batch_id)
