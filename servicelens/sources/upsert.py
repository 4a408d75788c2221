"""A keyed table kept current by upserts: one row per key, the row with the greatest version wins.

Storage is merge-on-read, as in log-structured tables:

    <root>/delta/batch=<n>/   rows of upsert batch n, already reduced to one row per key
    <root>/base/upto=<n>/     a compaction: the table's content after the batches it names, at most n
    <root>/merged/upto=<n>/   the numbers of these batches
    <root>/reserved/<n>       a batch number that a writer has taken

An upsert writes only its own batch folder, so its cost grows with the batch,
not the table.  A read unions the newest base with all batches that it does
not hold, late ones included, and keeps each key's winning row.  Writing a batch folder again replaces it, so
re-running a batch (a task or stream retry) leaves the table unchanged, and
because the winner is chosen by version, never by arrival, batches may come
in any order.  Every folder is immutable once committed, so a reader that
listed the table keeps a consistent view while new batches land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servicelens.operators.current import latest_versions
from servicelens.sources import storage


class UpsertTable:
    """Keyed table at ``root`` holding, per ``key``, the row with the greatest (or smallest) ``version``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str = "request_id",
                 version: str = "updated_at", newest: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.version = version
        self.newest = newest

    @property
    def _delta(self) -> str:
        return f"{self.root}/delta"

    @property
    def _base(self) -> str:
        return f"{self.root}/base"

    def batches(self) -> list[int]:
        """Committed upsert batch numbers."""
        return storage.partition_values(self.spark, self._delta, "batch")

    def next_batch(self) -> int:
        """A batch number after all committed ones that no other writer gets."""
        last = storage.last_partition(self.spark, self._delta, "batch")
        return storage.reserve_number(self.spark, f"{self.root}/reserved", 0 if last is None else last + 1)

    def _merged(self, upto: int | None) -> list[int]:
        """The batches that the base ``upto`` holds."""
        if upto is None:
            return []
        rows = self.spark.read.schema("batch long").parquet(f"{self.root}/merged/upto={upto}")
        return [r["batch"] for r in rows.select("batch").collect()]

    def merge(self, rows: DataFrame, batch: int | None = None, unique: bool = False) -> int:
        """Upsert ``rows`` as batch ``batch`` (default: the next number); returns the batch number.

        ``unique`` says that no two rows share a key, which saves a shuffle.
        """
        batch = self.next_batch() if batch is None else batch
        reduced = rows.select(*self.schema.fieldNames())
        if not unique:
            reduced = latest_versions(reduced, self.key, self.version, self.newest)
        reduced.write.mode("overwrite").parquet(f"{self._delta}/batch={batch}")
        return batch

    def read_batch(self, batch: int) -> DataFrame:
        """The rows of one upsert batch, one per key."""
        return self.spark.read.schema(self.schema).parquet(f"{self._delta}/batch={batch}")

    def read(self, as_of: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """One winning row per key, counting batches up to ``as_of`` (default: all).

        ``keys`` (a one-column DataFrame of keys) restricts the read to those
        keys before the per-key reduction, so looking up a micro-batch's keys
        shuffles only their rows.  Compacted files hold ranges of keys, so
        files outside the range of ``keys`` are not read.
        """
        upto = storage.last_partition(self.spark, self._base, "upto", as_of)
        parts = []
        if upto is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self._base}/upto={upto}"))
        others = [b for b in storage.partition_values(self.spark, self._delta, "batch", known=self._merged(upto))
                  if as_of is None or b <= as_of]
        if others:
            paths = [f"{self._delta}/batch={b}" for b in others]
            parts.append(self.spark.read.schema(self.schema).parquet(*paths))
        if not parts:
            # The filter tells Spark that there are no rows, so it drops joins with them.
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        if keys is not None:
            low, high = keys.agg(F.min(self.key), F.max(self.key)).first()
            union = union.where(F.col(self.key).between(F.lit(low), F.lit(high)))
            union = union.join(keys.select(self.key).distinct(), self.key, "left_semi")
        if (upto is not None) + len(others) == 1:
            # A single folder has one row per key.
            return union
        return latest_versions(union, self.key, self.version, self.newest)

    def compact(self) -> int | None:
        """Write the current content as a new base; later reads start from it.  Returns its batch number."""
        upto = storage.last_partition(self.spark, self._delta, "batch")
        last = storage.last_partition(self.spark, self._base, "upto")
        if upto is not None and upto != last:
            # Batches that are committed from here on are not held by the new base, whatever their number.
            held = self._merged(last)
            held += storage.partition_values(self.spark, self._delta, "batch", known=held)
            self.spark.createDataFrame([(b,) for b in held if b <= upto], "batch long").coalesce(1).write.mode("overwrite").parquet(
                f"{self.root}/merged/upto={upto}")
            self.read(as_of=upto).repartitionByRange(self.key).sortWithinPartitions(self.key).write.mode("overwrite").parquet(f"{self._base}/upto={upto}")
        return upto


def changed_rows(table: UpsertTable, incoming: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` as batch ``batch``; return the rows that it replaces and the rows replacing them.

    The batch is reduced to one row per key once, as it is stored, and read
    from there.  It is compared with the table as of the batch before it, so
    a repeated batch gives the same.  Returns ``(old, new)``: the stored rows
    that lose (empty for new keys) and the incoming rows that win.
    """
    key, version = table.key, table.version
    table.merge(incoming, batch)
    rows = table.read_batch(batch)
    stored = table.read(as_of=batch - 1, keys=rows.select(key))
    old_v = stored.select(key, F.col(version).alias("_old_v"))
    cand = rows.join(old_v, key, "left")
    better = (F.col(version) > F.col("_old_v")) if table.newest else (F.col(version) < F.col("_old_v"))
    winners = cand.where(F.col("_old_v").isNull() | better).drop("_old_v")
    losers = stored.join(winners.select(key), key, "left_semi")
    return losers, winners
