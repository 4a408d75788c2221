"""A materialised table reused for a fixed lifetime, then rebuilt on the next access.

Each build is written to its own folder, ``<root>/v=<build epoch millis>/``,
partitioned by a column (by default ``year``; null values get their own
partition).  A build never touches an older one, so a reader that started on
an older build keeps reading it whole.  The newest committed build younger
than the lifetime is reused; the first access after that rebuilds.  Of several
readers that find it too old, one takes a lease (a marker file) and builds; the
others wait for its build.  The builder renews its lease all the time, so if it
is lost, the lease soon runs out and the next reader builds.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.sources import storage

DEFAULT_TTL_SECONDS = 600


class Snapshot:
    """A table at ``root`` built by ``build`` and reused for ``ttl_seconds``."""

    def __init__(self, spark: SparkSession, root: str, build: Callable[[], DataFrame],
                 columns: Sequence[str], partition_by: str = "year", partition_type: str = "int",
                 ttl_seconds: float = DEFAULT_TTL_SECONDS, clock: Callable[[], float] = time.time,
                 schema: str | None = None, lease_seconds: float = 60, poll_seconds: float = 0.5):
        """``schema`` declares the table's columns; without it, a build that has no rows cannot be read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.build = build
        self.columns = list(columns)
        self.partition_by = partition_by
        self.partition_type = partition_type
        self.ttl_seconds = ttl_seconds
        self.clock = clock
        self.schema = schema
        self.lease_seconds = lease_seconds
        self.poll_seconds = poll_seconds

    def builds(self) -> list[int]:
        """Build times (epoch milliseconds) of the committed builds, oldest first."""
        return storage.partition_values(self.spark, self.root, "v")

    def read_build(self, built_at: int) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        df = reader.parquet(f"{self.root}/v={built_at}")
        return df.withColumn(self.partition_by, F.col(self.partition_by).cast(self.partition_type)).select(
            *self.columns
        )

    def rebuild(self) -> int:
        """Write a new build now and return its build time."""
        built_at = int(self.clock() * 1000)
        # Tasks write the rows where they are: dealing them out by value would shuffle the whole table once more.
        self.build().select(*self.columns).write.mode("errorifexists").partitionBy(self.partition_by).parquet(
            f"{self.root}/v={built_at}"
        )
        return built_at

    def _newest(self) -> int | None:
        return storage.last_partition(self.spark, self.root, "v")

    @contextmanager
    def _kept(self, lease: str) -> Iterator[None]:
        """Renew ``lease`` until the block ends, and give it up if the block fails."""
        ended = threading.Event()

        def renew() -> None:
            while not ended.wait(self.lease_seconds / 4):
                storage.touched(self.spark, lease)

        renewing = threading.Thread(target=renew, daemon=True)
        renewing.start()
        try:
            yield
        except BaseException:
            ended.set()
            renewing.join()
            storage.remove_marker(self.spark, lease)
            raise
        finally:
            ended.set()

    def current(self) -> int:
        """Build time of the build to use now; if the newest one is too old, one reader rebuilds it."""
        old = self._newest()
        if old is not None and self.clock() * 1000 - old < self.ttl_seconds * 1000:
            return old
        attempt = 0
        while True:
            lease = f"{self.root}/_leases/after={old}/{attempt}"
            if storage.create_marker(self.spark, lease):
                with self._kept(lease):
                    return self.rebuild()
            # Ages are taken from a marker written now, so the clocks of this machine and the storage may differ.
            now = storage.touched(self.spark, f"{self.root}/_leases/now")
            renewed = storage.marked_at(self.spark, lease)
            if renewed is None or now - renewed > self.lease_seconds:
                attempt += renewed is not None
                continue
            time.sleep(self.poll_seconds)
            newest = self._newest()
            if newest != old:
                return newest

    def get(self) -> DataFrame:
        """The rows of the current build."""
        return self.read_build(self.current())
