"""Structured Streaming over the request change feed: source, triggers and exactly-once upserts.

Every stream here writes through ``foreachBatch`` into tables whose batch
folders are keyed by the micro-batch id.  Spark replays an uncommitted
micro-batch with the same id after a restart, and rewriting a batch folder
replaces it, so each micro-batch takes effect exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from servicelens.sources import storage
from servicelens.sources.schemas import SERVICE_REQUESTS


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``source`` (a folder of parquet files, or one file) as a stream.

    The declared schema is required: a stream must not infer types from
    whichever file arrives first.
    """
    reader = spark.readStream.schema(SERVICE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if not storage.is_dir(spark, path):
        # A single file: the stream source only lists folders or glob patterns,
        # so the file becomes a glob that matches exactly it, under its folder.
        reader = reader.option("basePath", os.path.dirname(path))
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


# Upsert tables written by a stream are compacted every this many micro-batches,
# so a read lists one base and at most this many batch folders.
COMPACT_EVERY = 20


def maybe_compact(table, batch_id: int, every: int = COMPACT_EVERY) -> None:
    """Compact ``table`` after every ``every``-th micro-batch.

    Safe to repeat: a replayed batch reads the table as of the batch before
    it, and reads as of an earlier batch ignore newer compactions.
    """
    if every and (batch_id + 1) % every == 0:
        table.compact()


def run_batches(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``apply(micro_batch, batch_id)`` over ``stream`` with progress kept at ``checkpoint``.

    Without ``processing_time`` the query processes everything available and
    stops (``availableNow``); with it, it runs on that timer until stopped.  ``apply``
    should read the micro-batch once: each action reads its files again.
    """
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
