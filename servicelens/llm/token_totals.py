"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes holds new, revised and deleted documents.  Each document it names is first taken out with the counts that
earlier batches gave it, then put in with its new ones.  These signed rows are the ledger; their sums by group are the
batch's delta, and totals are the sum of all deltas, so unchanged documents are never read again.

A batch is committed once its delta is complete.  Until then its rows don't count, and a batch that is applied again after
its commit changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm.encoding import text_encoder
from servicelens.sources import storage

GROUP = ("source", "lang", "tokenizer")
_LEDGER = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"


def token_counts(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the number of ids of its text, in place of the text; 0 for null."""
    kept = [c for c in docs.columns if c not in (text_col, "tokens")]
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in batches:
            counts = [len(ids) for ids in encoder.encode(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(len(kept))], pa.array(counts, pa.int64())],
                                             names=[*kept, "tokens"])

    own = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*own, F.lit(0).cast("long").alias("tokens")).schema
    return docs.select(*own, F.col(f"`{text_col}`").alias("_text")).mapInArrow(run, schema)


def _committed(spark: SparkSession, path: str, part: str) -> list[str]:
    return [f"{path}/{part}/batch={b}" for b in storage.partition_values(spark, f"{path}/deltas", "batch")]


def apply_changes(changes: DataFrame, path: str, batch: int, definition: str, tokenizer: str) -> bool:
    """Commit ``changes`` (doc_id, text, source, lang, deleted) as number ``batch``; False if that was done before.

    ``deleted`` may be null, which means no.  Of several rows with one id, the one with the greatest ``version`` counts, if
    there is such a column, and of equal ones that with the largest hash of its content.  Rows without an id are new documents that no later batch can name; deletions without one have no effect.
    """
    spark = changes.sparkSession
    if storage.is_complete(spark, f"{path}/deltas/batch={batch}"):
        return False
    content = F.struct("text", *[F.col(c).cast("string").alias(c) for c in ("source", "lang")],
                       F.coalesce("deleted", F.lit(False)).alias("deleted"))
    version = F.col("version") if "version" in changes.columns else F.lit(0)
    rows = changes.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("c"), version.alias("v"))
    named = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max_by("c", F.struct("v", F.xxhash64("c"))).alias("c"))
    rows = named.unionByName(rows.where("doc_id IS NULL").drop("v")).select("doc_id", "c.*").where("NOT deleted").drop("deleted")
    added = token_counts(rows, definition).select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "tokens")

    earlier = _committed(spark, path, "ledger")
    ledger = spark.read.schema(_LEDGER).parquet(*earlier) if earlier else spark.createDataFrame([], _LEDGER)
    taken_out = ledger.join(changes.select(F.col("doc_id").cast("long")).distinct(), "doc_id", "left_semi").groupBy(
        "doc_id", *GROUP).agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where(
        "documents != 0")
    # Left by an attempt that didn't commit, if anything.
    added.unionByName(taken_out).write.mode("overwrite").parquet(f"{path}/ledger/batch={batch}")
    signed = spark.read.schema(_LEDGER).parquet(f"{path}/ledger/batch={batch}")
    signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.mode(
        "overwrite").parquet(f"{path}/deltas/batch={batch}")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches; groups without documents are left out."""
    deltas = _committed(spark, path, "deltas")
    schema = _LEDGER.partition(", ")[2]
    rows = spark.read.schema(schema).parquet(*deltas) if deltas else spark.createDataFrame([], schema)
    return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0")
