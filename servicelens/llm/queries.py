"""Jobs ``(spark, tables_dir) -> DataFrame`` that apply the operators to whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm import context_mixing, decontamination, encoding, language_id, mixing, quality, secret_scan, simhash, surrogates, token_alignment, token_files, vector_search
from servicelens.session import job_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _tokenizer(path: str | None) -> str:
    return encoding.tokenizer_definition(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids to seekable files in the shared folder and read them back."""
    path = job_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer(tokenizer_path))
    return token_files.token_file_summary(spark, path)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual its links between them are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align(docs, _tokenizer(os.path.join(folder, "byte_bpe_50k.json")), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return token_alignment.count_links(aligned.select(*[c for c in aligned.columns if c != "groups"], digest))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2 and 1 takes."""
    counts = mixing.mixed_counts(_table(spark, tables_dir, "documents"))
    return counts.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"))


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document, from its id; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones; 0.7 or more is predicted good."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "text")
    network = quality.fit(docs.where(~F.col("held_out")), _table(spark, tables_dir, "labels"))
    return quality.score(docs, network).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, up to a fifth of its words replaced."""
    found = decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumn("item_id", F.col("item_id").cast("long"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the pattern spans, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.fit(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth id, among all rows."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "text")
    return context_mixing.score(docs, ~F.col("held_out"))


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)
