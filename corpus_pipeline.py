"""From raw documents to token files: language, near duplicates, benchmark leaks, source mix, token ids.

``run`` applies the stages in turn.  Each stage reads what the one before it wrote as Parquet to the cluster's shared
folder, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm import decontamination, encoding, language_id, mixing, simhash, token_files
from servicelens.session import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains."""
    model = language_id.train(docs)
    identified = language_id.identify(docs.withColumn("_copy", F.col("text")), model, "_copy")
    return identified.where("fits").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids to seekable files; returns place, length and checksum of each document read back from them."""
    path = job_dir(spark, "corpus-tokens")
    definition = encoding.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_token_files(docs, path, definition)
    return token_files.token_file_summary(spark, path)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``; returns the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
