"""Discovering failure categories in free-text descriptions without a preset list.

A text model is one way to sort descriptions into failure categories; this
module does the same task with Spark MLlib, so it runs over any number of
requests: descriptions are normalised (lower case, stripped, accents
removed), tokenised, weighted by TF-IDF and clustered with bisecting k-means, which splits the largest group
step by step and so avoids one catch-all cluster.  Each cluster is named by
words that its members use more than those of other clusters.

Fitting uses the distinct normalised texts (a partially aggregated
``distinct``, so a description repeated by a third of all requests costs one
row).
Identical normalised texts get identical vectors and so the same category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.text import fold_accents, strip
from servicelens.session import checkpointed

TOKEN_GAPS = r"[^\p{L}\p{N}]+"


def normalised_text(df: DataFrame) -> DataFrame:
    """Requests with a non-blank description and its normalised form ``_text``."""
    text = fold_accents(F.lower(strip(F.col("description"))))
    return df.where(F.col("description").isNotNull() & (strip(F.col("description")) != "")).withColumn(
        "_text", text
    )


def _stop_words() -> list[str]:
    words = set(StopWordsRemover.loadDefaultStopWords("spanish"))
    words |= {w.translate(str.maketrans("áéíóúü", "aeiouu")) for w in words}
    return sorted(words)


def _pipeline(k: int, seed: int) -> Pipeline:
    # Terms are hashed, so every word counts however many there are.
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_GAPS, gaps=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_terms", stopWords=_stop_words()),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << 16),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_features", p=2.0),
        BisectingKMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=20),
    ])


def _grouped(texts: DataFrame, k: int, seed: int) -> DataFrame:
    """``texts`` with the ``_cluster`` of each ``_text``; fewer than two different texts make one group."""
    distinct = texts.select("_text").distinct()
    if len(distinct.limit(2).collect()) < 2:
        return texts.withColumn("_cluster", F.lit(0))
    return _pipeline(k, seed).fit(distinct).transform(texts).select(*texts.columns, "_cluster")


def cluster_names(assigned: DataFrame) -> DataFrame:
    """(_cluster, category): the one to three words that tell each cluster's members best from the others.

    ``assigned`` holds distinct raw descriptions with their request count ``_n`` and ``_cluster``.  Words are ranked by
    how many requests of the cluster use them, weighted by how rare they are in other clusters; stop words come last.
    A description without letters or digits counts as one word.
    """
    lowered = F.lower(strip(F.col("description")))
    split = F.filter(F.split(lowered, TOKEN_GAPS), lambda w: w != "")
    words = F.when(F.size(split) > 0, split).otherwise(F.slice(F.split(lowered, r"\s+"), 1, 1))
    uses = assigned.select("_cluster", "_n", F.explode(F.array_distinct(words)).alias("_word")).groupBy(
        "_cluster", "_word").agg(F.sum("_n").alias("_uses"))
    everywhere = uses.groupBy("_word").agg(F.sum("_uses").alias("_all"))
    telling = F.col("_uses") * F.col("_uses") / F.col("_all")
    order = [fold_accents(F.col("_word")).isin(_stop_words()), F.desc("_telling"), F.col("_word")]
    ranked = uses.join(everywhere, "_word").withColumn("_telling", telling).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_cluster").orderBy(*order))).where("_rank <= 3")
    return ranked.groupBy("_cluster").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("_rank", "_word"))), lambda s: s["_word"]), " ").alias("category"))


def discover_failures(requests: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """(request_id, category) for every request with a non-blank description.

    ``category`` names one of at most ``k`` groups learned from the texts,
    made of one to three words found in its members' descriptions.  The
    distinct descriptions are grouped and written once; every request then
    takes the category of its description.
    """
    kept = normalised_text(requests)
    descriptions = checkpointed(kept.groupBy("description", "_text").agg(F.count(F.lit(1)).alias("_n")))
    assigned = checkpointed(_grouped(descriptions, k, seed))
    named = assigned.join(cluster_names(assigned), "_cluster").select("description", "category")
    return kept.select("request_id", "description").join(named, "description").select("request_id", "category")
