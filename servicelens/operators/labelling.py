"""Learning failure categories from the requests that a text model has classified."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions.text import fold_accents, strip
from servicelens.operators.discover import TOKEN_GAPS
from servicelens.session import checkpointed


def _predicted(texts: DataFrame, examples: DataFrame) -> DataFrame:
    """(_text, category) of texts without an example, by naive Bayes on their words."""
    def worded(df: DataFrame) -> DataFrame:
        return df.withColumn("_folded", fold_accents(F.col("_text")))

    indexer = StringIndexer(inputCol="category", outputCol="_label").fit(examples)
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="_folded", outputCol="_words", pattern=TOKEN_GAPS, gaps=True),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << 16),
        NaiveBayes(featuresCol="_features", labelCol="_label", weightCol="_n", predictionCol="_predicted"),
    ]).fit(worded(indexer.transform(examples)))
    names = IndexToString(inputCol="_predicted", outputCol="category", labels=indexer.labels)
    return names.transform(model.transform(worded(texts))).select("_text", "category")


def label_failures(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """(request_id, listed, category) for every request with a description that is not blank.

    ``assignments`` lists requests under categories; ``listed`` tells whether a request is among them.  The category
    depends on the description alone, in lower case and without outer white space.  A description that has examples
    takes the category most of them are listed under (ties to the greater name); any other takes the one that its
    words make most likely.  Without examples there are no rows.

    Each category's word weights are held in the driver, so the categories should come from a fixed list.
    """
    described = F.col("description").isNotNull() & (strip(F.col("description")) != "")
    ids = assignments.where(F.col("request_id").isNotNull()).select("request_id", "category").distinct()
    listed = ids.select("request_id").distinct().withColumn("listed", F.lit(True))
    kept = checkpointed(
        requests.where(described).select("request_id", F.lower(strip(F.col("description"))).alias("_text"))
        .join(listed, "request_id", "left")
        .select("request_id", F.coalesce("listed", F.lit(False)).alias("listed"), "_text")
    )
    examples = checkpointed(kept.where("listed").join(ids, "request_id").groupBy("_text", "category").agg(
        F.count(F.lit(1)).alias("_n")))
    if examples.isEmpty():
        return kept.select("request_id", "listed", F.lit(None).cast("string").alias("category")).where(F.lit(False))
    known = examples.groupBy("_text").agg(F.max_by("category", F.struct("_n", "category")).alias("category"))
    others = kept.select("_text").distinct().join(known, "_text", "left_anti")
    named = known.unionByName(_predicted(others, examples))
    return kept.join(named, "_text").select("request_id", "listed", "category")
