"""Finding delivered requests whose descriptions resemble those of open ones.

Two descriptions are as similar as the share of their distinct words that both have.  Requests with the same words are
searched once.  The search goes from very similar to hardly similar: two sets of words that share much of both must
share one of their rarest words, so each pass looks up only so many rare words as its similarity needs, and leaves the
common words to the few descriptions for which no earlier pass found enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.text import fold_accents
from servicelens.operators.discover import TOKEN_GAPS
from servicelens.session import checkpointed

# Least similarity of each pass, in tenths.  The first takes equal sets, the last whatever shares a word.
PASSES = (10, 7, 5, 3, 0)


def distinct_words(text: Column) -> Column:
    """The distinct runs of letters and digits of a text, without case and accents, sorted."""
    runs = F.split(fold_accents(F.lower(text)), TOKEN_GAPS)
    return F.array_sort(F.array_distinct(F.filter(runs, lambda w: w != "")))


def _rarest_first(sets: DataFrame) -> DataFrame:
    """(set, words) with the words that fewest sets have in front."""
    words = sets.select("set", F.explode("words").alias("word"))
    use = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    ordered = F.array_sort(F.collect_list(F.struct("uses", "word")))
    return words.join(use, "word").groupBy("set").agg(ordered["word"].alias("words"))


def _lookups(sets: DataFrame, tenths: int, side: str) -> DataFrame:
    """One row for each key under which a set must be looked up to find all that are similar enough."""
    size = F.size("words")
    needed = F.greatest(F.ceil(size * tenths / F.lit(10)).cast("int"), F.lit(1))
    keys = F.array("set") if tenths == 10 else F.slice("words", F.lit(1), size - needed + 1)
    keyed = sets.withColumn("keys", keys)
    return keyed.select(F.explode("keys").alias("key"), *[F.col(c).alias(f"{side}_{c}") for c in keyed.columns])


def _nearest(waiting: DataFrame, candidates: DataFrame, tenths: int, k: int) -> DataFrame:
    """(set, similarity, request, rank): the ``k`` best candidates among those at least so similar."""
    pairs = _lookups(waiting, tenths, "q").join(_lookups(candidates, tenths, "c"), "key")
    q_size, c_size = F.size("q_words"), F.size("c_words")
    pairs = pairs.where((c_size * 10 >= q_size * tenths) & (q_size * 10 >= c_size * tenths))
    # Sets that share several keys meet under each; only the first counts.
    pairs = pairs.where(F.array_intersect("q_keys", "c_keys")[0] == F.col("key"))
    shared = F.size(F.array_intersect("q_words", "c_words"))
    pairs = pairs.select(F.col("q_set").alias("set"), "c_requests", shared.alias("shared"),
                         (q_size + c_size - shared).alias("all")).where(F.col("shared") * 10 >= F.col("all") * tenths)
    pairs = pairs.select("set", (F.col("shared") / F.col("all")).alias("similarity"), F.col("c_requests").alias("requests"))

    def best(df: DataFrame, newest: str) -> DataFrame:
        order = Window.partitionBy("set").orderBy(F.desc("similarity"), F.desc(newest))
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # The k best requests are in the k best sets.
    sets = best(pairs.withColumn("newest", F.col("requests")[0]["request_id"]), "newest")
    each = sets.select("set", "similarity", F.explode("requests").alias("request"))
    return best(each.withColumn("newest", F.col("request.request_id")), "newest").drop("newest")


def similar_repairs(clean: DataFrame, k: int = 5) -> DataFrame:
    """(request_id, rank, similar_id, similarity, repair_days, cost): for every open request, the ``k`` delivered ones
    with the most similar descriptions.

    Ties go to the greater request id.  Requests without words are left out, and candidates must share a word, so an
    open request may have fewer rows or none.
    """
    requests = clean.select("request_id", "repair_days", "cost", F.col("delivered_at").isNull().alias("open"),
                            distinct_words(F.col("description")).alias("words")).where(F.size("words") > 0)
    requests = checkpointed(requests.withColumn("set", F.sha2(F.array_join("words", " "), 256)))
    sets = checkpointed(_rarest_first(requests.groupBy("set").agg(F.first("words").alias("words"))))

    newest = Window.partitionBy("set").orderBy(F.desc("request_id"))
    delivered = requests.where("NOT open").withColumn("place", F.row_number().over(newest)).where(F.col("place") <= k)
    delivered = delivered.groupBy("set").agg(F.reverse(F.array_sort(F.collect_list(
        F.struct("request_id", "repair_days", "cost")))).alias("requests"))
    candidates = checkpointed(sets.join(delivered, "set"))
    opened = requests.where("open").select("request_id", "set")
    waiting = checkpointed(sets.join(opened, "set", "left_semi"))

    found = []
    for tenths in PASSES:
        near = checkpointed(_nearest(waiting, candidates, tenths, k))
        if tenths == PASSES[-1]:
            found.append(near)
            break
        complete = near.where(F.col("rank") == k).select("set")
        found.append(near.join(complete, "set", "left_semi"))
        waiting = checkpointed(waiting.join(complete, "set", "left_anti"))
    return opened.join(reduce(DataFrame.unionByName, found), "set").select(
        "request_id", "rank", F.col("request.request_id").alias("similar_id"), "similarity",
        F.col("request.repair_days").alias("repair_days"), F.col("request.cost").alias("cost"))
