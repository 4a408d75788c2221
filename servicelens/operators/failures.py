"""Reading stored text-model replies: validity, claimed counts, assignments and drill-down.

A reply is parsed once into Spark's VARIANT type, which keeps JSON value
types, so an integer count, a quoted id and a fractional number stay
distinguishable.  Replies are untrusted text: they are only parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.parsing import SPEND_TYPE
from servicelens.functions.text import strip

COUNTS_KEY = "Categorías"
ASSIGNMENTS_KEY = "Asignaciones"
INVALID = "invalid_json"


def reply_text(reply: Column) -> Column:
    """Reply with every '```json' and then every '```' deleted, and outer white space stripped."""
    return strip(F.replace(F.replace(reply, F.lit("```json"), F.lit("")), F.lit("```"), F.lit("")))


def parse_reply(reply: Column) -> Column:
    """The reply as a VARIANT object, or null unless the text is exactly one JSON object.

    Spark's JSON reader stops after the first value, so the text is parsed
    inside brackets: trailing prose or a second value then makes it invalid.
    """
    text = reply_text(reply)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    first = items[0]
    is_object = F.try_variant_get(first, "$", "map<string,variant>").isNotNull()
    ok = text.startswith("{") & text.endswith("}") & (F.size(items) == 1) & is_object
    return F.when(ok, first)


def _object(parsed: Column, key: str) -> Column:
    return F.try_variant_get(parsed, f"$['{key}']", "map<string,variant>")


def _integer(value: Column) -> Column:
    """A JSON integer as BIGINT; any other JSON value gives null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def _request_id(entry: Column) -> Column:
    """A listed id: a JSON integer, or a string of decimal digits read as one; else null."""
    as_text = F.try_variant_get(entry, "$", "string")
    return F.when(F.schema_of_variant(entry) == "BIGINT", F.try_variant_get(entry, "$", "bigint")).when(
        (F.schema_of_variant(entry) == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint")
    )


def _lists(assignments: Column) -> Column:
    """Category -> list of entries; values that are not lists become empty lists."""
    return F.transform_values(
        assignments, lambda _k, v: F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array())
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Per stored reply: whether it parses, how many categories it claims and ids it assigns, or its problem."""
    parsed = replies.select("batch_id", "called_at", "reply", "error", parse_reply(F.col("reply")).alias("_v"))
    counts = _object(F.col("_v"), COUNTS_KEY)
    lists = _lists(_object(F.col("_v"), ASSIGNMENTS_KEY))
    n_assigned = F.aggregate(F.map_values(lists), F.lit(0).cast("bigint"), lambda acc, x: acc + F.size(x))
    ok = F.col("_v").isNotNull()
    return parsed.select(
        "batch_id",
        "called_at",
        ok.alias("ok"),
        F.size(counts).cast("bigint").alias("_nc"),
        F.when(lists.isNotNull(), n_assigned).alias("n_assigned"),
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("reply").isNull(), F.col("error"))
        .otherwise(F.lit(INVALID))
        .alias("problem"),
    ).select(
        "batch_id", "called_at", "ok",
        F.when(F.col("_nc") >= 0, F.col("_nc")).alias("n_categories"),
        "n_assigned", "problem",
    )


def chosen_replies(replies: DataFrame) -> DataFrame:
    """Per batch, its latest reply that parses: (batch_id, parsed VARIANT).

    Retries per batch are few, and ``row_number() = 1`` runs with a partial
    per-partition limit before its shuffle.
    """
    parsed = replies.select("batch_id", "called_at", parse_reply(F.col("reply")).alias("parsed")).where(
        F.col("parsed").isNotNull()
    )
    w = Window.partitionBy("batch_id").orderBy(F.desc("called_at"))
    return parsed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select("batch_id", "parsed")


def failure_counts(replies: DataFrame) -> DataFrame:
    """Per category name: the integer counts the chosen replies claim, summed, and how many replies name it."""
    claims = chosen_replies(replies).select(
        "batch_id", F.explode(_object(F.col("parsed"), COUNTS_KEY)).alias("category", "value")
    )
    return claims.groupBy("category").agg(
        F.coalesce(F.sum(_integer(F.col("value"))), F.lit(0)).cast("bigint").alias("cases"),
        F.count(F.lit(1)).alias("batches"),
    )


def failure_assignments(replies: DataFrame) -> DataFrame:
    """One row per entry of each category's list in the chosen replies, with its 0-based position."""
    lists = chosen_replies(replies).select(
        "batch_id", F.explode(_lists(_object(F.col("parsed"), ASSIGNMENTS_KEY))).alias("category", "entries")
    )
    return lists.select("batch_id", "category", F.posexplode("entries").alias("pos", "entry")).select(
        "batch_id", "category", F.col("pos").cast("int"), _request_id(F.col("entry")).alias("request_id")
    )


def failure_count_check(replies: DataFrame) -> DataFrame:
    """Per batch and category: claimed count versus entries actually listed, and distinct ids listed.

    The two objects of a reply are merged key by key with ``map_zip_with``
    (a full outer match of their keys inside one row), so no join is needed.
    """
    chosen = chosen_replies(replies)
    counts = F.coalesce(_object(F.col("parsed"), COUNTS_KEY), F.create_map().cast("map<string,variant>"))
    lists = F.coalesce(
        _lists(_object(F.col("parsed"), ASSIGNMENTS_KEY)), F.create_map().cast("map<string,array<variant>>")
    )
    merged = F.map_zip_with(counts, lists, lambda _k, c, items: F.struct(c.alias("c"), items.alias("items")))
    rows = chosen.select("batch_id", F.explode(merged).alias("category", "m"))
    ids = F.filter(F.transform(F.col("m.items"), _request_id), lambda x: x.isNotNull())
    claimed = _integer(F.col("m.c"))
    listed = F.coalesce(F.size(F.col("m.items")), F.lit(0)).cast("bigint")
    return rows.select(
        "batch_id",
        "category",
        claimed.alias("claimed"),
        F.when(F.col("m.items").isNull(), F.lit(0).cast("bigint")).otherwise(listed).alias("listed"),
        F.coalesce(F.size(F.array_distinct(ids)), F.lit(0)).cast("bigint").alias("distinct_ids"),
    ).withColumn("agrees", F.coalesce(F.col("claimed") == F.col("listed"), F.lit(False)))


def failure_drilldown(assignments: DataFrame, clean: DataFrame, category: Column | str) -> DataFrame:
    """The requests assigned to one category, with machine, description and registration date.

    Unknown and null ids drop out; a request listed twice appears twice.
    """
    cat = F.lit(category) if isinstance(category, str) else category
    picked = assignments.where((F.col("category") == cat) & F.col("request_id").isNotNull())
    details = clean.select("request_id", "machine", "description", "registered_at")
    return picked.join(details, "request_id", "inner").select(
        "batch_id", "pos", "request_id", "machine", "description", "registered_at"
    )


def top_category(counts: DataFrame) -> Column:
    """The category with the most claimed cases (ties to the smaller name), as a scalar subquery."""
    return counts.orderBy(F.desc("cases"), F.asc("category")).limit(1).select("category").scalar()


def failure_category_monthly(assignments: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct requests and their spend per failure category and registration month.

    A request listed twice under one category counts once; listed under two
    categories it counts in both.
    """
    listed = assignments.where(F.col("request_id").isNotNull()).select("category", "request_id").distinct()
    rows = listed.join(clean.select("request_id", "month_start", "cost"), "request_id", "inner").where(
        F.col("month_start").isNotNull()
    )
    return rows.groupBy("category", "month_start").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("cost"), F.lit(0)).cast(SPEND_TYPE).alias("spend")
    )
