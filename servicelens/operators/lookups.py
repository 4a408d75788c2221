"""Profiles of the rule inputs: categories, raw urgency texts, raw provider texts, person labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import rules
from servicelens.functions.classify import asset_class, canonical_provider, is_external, provider_key, urgency_level
from servicelens.functions.text import label
from servicelens.operators.enrich import people


def category_classes(categories: DataFrame) -> DataFrame:
    """Each category's label and its asset class by the first-match keyword rules."""
    lbl = label(F.col("classification"), F.col("name"))
    return categories.select("category_id", lbl.alias("label"), asset_class(lbl).alias("asset_class"))


def urgency_levels(current: DataFrame) -> DataFrame:
    """Each distinct raw urgency text (null included), its level and how many current requests carry it."""
    return (
        current.groupBy("urgency_raw")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("urgency_raw", urgency_level(F.col("urgency_raw")).alias("level"), "requests")
    )


def provider_names(current: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct raw provider text (null included), its canonical name and whether it is external.

    Counting first shrinks the feed to its distinct texts, so the name rules
    and the (broadcast, fixed-size) alias lookup run once per text.
    """
    counts = current.groupBy("provider_raw").agg(F.count(F.lit(1)).alias("requests"))
    keyed = counts.withColumn("_pkey", provider_key(F.col("provider_raw")))
    alias_map = F.broadcast(aliases.select(F.col("alias").alias("_pkey"), F.col("canonical").alias("_pcanon")))
    named = keyed.join(alias_map, "_pkey", "left").withColumn(
        "canonical", canonical_provider(F.col("_pkey"), F.col("_pcanon"))
    )
    return named.select(
        "provider_raw", "canonical", is_external(F.col("canonical"), rules.EXCLUDED_PROVIDERS).alias("external"),
        "requests",
    )


def namesake_labels(employees: DataFrame) -> DataFrame:
    """Person labels carried by two or more employees (breakdowns by name merge them)."""
    return (
        people(employees)
        .where(F.col("person").isNotNull())
        .groupBy(F.col("person").alias("label"))
        .agg(F.count_distinct("employee_id").alias("employees"))
        .where(F.col("employees") >= 2)
    )
