"""The cleaned request table: parsed dates and cost, repair days, calendar fields, asset class."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import rules
from servicelens.functions.classify import asset_class, canonical_provider, provider_key, urgency_level
from servicelens.functions.parsing import calendar_columns, parse_cost, parse_timestamp, repair_days
from servicelens.operators.current import current_requests
from servicelens.operators.enrich import OPTIONAL_LABELS, wide_requests
from servicelens.sources.tables import Tables

CLEAN_COLUMNS = [
    "request_id", "folio", "registered_at", "registered_time", "location", "reporter", "category",
    "machine", "hour_meter", "serviced_at", "delivered_at", "urgency_raw", "owner", "cost",
    "service_type", "repairer", "provider_raw", "description", "status", "user_name", "facility",
    "assigned", "repair_days", "year", "month_label", "month_start", "asset_class",
]
CLEAN_SCHEMA = (
    "request_id bigint, folio string, registered_at timestamp_ntz, registered_time string, location string, "
    "reporter string, category string, machine string, hour_meter double, serviced_at timestamp_ntz, "
    "delivered_at timestamp_ntz, urgency_raw string, owner string, cost decimal(19,4), service_type string, "
    "repairer string, provider_raw string, description string, status string, user_name string, "
    "facility string, assigned string, repair_days bigint, year int, month_label string, month_start date, "
    "asset_class string"
)


def clean(wide: DataFrame, class_rules=rules.ASSET_CLASS_RULES, keep: Iterable[str] = ()) -> DataFrame:
    """Clean a wide request table: typed dates and cost, repair days, calendar, asset class; ``keep`` names further columns."""
    serviced = parse_timestamp(F.col("serviced_at"))
    delivered = parse_timestamp(F.col("delivered_at"))
    cal = calendar_columns(F.col("registered_at"))
    df = wide.select(
        *[c for c in wide.columns if c not in ("serviced_at", "delivered_at", "cost")],
        serviced.alias("serviced_at"),
        delivered.alias("delivered_at"),
        parse_cost(F.col("cost")).alias("cost"),
    )
    df = df.select(
        "*",
        repair_days(F.col("serviced_at"), F.col("delivered_at")).alias("repair_days"),
        cal["year"].alias("year"),
        cal["month_label"].alias("month_label"),
        cal["month_start"].alias("month_start"),
        asset_class(F.col("category"), class_rules).alias("asset_class"),
    )
    return df.select(*CLEAN_COLUMNS, *keep)


def clean_requests(t: Tables, optional: Iterable[str] = OPTIONAL_LABELS) -> DataFrame:
    """Current requests, labelled by their lookups and cleaned."""
    return clean(wide_requests(current_requests(t.service_requests), t, optional))


def with_normalised(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``urgency`` (normalised level) and ``provider`` (canonical name).

    The alias table is a fixed rule table, so it is broadcast; its alias
    column is unique, so no row is duplicated.
    """
    alias_map = F.broadcast(
        aliases.select(F.col("alias").alias("_pkey"), F.col("canonical").alias("_pcanon"))
    )
    keyed = df.withColumn("_pkey", provider_key(F.col("provider_raw")))
    joined = keyed.join(alias_map, "_pkey", "left")
    return joined.select(
        *df.columns,
        urgency_level(F.col("urgency_raw")).alias("urgency"),
        canonical_provider(F.col("_pkey"), F.col("_pcanon")).alias("provider"),
    )
