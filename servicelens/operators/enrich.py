"""Labelling requests with their lookups: the source system's nine joins.

Location, reporter, category, owner and user are required (inner joins: a
null or dangling key drops the request).  Machine, repairer and facility are
optional (left joins: the label is null).  Every lookup key is unique, so
the left joins never duplicate a request.

Join strategy: the fixed lookups (locations, categories, facilities) are
broadcast, their size being bounded by the business.  Employees, accounts
and machines grow with the feed, but far more slowly.  While each of them has
at most 16 MB (or the session's broadcast threshold, if greater) they are
broadcast too.  Beyond that their labels
are resolved on narrow key rows and joined back on the request id, so however
large they get, the wide request rows (with their long descriptions) are
shuffled only once, by the deduplication.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions.text import label
from servicelens.sources.tables import Tables

WIDE_COLUMNS = [
    "request_id", "folio", "registered_at", "registered_time", "location", "reporter", "category",
    "machine", "hour_meter", "serviced_at", "delivered_at", "urgency_raw", "owner", "cost",
    "service_type", "repairer", "provider_raw", "description", "status", "user_name", "facility",
    "assigned",
]
OPTIONAL_LABELS = ("machine", "repairer", "facility")
# Bytes of files up to which a growing lookup is broadcast; some hundred bytes of memory a row.
BROADCAST_BYTES = 16 << 20


def people(employees: DataFrame) -> DataFrame:
    """Employee id and person label (first name, a space, last name; null if either is null)."""
    return employees.select("employee_id", label(F.col("first_name"), F.col("last_name")).alias("person"))


def _role(persons: DataFrame, key: str, name: str) -> DataFrame:
    return persons.select(F.col("employee_id").alias(key), F.col("person").alias(name))


def _role_labels(current: DataFrame, t: Tables, optional: set[str]) -> DataFrame:
    """Labels of the person, account and machine keys of each request, one row per request.

    The keys are resolved on narrow (request_id, role, key) rows against one
    keyed table of all three lookups, then pivoted back per request.  Only
    these narrow rows are shuffled; the planner broadcasts the lookups while
    they are small and otherwise sort-merges them, with adaptive execution
    splitting a hot key (a supervisor who owns a third of all requests).
    ``_<role>_ok`` tells a matched key (label possibly null) from a missing one.
    """
    persons = people(t.employees)
    lookups = persons.select(F.lit("person").alias("_kind"), F.col("employee_id").alias("_key"),
                             F.col("person").alias("_label"))
    users = t.user_accounts.join(persons, "employee_id", "inner").select(
        F.lit("user").alias("_kind"), F.col("user_id").alias("_key"), F.col("person").alias("_label")
    )
    lookups = lookups.unionByName(users)
    roles = [("reporter", "person", "reporter_id"), ("owner", "person", "owner_id"), ("user_name", "user", "user_id")]
    if "repairer" in optional:
        roles.append(("repairer", "person", "repairer_id"))
    if "machine" in optional:
        roles.append(("machine", "machine", "machine_id"))
        lookups = lookups.unionByName(t.machines.select(
            F.lit("machine").alias("_kind"), F.col("machine_id").alias("_key"),
            label(F.col("asset_no"), F.col("specification")).alias("_label"),
        ))
    keys = current.select(
        "request_id",
        F.explode(F.array(*[
            F.struct(F.lit(role).alias("_role"), F.lit(kind).alias("_kind"), F.col(col).alias("_key"))
            for role, kind, col in roles
        ])).alias("_k"),
    ).select("request_id", "_k.*").where(F.col("_key").isNotNull())
    resolved = keys.join(lookups, ["_kind", "_key"], "inner")
    pivots = []
    for role, _, _ in roles:
        mine = F.col("_role") == role
        pivots.append(F.max(F.when(mine, F.col("_label"))).alias(role))
        pivots.append(F.max(F.when(mine, F.lit(True))).alias(f"_{role}_ok"))
    return resolved.groupBy("request_id").agg(*pivots)


def direct_joins_suit(t: Tables, optional: set[str]) -> bool:
    """Whether every growing lookup that the join needs is small enough to broadcast; never if the session forbids it."""
    lookups = [t.employees, t.user_accounts, *([t.machines] if "machine" in optional else [])]
    limit = t.employees.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return limit > 0 and all(
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= max(limit, BROADCAST_BYTES) for df in lookups)


def _direct_labels(df: DataFrame, t: Tables, optional: set[str]) -> DataFrame:
    """Broadcast the growing lookups straight onto the requests."""
    persons = people(t.employees)
    users = t.user_accounts.join(persons, "employee_id", "inner").select("user_id", F.col("person").alias("user_name"))
    df = (
        df.join(F.broadcast(_role(persons, "reporter_id", "reporter")), "reporter_id", "inner")
        .join(F.broadcast(_role(persons, "owner_id", "owner")), "owner_id", "inner")
        .join(F.broadcast(users), "user_id", "inner")
    )
    if "repairer" in optional:
        df = df.join(F.broadcast(_role(persons, "repairer_id", "repairer")), "repairer_id", "left")
    if "machine" in optional:
        machines = t.machines.select("machine_id", label(F.col("asset_no"), F.col("specification")).alias("machine"))
        df = df.join(F.broadcast(machines), "machine_id", "left")
    return df


def wide_requests(current: DataFrame, t: Tables, optional: Iterable[str] = OPTIONAL_LABELS,
                  direct: bool | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """One labelled row per current request that has all required lookups.

    ``optional`` names the optional labels to join; the others are left null.
    Queries that never read machine, repairer or facility skip those lookups.
    The fixed lookups are broadcast straight onto the requests.  The growing
    ones are joined directly too if ``direct``; otherwise they are resolved on
    narrow key rows (:func:`_role_labels`) and joined back on ``request_id``,
    which the requests are already partitioned by after deduplication, so the
    wide request rows are not shuffled again.  By default their size decides.
    ``keep`` names further columns of ``current`` to carry along.
    """
    optional = set(optional)
    locations = F.broadcast(t.locations.select("location_id", F.col("name").alias("location")))
    categories = F.broadcast(
        t.categories.select("category_id", label(F.col("classification"), F.col("name")).alias("category"))
    )
    df = current.join(locations, "location_id", "inner").join(categories, "category_id", "inner")
    if direct_joins_suit(t, optional) if direct is None else direct:
        df = _direct_labels(df, t, optional)
    else:
        labels = _role_labels(current, t, optional)
        required = F.col("_reporter_ok") & F.col("_owner_ok") & F.col("_user_name_ok")
        df = df.join(labels.where(required), "request_id", "inner")
    for name in ("machine", "repairer"):
        if name not in optional:
            df = df.withColumn(name, F.lit(None).cast("string"))
    if "facility" in optional:
        facilities = F.broadcast(t.facilities.select("facility_id", F.col("name").alias("facility")))
        df = df.join(facilities, "facility_id", "left")
    else:
        df = df.withColumn("facility", F.lit(None).cast("string"))
    return df.select(*WIDE_COLUMNS, *keep)
