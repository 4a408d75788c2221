"""Data-quality findings: every current request that cleaning drops or coerces, one row per problem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.parsing import cost_value, parse_timestamp
from servicelens.sources.tables import Tables

PROBLEMS = (
    "missing_location", "missing_reporter", "missing_category", "missing_owner", "missing_user",
    "bad_serviced_at", "bad_delivered_at", "bad_cost", "no_registered_at", "delivered_before_service",
)


def _flagged(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` matches a row of ``keys`` (lookup keys are unique)."""
    return df.join(keys.select(F.col(keys.columns[0]).alias(key), F.lit(True).alias(flag)), key, "left")


def _id_text(c: Column) -> Column:
    return c.cast("string")


def validate_requests(current: DataFrame, t: Tables) -> DataFrame:
    """(request_id, problem, value) for each problem of each current request.

    ``value`` is the offending raw text or id as text, or null when the key or
    date is missing.  Lookup matches are tested with left joins against the
    lookups' key columns only, so the joins carry one flag column each and the
    planner can broadcast even large lookups.
    """
    employee_ids = t.employees.select("employee_id")
    accounts = t.user_accounts.select("user_id", "employee_id").join(
        employee_ids.withColumn("_acct_emp_ok", F.lit(True)), "employee_id", "left"
    ).select("user_id", F.col("employee_id").alias("_acct_emp"), "_acct_emp_ok", F.lit(True).alias("_user_ok"))
    df = current.select(
        "request_id", "location_id", "reporter_id", "category_id", "owner_id", "user_id",
        "registered_at", "serviced_at", "delivered_at", "cost",
    )
    df = _flagged(df, F.broadcast(t.locations.select("location_id")), "location_id", "_loc_ok")
    df = _flagged(df, F.broadcast(t.categories.select("category_id")), "category_id", "_cat_ok")
    df = _flagged(df, employee_ids, "reporter_id", "_rep_ok")
    df = _flagged(df, employee_ids, "owner_id", "_own_ok")
    df = df.join(accounts, "user_id", "left")

    # Parsed in a step of their own, or every check that names a value would parse it again.
    df = df.select("*", parse_timestamp(F.col("serviced_at")).alias("_serviced"),
                   parse_timestamp(F.col("delivered_at")).alias("_delivered"))
    serviced, delivered = F.col("_serviced"), F.col("_delivered")

    def missing(key: str, ok: str) -> tuple[Column, Column]:
        return F.col(key).isNull() | F.col(ok).isNull(), _id_text(F.col(key))

    user_bad = (
        F.col("user_id").isNull() | F.col("_user_ok").isNull()
        | F.col("_acct_emp").isNull() | F.col("_acct_emp_ok").isNull()
    )
    user_value = F.when(F.col("user_id").isNull(), F.lit(None)).when(
        F.col("_user_ok").isNull(), _id_text(F.col("user_id"))
    ).otherwise(_id_text(F.col("_acct_emp")))
    checks: list[tuple[str, Column, Column]] = [
        ("missing_location", *missing("location_id", "_loc_ok")),
        ("missing_reporter", *missing("reporter_id", "_rep_ok")),
        ("missing_category", *missing("category_id", "_cat_ok")),
        ("missing_owner", *missing("owner_id", "_own_ok")),
        ("missing_user", user_bad, user_value),
        ("bad_serviced_at", F.col("serviced_at").isNotNull() & serviced.isNull(), F.col("serviced_at")),
        ("bad_delivered_at", F.col("delivered_at").isNotNull() & delivered.isNull(), F.col("delivered_at")),
        ("bad_cost", F.col("cost").isNotNull() & cost_value(F.col("cost")).isNull(), F.col("cost")),
        ("no_registered_at", F.col("registered_at").isNull(), F.lit(None).cast("string")),
        ("delivered_before_service", F.coalesce(delivered < serviced, F.lit(False)), F.col("delivered_at")),
    ]
    # Rows are filtered after they are spread: filtering the array itself would leave compiled code for every request.
    found = F.array(*[
        F.struct(F.lit(name).alias("problem"), cond.alias("hit"), value.cast("string").alias("value"))
        for name, cond, value in checks
    ])
    return df.select("request_id", F.inline(found)).where("hit").select("request_id", "problem", "value")


def write_quarantine(problems: DataFrame, path: str) -> None:
    """Write the problem rows to a quarantine table partitioned by problem; cleaned data is untouched."""
    problems.write.mode("overwrite").partitionBy("problem").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The problem rows of a quarantine table, which may be empty."""
    rows = spark.read.schema("request_id long, value string, problem string").parquet(path)
    return rows.select("request_id", "problem", "value")
