"""Extracting the source tables from the operational relational database into columnar files.

The request table is read in parallel, one JDBC query per key range, so the
extraction scales with the executors rather than one connection.  The database
itself divides the keys into equal shares, so the ranges hold equally many rows
whatever gaps the keys have.  They cover every key exactly once, and rows with a
null key get a range of their own.  Each table is cast to its declared schema on the way out, so the
files carry the same types whatever the database's column types are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.sources.schemas import SCHEMAS
from servicelens.sources.tables import normalize_columns, table_path

# The source tables and the key column their extraction is split on.
SOURCE_KEYS: dict[str, str] = {
    "service_requests": "request_id",
    "locations": "location_id",
    "categories": "category_id",
    "facilities": "facility_id",
    "employees": "employee_id",
    "user_accounts": "user_id",
    "machines": "machine_id",
}


def share_starts_sql(table: str, column: str, parts: int, where: str | None = None) -> str:
    """Standard SQL for the first key of each of ``parts`` equal shares of the table's rows."""
    rows = f"SELECT {column} AS k FROM {table} WHERE {column} IS NOT NULL{f' AND {where}' if where else ''}"
    return (f"SELECT MIN(k) AS first_key FROM (SELECT k, NTILE({int(parts)}) OVER (ORDER BY k) AS share FROM ({rows}) kept) "
            "shares GROUP BY share")


def id_ranges(column: str, starts: Iterable[int]) -> list[str]:
    """WHERE clauses that cut all values of ``column`` at ``starts``, plus one for nulls."""
    cuts = sorted(set(starts))[1:]
    lower = ["", *[f"{column} >= {c}" for c in cuts]]
    upper = [*[f"{column} < {c}" for c in cuts], ""]
    return [" AND ".join(filter(None, pair)) or f"{column} IS NOT NULL" for pair in zip(lower, upper)] + [f"{column} IS NULL"]


def read_source_table(spark: SparkSession, url: str, name: str, properties: Mapping[str, str],
                      db_table: str | None = None, parts: int = 64, where: str | None = None) -> DataFrame:
    """One source table, or its rows ``where`` a condition holds, read in key ranges and cast to its declared schema."""
    table = db_table or name
    column = SOURCE_KEYS[name]
    starts = spark.read.jdbc(url, f"({share_starts_sql(table, column, parts, where)}) starts", properties=dict(properties))
    ranges = id_ranges(column, [int(r[0]) for r in starts.collect()])
    df = spark.read.jdbc(url, table, predicates=[f"({r}) AND ({where})" if where else r for r in ranges],
                         properties=dict(properties))
    df = normalize_columns(df)
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_source_tables(spark: SparkSession, url: str, out_dir: str, properties: Mapping[str, str],
                          db_tables: Mapping[str, str] | None = None, parts: int = 64,
                          changed_since: datetime | None = None) -> list[str]:
    """Copy the seven source tables to ``<out_dir>/<name>.parquet``; returns the written paths.

    With ``changed_since``, only request versions saved after that time are copied: a batch for the upsert table.

    ``db_tables`` maps a table's name here to its name in the database.
    ``properties`` carries the JDBC user, password, driver and fetch size.
    """
    written = []
    for name in SOURCE_KEYS:
        db_table = (db_tables or {}).get(name, name)
        where = f"updated_at > TIMESTAMP '{changed_since:%Y-%m-%d %H:%M:%S.%f}'" if changed_since and name == "service_requests" \
            else None
        df = read_source_table(spark, url, name, properties, db_table, parts, where)
        path = table_path(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        written.append(path)
    return written
