"""Loading the source tables from columnar files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from servicelens.sources import storage
from servicelens.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A source table lacks a column its declared schema requires."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names lower-cased with outer spaces removed (accents kept), as source extracts are named."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Fails with the reader's own error when the table is missing, and with
    :class:`MissingColumnError` when a declared column is absent (a declared
    schema alone would silently fill it with nulls).  Only file footers are
    read for the check, and only again once the table's files have changed.
    """
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name)
    files = storage.signature(spark, path)
    if files is None or _checked.get(path) != files:
        found = {f.name for f in spark.read.parquet(path).schema.fields}
        missing = [f.name for f in schema.fields if f.name not in found]
        if missing:
            raise MissingColumnError(f"{path} lacks column(s) {', '.join(missing)}")
        if files is not None:
            _checked[path] = files
    return spark.read.schema(schema).parquet(path)


# Tables whose columns were checked, with the file listing they were checked on;
# a table is checked again as soon as its files change.
_checked: dict[str, tuple[int, int, int]] = {}


@dataclass(frozen=True)
class Tables:
    """The request change feed and its lookups, as lazily read DataFrames."""

    service_requests: DataFrame
    locations: DataFrame
    categories: DataFrame
    facilities: DataFrame
    provider_aliases: DataFrame
    employees: DataFrame
    user_accounts: DataFrame
    machines: DataFrame
    tables_dir: str | None = None

    def with_requests(self, requests: DataFrame) -> "Tables":
        """The same lookups over another request feed (a micro-batch, a test feed)."""
        return Tables(requests, self.locations, self.categories, self.facilities, self.provider_aliases,
                      self.employees, self.user_accounts, self.machines, self.tables_dir)


def read_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Read the request feed and its seven lookups from ``tables_dir``."""
    names = ["service_requests", "locations", "categories", "facilities", "provider_aliases",
             "employees", "user_accounts", "machines"]
    return Tables(*[read_table(spark, tables_dir, n) for n in names], tables_dir=tables_dir)


def read_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored text-model replies.

    Replies may repeat a key inside a JSON object, which the session must allow before they are parsed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, tables_dir, "model_replies")
