"""Months as they stood when they closed, next to what later corrections made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.operators.clean import clean
from servicelens.operators.enrich import wide_requests
from servicelens.operators.metrics import spend
from servicelens.sources.tables import Tables


def restated_months(t: Tables) -> DataFrame:
    """Requests and spend per registration month: at the first instant of the next month, and now.

    A version of a request holds from its ``updated_at`` until that of the next one.  So one pass over each request's
    versions finds both the version that held when its month closed and the current one, and only these are joined
    with the lookups.  Of exact copies, only the last has a later successor or none, so they count once.
    """
    versions = t.service_requests.withColumn(
        "_until", F.lead("updated_at").over(Window.partitionBy("request_id").orderBy("updated_at")))
    closes = F.add_months(F.trunc(F.col("registered_at").cast("date"), "month"), 1).cast("timestamp_ntz")
    then = (F.col("updated_at") < closes) & (F.col("_until").isNull() | (F.col("_until") >= closes))
    marked = versions.select("*", F.coalesce(then, F.lit(False)).alias("_then"), F.col("_until").isNull().alias("_now"))
    # A request can be here in two versions; its id is made unique and carries the marks through the joins.
    kept = marked.where("_then OR _now").drop("_until").withColumn(
        "request_id", F.struct("request_id", "updated_at", "_then", "_now"))
    rows = clean(wide_requests(kept, t, ())).where(F.col("month_start").isNotNull())
    then, now = F.col("request_id._then"), F.col("request_id._now")
    return rows.select("month_start", then.alias("_then"), now.alias("_now"), F.when(then, F.col("cost")).alias("_cost_then"),
                       F.when(now, F.col("cost")).alias("_cost_now")).groupBy("month_start").agg(
        F.count_if("_then").alias("requests_then"), spend("_cost_then").alias("spend_then"),
        F.count_if("_now").alias("requests_now"), spend("_cost_now").alias("spend_now"))
