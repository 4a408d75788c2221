"""Indicators, breakdowns and rankings over a selection of cleaned requests.

Every breakdown is a partial/final hash aggregate (map-side combine, so a hot
key such as the central workshop never concentrates raw rows in one task);
rankings add a bounded top-k (``TakeOrderedAndProject``) on the aggregated
groups, never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import rules
from servicelens.functions.parsing import SPEND_TYPE
from servicelens.session import checkpointed


def spend(c: str = "cost") -> Column:
    """Sum of cost as DECIMAL(29,4); 0 for no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SPEND_TYPE)


def kpi_columns() -> list[Column]:
    """The four headline indicators as aggregate Columns.

    requests, spend (0 when empty), urgent count, urgent share in percent (0 when
    empty; unrated rows stay in the denominator), and mean repair days over rows
    that have them (0 when empty, null when rows exist but none has a duration).
    """
    n = F.count(F.lit(1))
    urgent = F.count_if(F.col("urgency") == rules.URGENT)
    return [
        n.alias("requests"),
        spend().alias("spend"),
        urgent.alias("urgent"),
        F.when(n == 0, F.lit(0.0)).otherwise(urgent * 100.0 / n).alias("urgent_pct"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.avg("repair_days")).cast("double").alias("mttr_days"),
    ]


def dashboard_kpis(view: DataFrame) -> DataFrame:
    """One row of headline indicators."""
    return view.agg(*kpi_columns())


def count_and_spend(df: DataFrame, *keys: str) -> DataFrame:
    """Requests and spend per group; rows with a null key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("requests"), spend().alias("spend"))
    )


def monthly_history(view: DataFrame) -> DataFrame:
    """Requests and spend per registration month; months without rows are absent."""
    return count_and_spend(view, "month_start", "month_label").select(
        "month_start", "month_label", "requests", "spend"
    ).orderBy("month_start")


def urgency_breakdown(view: DataFrame, levels: Sequence[str] = rules.LEVEL_ORDER) -> DataFrame:
    """Requests and spend per urgency level, in the dashboard's level order; absent levels are omitted."""
    return ordered_levels(count_and_spend(view, "urgency"), levels)


def ordered_levels(counts: DataFrame, levels: Sequence[str] = rules.LEVEL_ORDER) -> DataFrame:
    """Per-level counts with ``level_order`` (position in ``levels``), sorted by it."""
    order = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col("urgency")).cast("int")
    return counts.select("urgency", order.alias("level_order"), "requests", "spend").orderBy("level_order", "urgency")


def top_k(df: DataFrame, key: str, k: int = rules.TOP_K) -> DataFrame:
    """The k groups with most requests, ties to the smaller key (code-point order), with rank 1..k.

    The limit runs as ``TakeOrderedAndProject``: every task keeps only its own
    k best groups and just those are merged, so the number of groups never
    reaches one task; the rank window then sees at most k rows.
    """
    ordered = count_and_spend(df, key).orderBy(F.desc("requests"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc(key))).cast("int")
    return ordered.select(key, "requests", "spend", rank.alias("rank"))


def top_k_per_group(df: DataFrame, group: str, key: str, k: int = rules.TOP_K) -> DataFrame:
    """The k busiest ``key`` values within every ``group``, ranked 1..k.

    Aggregation first (map-side combine), then a ``row_number`` limited window
    that Spark runs with a partial group limit before its shuffle.
    """
    counts = count_and_spend(df, group, key)
    w = Window.partitionBy(group).orderBy(F.desc("requests"), F.asc(key))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, key, "requests", "spend", "rank")
    )


def mttr_by(df: DataFrame, key: str) -> DataFrame:
    """Requests, repaired requests, mean and longest repair days per group (null keys dropped)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("repair_days").alias("repaired"),
            F.avg("repair_days").cast("double").alias("mttr_days"),
            F.max("repair_days").alias("max_days"),
        )
    )


def kpis_by(df: DataFrame, *keys: str) -> DataFrame:
    """The headline indicators per group of ``keys`` (null keys dropped)."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*kpi_columns())


def selection_kpis(rows: DataFrame) -> DataFrame:
    """Headline indicators per registration month plus a total row (month_start null).

    One ``rollup`` pass gives the months and the total.  An empty selection
    still yields its total row: a zero row is unioned in and kept only when
    the rollup produced no total.  Both inputs of that last step are tiny.
    """
    rolled = rows.rollup("month_start").agg(*kpi_columns()).withColumn("_fallback", F.lit(0))
    zero = rows.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("month_start"),
        F.lit(0).cast("bigint").alias("requests"),
        F.lit(0).cast(SPEND_TYPE).alias("spend"),
        F.lit(0).cast("bigint").alias("urgent"),
        F.lit(0.0).alias("urgent_pct"),
        F.lit(0.0).alias("mttr_days"),
        F.lit(1).alias("_fallback"),
    )
    w = Window.partitionBy("month_start").orderBy("_fallback")
    return (
        rolled.unionByName(zero)
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick", "_fallback")
    )


def view_groups(normalised: DataFrame, keys: Sequence[str] = (),
                classes: Sequence[str] = rules.DEFAULT_CLASSES) -> DataFrame:
    """Mergeable partial indicators per (year, in-view flag, keys) over all dated requests.

    The default view needs the latest year of *all* requests before any
    other filter; aggregating everything by year first lets that year be
    read off this small table, so the scan, deduplication and joins run
    once instead of once more for a separate maximum.  Rows outside the
    view's class and location rules collapse into one group per year.
    """
    in_view = F.col("asset_class").isin(list(classes)) & F.col("location").isNotNull()
    key_cols = [F.when(in_view, F.col(k)).alias(k) for k in keys]
    return (
        normalised.where(F.col("year").isNotNull())
        .groupBy("year", in_view.alias("_in"), *key_cols)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("cost").alias("_spend"),
            F.count_if(F.col("urgency") == rules.URGENT).alias("urgent"),
            F.sum("repair_days").alias("_days"),
            F.count("repair_days").alias("_repaired"),
        )
    )


def view_group_sets(normalised: DataFrame, key_sets: Sequence[Sequence[str]],
                    classes: Sequence[str] = rules.DEFAULT_CLASSES) -> DataFrame:
    """:func:`view_groups` for several key sets in one pass, using grouping sets.

    Every key set becomes one grouping set of (year, in-view flag, *keys); the
    rows carry ``_set``, the position of their key set, and null in the keys
    of the other sets.  One scan and one shuffle serve all the breakdowns.
    """
    in_view = F.col("asset_class").isin(list(classes)) & F.col("location").isNotNull()
    keys = list(dict.fromkeys(k for ks in key_sets for k in ks))
    prepared = normalised.where(F.col("year").isNotNull()).select(
        "year", in_view.alias("_in"), *[F.when(in_view, F.col(k)).alias(k) for k in keys],
        F.col("cost").alias("_cost"), F.col("urgency").alias("_urgency"), F.col("repair_days").alias("_rdays"),
    )
    sets = [["year", "_in", *ks] for ks in key_sets]
    grouped = prepared.groupingSets(sets, "year", "_in", *keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("_cost").alias("_spend"),
        F.count_if(F.col("_urgency") == rules.URGENT).alias("urgent"),
        F.sum("_rdays").alias("_days"),
        F.count("_rdays").alias("_repaired"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets a bit for every grouping column left out of the row's set; year and
    # the in-view flag are in every set, so only the key bits vary.
    gid_of = {}
    for i, ks in enumerate(key_sets):
        gid_of[sum(1 << (len(keys) - 1 - keys.index(k)) for k in keys if k not in ks)] = i
    set_col = F.create_map(*[F.lit(x) for kv in gid_of.items() for x in kv])[F.col("_gid")]
    return grouped.withColumn("_set", set_col).drop("_gid")


def latest_view_groups(groups: DataFrame) -> DataFrame:
    """The default view's groups: the latest year overall, in-view rows only; adds ``spend``.

    The grouped table is small next to the requests it summarises, so it is
    checkpointed (written once to the shared checkpoint folder, lineage cut)
    and both the latest year and the selected groups are read from that copy;
    the scan, deduplication and joins therefore run exactly once.
    """
    materialised = checkpointed(groups)
    latest = materialised.select(F.max("year")).scalar()
    return (
        materialised.where((F.col("year") == latest) & F.col("_in"))
        .withColumn("spend", F.col("_spend").cast(SPEND_TYPE))
        .drop("year", "_in")
    )


def view_kpis(normalised: DataFrame) -> DataFrame:
    """The default view's headline indicators from :func:`view_groups` (one pass over the requests)."""
    g = latest_view_groups(view_groups(normalised))
    n = F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint")
    urgent = F.coalesce(F.sum("urgent"), F.lit(0)).cast("bigint")
    repaired = F.sum("_repaired")
    return g.agg(
        n.alias("requests"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(SPEND_TYPE).alias("spend"),
        urgent.alias("urgent"),
        F.when(n == 0, F.lit(0.0)).otherwise(urgent * 100.0 / n).alias("urgent_pct"),
        F.when(n == 0, F.lit(0.0)).when(repaired == 0, F.lit(None))
        .otherwise(F.sum("_days").cast("double") / repaired).alias("mttr_days"),
    )


def view_breakdown(normalised: DataFrame, *keys: str) -> DataFrame:
    """The default view's requests and spend per ``keys`` (null keys dropped), from one pass."""
    g = latest_view_groups(view_groups(normalised, keys))
    return g.dropna(subset=list(keys)).select(*keys, F.col("requests").cast("bigint"), "spend")


def top_k_of(counts: DataFrame, key: str, k: int = rules.TOP_K,
             excluded: Sequence[str] | None = None) -> DataFrame:
    """The k groups of ``counts`` (key, requests, spend) with most requests, ties to the smaller key."""
    if excluded is not None:
        counts = counts.where(~F.col(key).isin(list(excluded)))
    ordered = counts.orderBy(F.desc("requests"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc(key))).cast("int")
    return ordered.select(key, "requests", "spend", rank.alias("rank"))


def view_breakdowns(normalised: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """The default view's requests and spend per each single key, all from one pass over the requests."""
    groups = latest_view_groups(view_group_sets(normalised, [[k] for k in keys]))
    return {
        k: groups.where(F.col("_set") == i).dropna(subset=[k]).select(k, F.col("requests").cast("bigint"), "spend")
        for i, k in enumerate(keys)
    }


def view_top_k(normalised: DataFrame, key: str, k: int = rules.TOP_K,
               excluded: Sequence[str] | None = None) -> DataFrame:
    """The default view's k busiest ``key`` groups, optionally leaving out excluded values."""
    counts = view_breakdown(normalised, key)
    if excluded is not None:
        counts = counts.where(~F.col(key).isin(list(excluded)))
    ordered = counts.orderBy(F.desc("requests"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc(key))).cast("int")
    return ordered.select(key, "requests", "spend", rank.alias("rank"))


# Rankings of the whole dashboard: section name and the column it ranks.
RANKINGS = {"users": "user_name", "machines": "machine", "locations": "location", "providers": "provider"}


def whole_dashboard(rows: DataFrame, k: int = rules.TOP_K) -> DataFrame:
    """Every output of the dashboard over ``rows``, one row per section and position.

    Sections: total, months, urgency, and the rankings users, machines, locations and providers.  All come from one
    pass over the rows, whose groups are written once.  Without rows only the total is left, with zeros.
    """
    keys = {"months": "month_label", "urgency": "urgency", **RANKINGS}
    entries = F.array(*[
        F.struct(F.lit(section).alias("section"), F.col(key).alias("label"),
                 (F.col("month_start") if section == "months" else F.lit(None).cast("date")).alias("_month"))
        for section, key in keys.items()
    ])
    outside = (F.col("section") != "providers") | ~F.col("label").isin(list(rules.EXCLUDED_PROVIDERS))
    groups = checkpointed(
        rows.select(F.inline(entries), "cost", "repair_days").where(F.col("label").isNotNull() & outside)
        .groupBy("section", "label", "_month").agg(
            F.count(F.lit(1)).alias("requests"), spend().alias("spend"),
            F.sum("repair_days").alias("_days"), F.count("repair_days").alias("_repaired"))
    )
    levels = groups.where("section = 'urgency'")  # every row has a level, so these add up to the total
    n, repaired = F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint"), F.sum("_repaired")
    urgent = F.coalesce(F.sum(F.when(F.col("label") == rules.URGENT, F.col("requests"))), F.lit(0))
    total = levels.agg(
        F.lit("total").alias("section"), F.lit(1).alias("position"), F.lit(None).cast("string").alias("label"),
        n.alias("requests"), spend("spend").alias("spend"),
        F.when(n == 0, F.lit(0.0)).otherwise(urgent * 100.0 / n).alias("urgent_pct"),
        F.when(n == 0, F.lit(0.0)).when(repaired > 0, F.sum("_days").cast("double") / repaired).alias("mttr_days"))
    months = groups.where("section = 'months'").withColumn(
        "position", F.row_number().over(Window.partitionBy("section").orderBy("_month")))
    order = F.array_position(F.array(*[F.lit(x) for x in rules.LEVEL_ORDER]), F.col("label")).cast("int")
    ranked = groups.where(F.col("section").isin(list(RANKINGS))).withColumn("position", F.row_number().over(
        Window.partitionBy("section").orderBy(F.desc("requests"), "label"))).where(F.col("position") <= k)
    parts = months.unionByName(levels.withColumn("position", order)).unionByName(ranked)
    return total.unionByName(parts.select("section", "position", "label", "requests", "spend"), allowMissingColumns=True)
