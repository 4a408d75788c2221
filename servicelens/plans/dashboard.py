"""Dashboard jobs: each reads the tables under ``tables_dir`` and returns one result DataFrame.

These are the entry points a scheduler or notebook calls.  Indicators,
breakdowns and rankings of the default view write their small groups to the
checkpoint folder first; every other result is one lazy plan.  Jobs that take a
``selection`` describe its rows instead of the default view's.  Jobs that return
rows of the default view read the cleaned requests from where they are stored by
year, which the first of them does after reading the change feed once; ``cleaned``
names another place, such as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions import rules
from servicelens.operators import clean as clean_ops
from servicelens.operators import facets, metrics
from servicelens.operators.current import current_requests as current_of
from servicelens.operators.facets import Selection
from servicelens.operators.enrich import wide_requests as wide_of
from servicelens.plans.changes import cleaned_requests
from servicelens.sources.tables import Tables, read_tables

# Labels that the aggregate-only jobs never read; skipping their left joins
# saves a join per job without changing any row.
_NO_OPTIONAL: tuple[str, ...] = ()


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return read_tables(spark, tables_dir)


def view_of(t: Tables, optional=clean_ops.OPTIONAL_LABELS, selection: Selection | None = None,
            cleaned: DataFrame | None = None) -> DataFrame:
    """The rows of the selection, by default those of the default view, with urgency and provider added."""
    clean = clean_ops.clean_requests(t, optional) if cleaned is None else cleaned
    rows = facets.default_view(clean) if selection is None else facets.filter_requests(clean, selection)
    return clean_ops.with_normalised(rows, t.provider_aliases)


def stored_view(spark: SparkSession, tables_dir: str, selection: Selection | None = None,
                cleaned: DataFrame | None = None) -> DataFrame:
    """:func:`view_of` over the stored cleaned requests; only the years of the view are read."""
    cleaned = cleaned_requests(spark, tables_dir) if cleaned is None else cleaned
    return view_of(_tables(spark, tables_dir), selection=selection, cleaned=cleaned)


def normalised_of(t: Tables, optional=()) -> DataFrame:
    """All cleaned requests with urgency and provider added (input of the single-pass view queries)."""
    return clean_ops.with_normalised(clean_ops.clean_requests(t, optional), t.provider_aliases)


def _counts(t: Tables, selection: Selection | None, *keys: str, optional=_NO_OPTIONAL) -> DataFrame:
    """Requests and spend per ``keys`` of the selected rows."""
    if selection is None:
        return metrics.view_breakdown(normalised_of(t, optional), *keys)
    return metrics.count_and_spend(view_of(t, optional, selection), *keys)


def current_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every request in the change feed."""
    return current_of(_tables(spark, tables_dir).service_requests)


def wide_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current requests labelled by their six lookups."""
    t = _tables(spark, tables_dir)
    return wide_of(current_of(t.service_requests), t)


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned wide request table."""
    return clean_ops.clean_requests(_tables(spark, tables_dir))


def default_view(spark: SparkSession, tables_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The dashboard's initial selection with urgency and provider normalised."""
    return stored_view(spark, tables_dir, cleaned=cleaned)


def dashboard_kpis(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Headline indicators of the default view."""
    t = _tables(spark, tables_dir)
    if selection is None:
        return metrics.view_kpis(normalised_of(t))
    return metrics.dashboard_kpis(view_of(t, _NO_OPTIONAL, selection))


def monthly_history(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Requests and spend per month of the default view (the library's flagship query)."""
    return _counts(_tables(spark, tables_dir), selection, "month_start", "month_label").orderBy("month_start")


def urgency_breakdown(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Requests and spend per urgency level of the default view."""
    return metrics.ordered_levels(_counts(_tables(spark, tables_dir), selection, "urgency"))


def top_users(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Ten busiest users of the default view."""
    return metrics.top_k_of(_counts(_tables(spark, tables_dir), selection, "user_name"), "user_name")


def top_machines(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Ten most-serviced machines of the default view."""
    return metrics.top_k_of(_counts(_tables(spark, tables_dir), selection, "machine", optional=("machine",)), "machine")


def top_locations(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Ten busiest locations of the default view."""
    return metrics.top_k_of(_counts(_tables(spark, tables_dir), selection, "location"), "location")


def top_reporters(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Ten employees who reported most requests in the default view."""
    return metrics.top_k_of(_counts(_tables(spark, tables_dir), selection, "reporter"), "reporter")


def top_providers(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Ten busiest outside repair providers of the default view."""
    return metrics.top_k_of(_counts(_tables(spark, tables_dir), selection, "provider"), "provider",
                            excluded=rules.EXCLUDED_PROVIDERS)


def urgent_requests(spark: SparkSession, tables_dir: str, selection: Selection | None = None,
                    cleaned: DataFrame | None = None) -> DataFrame:
    """Default-view requests rated urgent."""
    return facets.urgent_requests(stored_view(spark, tables_dir, selection, cleaned))


def external_requests(spark: SparkSession, tables_dir: str, selection: Selection | None = None,
                     cleaned: DataFrame | None = None) -> DataFrame:
    """Default-view requests served by an outside provider."""
    return facets.external_requests(stored_view(spark, tables_dir, selection, cleaned))


def year_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years a user can pick."""
    return facets.year_options(clean_ops.clean_requests(_tables(spark, tables_dir), _NO_OPTIONAL))


def month_options(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Month labels a user can pick for the chosen years, by default the latest."""
    clean = clean_ops.clean_requests(_tables(spark, tables_dir), _NO_OPTIONAL)
    return facets.month_options(clean, selection.years if selection else None)


def location_options(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Locations a user can pick under the chosen years (by default the latest), months and classes."""
    clean = clean_ops.clean_requests(_tables(spark, tables_dir), _NO_OPTIONAL)
    chosen = selection or Selection()
    return facets.location_options(clean, chosen.years, chosen.month_labels, chosen.asset_classes)


# A selection that also opens the 'Otros' class, which the default view hides:
# every dated request at every named location, in all five asset classes.
ALL_CLASSES_SELECTION = Selection(
    years=None, month_labels=None, asset_classes=(*rules.DEFAULT_CLASSES, rules.OTHER_CLASS), locations=None
)


def filter_requests(spark: SparkSession, tables_dir: str,
                    selection: Selection = ALL_CLASSES_SELECTION) -> DataFrame:
    """Cleaned requests under a selection, with urgency and provider added."""
    t = _tables(spark, tables_dir)
    rows = facets.filter_requests(clean_ops.clean_requests(t), selection)
    return clean_ops.with_normalised(rows, t.provider_aliases)


def selection_kpis(spark: SparkSession, tables_dir: str,
                   selection: Selection = ALL_CLASSES_SELECTION) -> DataFrame:
    """Indicators per month plus a total row (month_start null) for a selection."""
    t = _tables(spark, tables_dir)
    rows = facets.filter_requests(clean_ops.clean_requests(t, _NO_OPTIONAL), selection)
    return metrics.selection_kpis(clean_ops.with_normalised(rows, t.provider_aliases))


def yearly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline indicators for every year under the default view's class and location rules."""
    t = _tables(spark, tables_dir)
    clean = clean_ops.clean_requests(t, _NO_OPTIONAL)
    rows = clean.where(
        F.col("year").isNotNull()
        & F.col("asset_class").isin(list(rules.DEFAULT_CLASSES))
        & F.col("location").isNotNull()
    )
    return metrics.kpis_by(clean_ops.with_normalised(rows, t.provider_aliases), "year")


# The classes that a selection of machinery covers.
MACHINERY = ("Maquinaria Agrícola", "Maquinaria Pesada")


def selection_dashboard(spark: SparkSession, tables_dir: str, selection: Selection | None = None,
                        cleaned: DataFrame | None = None) -> DataFrame:
    """The whole dashboard for a selection, by default all machinery in the two latest years."""
    t = _tables(spark, tables_dir)
    if selection is None:
        dated = clean_ops.clean_requests(t, _NO_OPTIONAL) if cleaned is None else cleaned
        years = facets.year_options(dated).limit(2).collect()
        selection = Selection(years=[r["year"] for r in years], asset_classes=MACHINERY)
    return metrics.whole_dashboard(view_of(t, ("machine",), selection, cleaned))
