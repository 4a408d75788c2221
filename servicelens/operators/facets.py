"""Cascading selections of the cleaned requests: years, months, asset classes, locations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions import rules


@dataclass(frozen=True)
class Selection:
    """A user's choice on the four facets.

    A list keeps rows whose value is in it, so an empty list selects nothing;
    ``None`` stands for every value.  A null value never matches either way.
    Values match exactly as stored (case, accents, white space).
    """

    years: Sequence[int] | None = None
    month_labels: Sequence[str] | None = None
    asset_classes: Sequence[str] | None = tuple(rules.DEFAULT_CLASSES)
    locations: Sequence[str] | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        for column, values in (
            ("year", self.years),
            ("month_label", self.month_labels),
            ("asset_class", self.asset_classes),
            ("location", self.locations),
        ):
            if values is None:
                cond = cond & F.col(column).isNotNull()
            else:
                cond = cond & (F.col(column).isin(list(values)) if values else F.lit(False))
        return cond


def latest_year(clean: DataFrame) -> Column:
    """The greatest non-null year over all rows, as a scalar subquery Column.

    It is found before any other filter, and the subquery runs once inside the
    plan rather than as a separate driver round trip.
    """
    return clean.select(F.max("year")).scalar()


def filter_requests(clean: DataFrame, selection: Selection) -> DataFrame:
    """Rows matching every facet of the selection."""
    return clean.where(selection.predicate())


def default_view(clean: DataFrame, classes: Sequence[str] = rules.DEFAULT_CLASSES) -> DataFrame:
    """The dashboard's initial rows: latest year, all its months, the named classes, named locations.

    'Otros' and undated rows never appear; if the latest year has only other
    classes the result is empty (there is no fallback year).
    """
    return clean.where(
        (F.col("year") == latest_year(clean))
        & F.col("asset_class").isin(list(classes))
        & F.col("location").isNotNull()
    )


def year_options(clean: DataFrame) -> DataFrame:
    """Distinct non-null registration years, newest first."""
    return clean.where(F.col("year").isNotNull()).select("year").distinct().orderBy(F.desc("year"))


def month_options(clean: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Month labels of the chosen years (default: the latest), in calendar order.

    Asset class and location are ignored, as in the dashboard's month picker.
    """
    rows = clean.where(F.col("year") == latest_year(clean)) if years is None else \
        filter_requests(clean, Selection(years=years, asset_classes=None))
    return (
        rows.where(F.col("month_label").isNotNull())
        .groupBy("month_label")
        .agg(F.min("month_start").alias("month_start"))
        .orderBy("month_start", "month_label")
    )


def location_options(
    clean: DataFrame,
    years: Sequence[int] | None = None,
    month_labels: Sequence[str] | None = None,
    asset_classes: Sequence[str] | None = rules.DEFAULT_CLASSES,
) -> DataFrame:
    """Distinct named locations under the chosen years, months and classes, in code-point order.

    Defaults follow the dashboard: the latest year, all of its months and the
    four named classes.
    """
    rows = clean.where(F.col("year") == latest_year(clean)) if years is None else clean.where(
        Selection(years=years, asset_classes=None).predicate()
    )
    rows = rows.where(Selection(month_labels=month_labels, asset_classes=asset_classes).predicate())
    return rows.where(F.col("location").isNotNull()).select("location").distinct().orderBy("location")


def urgent_requests(view: DataFrame) -> DataFrame:
    """Rows whose normalised urgency is 'Urgente'."""
    return view.where(F.col("urgency") == rules.URGENT)


def external_requests(view: DataFrame, excluded: Sequence[str] = rules.EXCLUDED_PROVIDERS) -> DataFrame:
    """Rows served by an outside provider (canonical name not in the exclusion list)."""
    return view.where(~F.col("provider").isin(list(excluded)))
