"""Failure-diagnosis jobs: packing reports for a text model and reading its stored replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import clean as clean_ops
from servicelens.operators import discover as discovery
from servicelens.operators import failures, labelling, prompts, similar
from servicelens.operators.facets import Selection
from servicelens.plans.changes import cleaned_requests
from servicelens.plans.dashboard import stored_view, view_of
from servicelens.sources.tables import Tables, read_replies, read_tables


def latest_requests(spark: SparkSession, tables_dir: str, selection: Selection | None = None,
                    cleaned: DataFrame | None = None) -> DataFrame:
    """The 30 most recent requests of the default view, as diagnosis input."""
    return prompts.latest_requests(stored_view(spark, tables_dir, selection, cleaned))


def pack_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned request's description packed into numbered lists of at most 30 reports."""
    return prompts.pack_prompts(clean_ops.clean_requests(read_tables(spark, tables_dir), ()))


def parse_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and claims of every stored model reply."""
    return failures.parse_replies(read_replies(spark, tables_dir))


def failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed cases per failure category over the chosen reply of every batch."""
    return failures.failure_counts(read_replies(spark, tables_dir))


def failure_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request the model listed under a category."""
    return failures.failure_assignments(read_replies(spark, tables_dir))


def failure_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed versus listed requests per batch and category."""
    return failures.failure_count_check(read_replies(spark, tables_dir))


def _only_listed(t: Tables, assignments: DataFrame) -> Tables:
    """The tables with only those requests that replies list, so that no others are deduplicated and joined."""
    return t.with_requests(t.service_requests.join(assignments, "request_id", "left_semi"))


def failure_drilldown(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    """The requests listed under one category (default: the category with most claimed cases)."""
    replies = read_replies(spark, tables_dir)
    chosen = F.lit(category) if category is not None else failures.top_category(failures.failure_counts(replies))
    listed = failures.failure_assignments(replies)
    clean = clean_ops.clean_requests(_only_listed(read_tables(spark, tables_dir), listed), ("machine",))
    return failures.failure_drilldown(listed, clean, chosen)


def failure_category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests and spend per failure category and month."""
    replies = read_replies(spark, tables_dir)
    listed = failures.failure_assignments(replies)
    clean = clean_ops.clean_requests(_only_listed(read_tables(spark, tables_dir), listed), ())
    return failures.failure_category_monthly(listed, clean)


def classify_selection(spark: SparkSession, tables_dir: str, model: Callable[[str], str]) -> DataFrame:
    """Pack every cleaned request into batches and send each batch to ``model``; raw replies or errors."""
    return prompts.classify_batches(pack_prompts(spark, tables_dir), model)


def classify_remaining(spark: SparkSession, tables_dir: str, model: Callable[[str], str], replies_path: str) -> DataFrame:
    """Ask ``model`` about every batch of the history that neither the reply table nor ``replies_path`` answers."""
    return prompts.classify_remaining(pack_prompts(spark, tables_dir), read_replies(spark, tables_dir), model, replies_path)


def diagnose(spark: SparkSession, tables_dir: str, model: Callable[[str], str], replies_path: str,
             category: str | None = None, selection: Selection | None = None,
             cleaned: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole diagnosis of the latest requests of the default view or a selection.

    Latest 30 requests -> one packed prompt -> one model call -> reply stored
    at ``replies_path`` -> parsed counts, assignments and the drill-down of
    ``category`` (default: the most claimed one).  The stored replies are
    read back, so nothing after the store calls the model again.
    """
    t = read_tables(spark, tables_dir)
    cleaned = cleaned_requests(spark, tables_dir) if cleaned is None else cleaned
    view = view_of(t, selection=selection, cleaned=cleaned)
    latest = prompts.latest_requests(view)
    packed = prompts.pack_prompts(latest, batch_key=F.lit(0).cast("bigint"))
    stored = prompts.store_replies(prompts.classify_batches(packed, model), replies_path)
    counts = failures.failure_counts(stored)
    assignments = failures.failure_assignments(stored)
    chosen = F.lit(category) if category is not None else failures.top_category(counts)
    return {
        "latest": latest,
        "prompts": packed,
        "replies": stored,
        "checks": failures.parse_replies(stored),
        "counts": counts,
        "assignments": assignments,
        "drilldown": failures.failure_drilldown(assignments, cleaned, chosen),
    }


def discover_failures(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Every cleaned request with a description, in one of k failure categories learned from the texts."""
    return discovery.discover_failures(clean_ops.clean_requests(read_tables(spark, tables_dir), ()), k, seed)


def label_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every described request in one of the categories that the stored replies use, learned from those they list."""
    assignments = failures.failure_assignments(read_replies(spark, tables_dir))
    return labelling.label_failures(clean_ops.clean_requests(read_tables(spark, tables_dir), ()), assignments)


def similar_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every undelivered request, the five delivered ones with the most similar descriptions."""
    return similar.similar_repairs(clean_ops.clean_requests(read_tables(spark, tables_dir), ()))
