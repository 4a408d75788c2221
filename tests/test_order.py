"""Row order of the ordered outputs (the reference-SQL comparison ignores order)."""

from __future__ import annotations

from servicelens.plans import dashboard, diagnosis, history


def test_option_lists_are_ordered(spark, sf001):
    years = [r.year for r in dashboard.year_options(spark, sf001).collect()]
    assert years == sorted(years, reverse=True)
    months = [r.month_start for r in dashboard.month_options(spark, sf001).collect()]
    assert months == sorted(months)
    locations = [r.location for r in dashboard.location_options(spark, sf001).collect()]
    assert locations == sorted(locations)


def test_history_and_levels_are_ordered(spark, sf001):
    months = [r.month_start for r in dashboard.monthly_history(spark, sf001).collect()]
    assert months == sorted(months)
    levels = [r.level_order for r in dashboard.urgency_breakdown(spark, sf001).collect()]
    assert levels == sorted(levels)


def test_rankings_are_ordered(spark, sf001):
    for job, key in ((dashboard.top_users, "user_name"), (dashboard.top_machines, "machine"),
                     (dashboard.top_locations, "location"), (dashboard.top_providers, "provider"),
                     (dashboard.top_reporters, "reporter")):
        rows = job(spark, sf001).orderBy("rank").collect()
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        pairs = [(-r.requests, r[key]) for r in rows]
        assert pairs == sorted(pairs)
    per_location = history.top_machines_per_location(spark, sf001).collect()
    by_location: dict[str, list] = {}
    for r in per_location:
        by_location.setdefault(r.location, []).append(r)
    for rows in by_location.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert [(-r.requests, r.machine) for r in rows] == sorted((-r.requests, r.machine) for r in rows)


def test_latest_requests_are_the_greatest_ids(spark, sf001):
    latest = [r.request_id for r in diagnosis.latest_requests(spark, sf001).collect()]
    view = [r.request_id for r in dashboard.default_view(spark, sf001).select("request_id").collect()]
    assert sorted(latest) == sorted(view)[-30:]
