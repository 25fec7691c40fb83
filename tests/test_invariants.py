"""Reports agree with each other and do not depend on time zone or partitioning."""

from __future__ import annotations

import pytest

from cartlens.plans import jobs
from tests.compare import normalise
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/odd"


def test_reports_agree(spark, folder):
    overall = jobs.funnel_overall(spark, folder).first()
    by_user = jobs.funnel_by_user(spark, folder).collect()
    assert overall.view_users == sum(r.views > 0 for r in by_user)
    assert overall.purchase_users == sum(r.purchases > 0 for r in by_user)
    # Views per page skip a NULL page, views per user skip a NULL user;
    # adding each side's skipped views back gives all views on both sides.
    events = jobs.prepared_events(spark, folder)
    no_page = events.where("event_name = 'view' AND page IS NULL").count()
    no_user = events.where("event_name = 'view' AND user_id IS NULL").count()
    page_total = sum(r.views for r in jobs.page_views(spark, folder).collect())
    assert page_total + no_page == sum(r.views for r in by_user) + no_user
    weekly = jobs.weekly_revenue(spark, folder).collect()
    monthly = jobs.revenue_by_month(spark, folder).collect()
    assert weekly[-1].cumulative_revenue == pytest.approx(monthly[-1].cumulative_revenue, rel=1e-12)
    assert weekly[-1].cumulative_revenue == pytest.approx(sum(r.weekly_revenue for r in weekly), rel=1e-9)


def test_events_with_revenue_keeps_every_event(spark, folder):
    from cartlens.operators import revenue

    joined = revenue.events_with_revenue(jobs.prepared_events(spark, folder), jobs.prepared_orders(spark, folder))
    assert joined.count() >= jobs.prepared_events(spark, folder).count()


REPORTS = ["prepared_events", "weekly_revenue", "funnel_by_week", "daily_active_users", "late_arrivals",
           "landing_file_summary", "revenue_by_weekday"]


@pytest.mark.parametrize("name", REPORTS)
def test_same_results_in_another_time_zone_and_partitioning(spark, folder, name):
    job = getattr(jobs, name)
    base = normalise(job(spark, folder).collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        # A zone with daylight-saving gaps, and a different shuffle layout.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert normalise(job(spark, folder).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
