"""Approximate distinct counts stay within 3% of the exact ones, and are 0 only when exact is 0."""

from __future__ import annotations

import math

import pytest

from cartlens.plans import jobs
from tests.conftest import data_root


def within(approx: int, exact: int) -> bool:
    if exact == 0:
        return approx == 0
    return approx != 0 and abs(approx - exact) <= math.ceil(0.03 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_overall_approx(spark, folder):
    d = f"{data_root()}/{folder}"
    approx = jobs.funnel_overall_approx(spark, d).first()
    exact = jobs.funnel_overall(spark, d).first()
    for c in ("view_users", "click_users", "add_users", "purchase_users"):
        assert within(approx[c], exact[c]), c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_users_approx(spark, folder):
    d = f"{data_root()}/{folder}"
    approx = {r.event_date: (r.events, r.active_users) for r in jobs.daily_active_users_approx(spark, d).collect()}
    exact = {r.event_date: (r.events, r.active_users) for r in jobs.daily_active_users(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for day, (events, users) in exact.items():
        assert approx[day][0] == events
        assert within(approx[day][1], users), day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_visitors_approx(spark, folder):
    d = f"{data_root()}/{folder}"
    got = jobs.page_visitors_approx(spark, d).collect()
    views = [(r.page, r.views) for r in jobs.page_views(spark, d).collect()]
    assert [(r.page, r.views) for r in got] == views
    exact = {
        r.page: r.users
        for r in jobs.events_by_page_and_type(spark, d).collect()
        if r.event_name == "view" and r.page is not None
    }
    for r in got:
        assert within(r.visitors, exact[r.page]), r.page


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_active_users_from_daily_sketches(spark, folder):
    d = f"{data_root()}/{folder}"
    approx = {(r.year, r.week): (r.events, r.active_users) for r in jobs.weekly_active_users_approx(spark, d).collect()}
    exact = {(r.year, r.week): (r.events, r.active_users) for r in jobs.weekly_active_users(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for week, (events, users) in exact.items():
        assert approx[week][0] == events
        assert within(approx[week][1], users), week


@pytest.mark.parametrize("lg_k", [14, 16])
def test_sketch_error_on_a_million_ids(spark, lg_k):
    from pyspark.sql import functions as F

    from cartlens.operators.funnels import approx_distinct

    # Made-up ids: 1,000,000 distinct values, each seen three times.
    ids = spark.range(3_000_000).select((F.col("id") % 1_000_000).alias("user_id"))
    estimate = ids.agg(approx_distinct(F.col("user_id"), lg_k).alias("n")).first().n
    assert within(estimate, 1_000_000)
