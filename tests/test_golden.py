"""Reports on the hand-checked golden example."""

from __future__ import annotations

import pytest

from cartlens.plans import batch, jobs
from tests.builders import golden_folder
from tests.conftest import data_root


@pytest.fixture()
def golden(tmp_path) -> str:
    return golden_folder(tmp_path, f"{data_root()}/sf0.001")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel_overall(spark, golden):
    assert rows(jobs.funnel_overall(spark, golden)) == [(3, 2, 1, 3, 66.67, 50.0, 300.0, 100.0)]


def test_funnel_by_user_in_order(spark, golden):
    assert rows(jobs.funnel_by_user(spark, golden)) == [
        (2, 1, 2, 0, 2, 200.0, 0.0, None, 200.0),
        (1, 3, 1, 1, 1, 33.33, 100.0, 100.0, 33.33),
        (10000, 1, 0, 0, 0, 0.0, None, None, 0.0),
        (3, 0, 0, 0, 2, None, None, None, None),
    ]


def test_weekly_revenue_splits_new_year_and_keeps_one_month(spark, golden):
    assert rows(jobs.weekly_revenue(spark, golden)) == [
        ("2024", "01", "05", 350.5, 350.5),
        ("2024", "12", "53", 1000.0, 1350.5),
        ("2025", "01", "00", 10.0, 1360.5),
        ("2025", "01", "01", 40.0, 1400.5),
    ]


def test_page_views_in_order(spark, golden):
    assert rows(jobs.page_views(spark, golden)) == [("catalog", 2), ("main_page", 2), ("search", 1)]


def test_monthly_means_pool_years(spark, golden):
    got = sorted(rows(jobs.monthly_mean_revenue(spark, golden)))
    assert got == [(1, 50.0), (2, 250.5), (12, 1000.0)]


def test_events_with_revenue_keeps_every_event(spark, golden, out_root):
    got = batch.events_with_revenue(spark, golden, out_root).collect()
    assert len(got) == 14
    assert sum(r.revenue is not None for r in got) == 5


def test_every_gate_passes(spark, golden):
    for job in (jobs.raw_gate, jobs.quality_report, jobs.prepared_check):
        assert all(r.passed for r in job(spark, golden).collect()), job.__name__


def test_repeated_purchase_counts_twice(spark, tmp_path):
    from tests.builders import GOLDEN_EVENTS

    folder = golden_folder(tmp_path, f"{data_root()}/sf0.001", events=GOLDEN_EVENTS + [GOLDEN_EVENTS[5]])
    assert rows(jobs.weekly_revenue(spark, folder))[0] == ("2024", "01", "05", 450.5, 450.5)


def test_empty_log_gives_zero_counts_and_null_rates(spark, tmp_path):
    folder = golden_folder(tmp_path, f"{data_root()}/sf0.001", events=[], orders=[])
    assert rows(jobs.funnel_overall(spark, folder)) == [(0, 0, 0, 0, None, None, None, None)]
    assert rows(jobs.funnel_by_user(spark, folder)) == []
    assert rows(jobs.weekly_revenue(spark, folder)) == []
