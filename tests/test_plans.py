"""Plan shapes: pruned scans, no Python in the row path, no row-multiplying expansions."""

from __future__ import annotations

import re

import pytest

from cartlens.operators import changes
from cartlens.plans import jobs
from cartlens.streaming.orders import by_order, purchases_and_lines
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.01"


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", [
    "funnel_overall", "funnel_by_user", "funnel_by_week", "weekly_revenue", "page_views", "user_revenue",
    "daily_active_users", "quality_report", "null_profile", "order_reconciliation",
])
def test_no_python_in_row_path(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_funnel_counts_distinct_users_without_expand(spark, folder):
    assert "Expand" not in plan(jobs.funnel_overall(spark, folder))


def test_page_views_reads_two_columns_and_joins_nothing(spark, folder):
    text = plan(jobs.page_views(spark, folder))
    assert "Join" not in text
    assert "ReadSchema: struct<event_name:string,page:string>" in text


def test_prepared_orders_monthly_mean_uses_no_window(spark, folder):
    text = plan(jobs.prepared_orders(spark, folder))
    assert "Window" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_events_with_revenue_keeps_unkeyed_events_out_of_the_shuffle(spark, folder):
    from cartlens.operators import revenue

    df = revenue.events_with_revenue(jobs.prepared_events(spark, folder), jobs.prepared_orders(spark, folder))
    assert "Union" in plan(df)


def test_weekly_revenue_joins_preaggregated_sides(spark, folder):
    text = plan(jobs.weekly_revenue(spark, folder))
    # Both join inputs are aggregates keyed by order id, not raw rows.
    assert text.count("HashAggregate") >= 4


@pytest.mark.parametrize("report", ["page_views", "weekly_revenue", "user_revenue"])
def test_event_names_are_filtered_in_the_scan(spark, folder, report):
    text = plan(getattr(jobs, report)(spark, folder))
    assert "EqualTo(event_name," in text


def test_repeated_rows_shuffle_hashes_before_rows(spark, folder):
    text = plan(jobs.repeated_event_rows(spark, folder))
    assert "hashpartitioning(row_hash" in text
    assert "LeftSemi" in text


def test_whole_rows_are_not_shuffled_to_find_few_of_them(spark, folder):
    events = jobs.prepared_events(spark, folder).select("user_id", "page")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        texts = [plan(jobs.repeated_event_rows(spark, folder)), plan(changes.changed_rows(events, events.where("user_id > 5")))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for text in texts:
        assert "BroadcastHashJoin" in text and not re.search("SortMergeJoin.*Left(Semi|Anti)", text)


def test_streams_of_orders_run_no_python_for_each_order(spark, folder):
    events, orders = jobs.prepared_events(spark, folder), jobs.latest_orders(spark, folder)
    assert "HashAggregate" in (text := plan(by_order(purchases_and_lines(events, orders))))
    assert not any(op in text for op in PYTHON_OPERATORS)
