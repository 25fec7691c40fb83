"""Rule evaluation: clean data passes, each defect is counted by the right rule."""

from __future__ import annotations

import pytest
from cartlens.plans import jobs
from tests.builders import GOLDEN_EVENTS, GOLDEN_ORDERS, golden_folder
from tests.conftest import data_root

RULES_DIR = f"{data_root()}/sf0.001"


def findings(df):
    return {(r.table_name, r.rule, r.column_name): (r.violations, r.passed) for r in df.collect()}


def with_event(i: int, **changes):
    names = ["datetime", "user_id", "event_name", "page", "product_id", "order_id"]
    row = list(GOLDEN_EVENTS[i])
    for k, v in changes.items():
        row[names.index(k)] = v
    return GOLDEN_EVENTS[:i] + [tuple(row)] + GOLDEN_EVENTS[i + 1:]


def test_date_only_passes_raw_gate_but_fails_format(spark, tmp_path):
    folder = golden_folder(tmp_path, RULES_DIR, events=with_event(0, datetime="2024-01-29"))
    assert findings(jobs.raw_gate(spark, folder))[("shop_events", "parseable_timestamp", "datetime")] == (0, True)
    assert findings(jobs.quality_report(spark, folder))[("shop_events", "timestamp_format", "datetime")] == (1, False)


@pytest.mark.parametrize("value", ["", "NA", None])
def test_missing_user_blocks(spark, tmp_path, value):
    folder = golden_folder(tmp_path, RULES_DIR, events=with_event(1, user_id=value))
    assert findings(jobs.raw_gate(spark, folder))[("shop_events", "not_null", "user_id")] == (1, False)


def test_advisory_rules_count_without_stopping(spark, tmp_path):
    events = with_event(0, user_id="0")
    events = [*events[:1], (*events[1][:4], "501", None), *events[2:]]
    events = [*events[:2], (*events[2][:2], "View", *events[2][3:]), *events[3:]]
    events = [*events[:3], (*events[3][:3], "checkout", *events[3][4:]), *events[4:]]
    events = [*events[:4], (*events[4][:5], "101"), *events[5:]]
    orders = [(*GOLDEN_ORDERS[0][:4], "9.99"), *GOLDEN_ORDERS[1:]]
    folder = golden_folder(tmp_path, RULES_DIR, events=events, orders=orders)
    got = findings(jobs.quality_report(spark, folder))
    assert got[("shop_events", "range", "user_id")] == (1, False)
    assert got[("shop_events", "range", "product_id")] == (1, False)
    assert got[("shop_events", "accepted_values", "event_name")] == (1, False)
    assert got[("shop_events", "accepted_values", "page")] == (1, False)
    assert got[("shop_events", "only_when", "order_id")] == (1, False)
    assert got[("shop_orders", "range", "revenue")] == (1, False)
    assert all(passed for k, (v, passed) in got.items() if k[1] in ("required_columns", "not_null"))
    assert all(r.passed for r in jobs.raw_gate(spark, folder).collect())


def test_order_matching_rules(spark, tmp_path):
    orders = GOLDEN_ORDERS[:4] + [("2025-01-07 00:00:00", "4", "7", "106", "20.00")]
    folder = golden_folder(tmp_path, RULES_DIR, orders=orders)
    got = findings(jobs.quality_report(spark, folder))
    assert got[("shop_orders", "orders_without_purchase", "order_id")] == (1, False)
    assert got[("shop_events", "purchases_without_order", "order_id")] == (1, False)
    assert sorted(tuple(r) for r in jobs.order_reconciliation(spark, folder).collect()) == [
        (105, "orders"), (106, "events")]


def test_float_written_id_matches(spark, tmp_path):
    folder = golden_folder(tmp_path, RULES_DIR)
    assert jobs.order_reconciliation(spark, folder).count() == 0


def test_quality_report_matches_brute_force_counts(spark, odd):
    import pandas as pd

    ev = pd.read_parquet(f"{odd}/shop_events.parquet")
    got = findings(jobs.quality_report(spark, odd))
    missing = ev["event_name"].isna() | ev["event_name"].isin(["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"])
    allowed = ["view", "click", "add", "purchase"]
    expected = int((missing | ~ev["event_name"].isin(allowed)).sum())
    assert got[("shop_events", "accepted_values", "event_name")][0] == expected


def test_prepared_check_flags_an_empty_table(spark, tmp_path):
    folder = golden_folder(tmp_path, RULES_DIR, events=[])
    got = findings(jobs.prepared_check(spark, folder))
    assert got[("shop_events", "non_empty", None)] == (1, False)
    assert got[("shop_orders", "non_empty", None)] == (0, True)
    assert got[("shop_orders", "required_columns", None)] == (0, True)
