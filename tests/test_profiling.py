"""Profiling operators on small rows built for their edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cartlens.operators import profiling

RAW_SCHEMA = ("datetime string, user_id string, event_name string, page string, product_id string, "
              "order_id string, source_file string, received_at timestamp_ntz")
T = dt.datetime(2024, 5, 1, 12, 0)


def test_repeated_rows_are_exact_copies_only(spark):
    # Made-up rows: one row delivered three times, rows that differ only in
    # where a NULL sits (they hash alike when NULLs are skipped), a row that
    # differs in case, and a row that differs only in arrival.
    base = ("2024-05-01 11:58:00", "7", "view", "catalog", None, None, "f1.csv", T)
    rows = [
        base, base, base,
        ("2024-05-01 11:58:00", "7", "view", None, "catalog", None, "f1.csv", T),
        ("2024-05-01 11:58:00", "7", "view", None, None, "catalog", "f1.csv", T),
        ("2024-05-01 11:58:00", "7", "View", "catalog", None, None, "f1.csv", T),
        (*base[:7], T + dt.timedelta(seconds=1)),
    ]
    got = [tuple(r) for r in profiling.repeated_event_rows(spark.createDataFrame(rows, RAW_SCHEMA)).collect()]
    want = [(*row, n) for row, n in Counter(rows).items() if n > 1]
    assert got == want == [(*base, 3)]


def test_order_sides_and_stray_events(spark):
    events = spark.createDataFrame(
        [(None, 1, "purchase", "cart", 1, 101, None, None),
         (None, 1, "purchase", "cart", 1, 101, None, None),
         (None, 2, "view", "pdp", 1, 102, None, None),
         (None, 3, None, "pdp", 1, 103, None, None),
         (None, 4, "purchase", "cart", 1, None, None, None)],
        "datetime timestamp_ntz, user_id bigint, event_name string, page string, product_id bigint, "
        "order_id bigint, month int, weekday string",
    )
    orders = spark.createDataFrame([(101,), (102,), (102,), (104,)], "order_id bigint")
    recon = sorted(tuple(r) for r in profiling.order_reconciliation(events, orders).collect())
    assert recon == [(102, "events"), (104, "events")]
    stray = sorted((r.order_id, r.event_name, r.order_found) for r in profiling.stray_order_events(events, orders).collect())
    assert stray == [(102, "view", True), (103, None, False)]
    assert [tuple(r) for r in profiling.double_counted_orders(events).collect()] == [(101, 2)]
    assert [tuple(r) for r in profiling.duplicate_order_ids(orders).collect()] == [(102, 2)]


def test_late_arrivals_with_a_custom_lateness(spark):
    # Made-up arrivals on two landing days, with delays of 30 s, 90 s, -5 s,
    # 59.5 s and an unparseable event time.
    day1 = dt.datetime(2024, 5, 1, 12, 0)
    rows = [
        ("2024-05-01 11:59:30", "1", "view", "pdp", None, None, "f1.csv", day1),
        ("2024-05-01 11:58:30", "2", "view", "pdp", None, None, "f1.csv", day1),
        ("2024-05-01 12:00:05", "3", "view", "pdp", None, None, "f1.csv", day1),
        ("not a date", "4", "view", "pdp", None, None, "f2.csv", dt.datetime(2024, 5, 2, 0, 0)),
        ("2024-05-01 23:59:00", "5", "view", "pdp", None, None, "f2.csv", dt.datetime(2024, 5, 2, 0, 0, 0, 500000) - dt.timedelta(seconds=1)),
    ]
    got = [tuple(r) for r in profiling.late_arrivals(spark.createDataFrame(rows, RAW_SCHEMA), lateness_seconds=60).collect()]
    assert got == [
        (dt.date(2024, 5, 1), 4, 1, 1, 0, 90),
        (dt.date(2024, 5, 2), 1, 0, 0, 1, None),
    ]
