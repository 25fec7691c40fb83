"""Every landed-table rule against a plain pandas count of the same rule."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from cartlens.plans import jobs
from tests.conftest import data_root
from tests.test_parsing import py_amount, py_integer, py_strict

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
LENIENT = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?)?")


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v in MISSING


def lenient(v) -> bool:
    if missing(v):
        return False
    t = v.strip()
    if not LENIENT.fullmatch(t) or t.startswith("0000"):
        return False
    date, _, clock = t.replace("T", " ").partition(" ")
    y, m, d = (int(x) for x in date.split("-"))
    try:
        dt.date(y, m, d)
    except ValueError:
        return False
    if clock:
        parts = clock.split(":")
        h, mi = int(parts[0]), int(parts[1])
        s = float(parts[2]) if len(parts) > 2 else 0.0
        if not (h < 24 and mi < 60 and s < 60):
            return False
    return True


def expected_counts(folder: str, rules: list) -> dict:
    ev = pd.read_parquet(f"{folder}/shop_events.parquet")
    od = pd.read_parquet(f"{folder}/shop_orders.parquet")
    tables = {"shop_events": ev, "shop_orders": od}
    typed = {"user_id": py_integer, "product_id": py_integer, "order_id": py_integer, "revenue": py_amount}
    out = {}
    ev_purchase_ids = {py_integer(o) for n, o in zip(ev.event_name, ev.order_id) if n == "purchase"} - {None}
    order_ids = {py_integer(o) for o in od.order_id} - {None}
    for r in rules:
        df = tables[r.table_name]
        col = list(df[r.column_name]) if r.column_name else None
        if r.rule == "required_columns":
            n = sum(c not in df.columns for c in r.allowed)
        elif r.rule == "not_null":
            n = sum(missing(v) for v in col)
        elif r.rule == "parseable_timestamp":
            n = sum(not lenient(v) for v in col)
        elif r.rule == "timestamp_format":
            n = sum(not missing(v) and py_strict(v) is None for v in col)
        elif r.rule == "range":
            values = [typed[r.column_name](None if missing(v) else v) for v in col]
            n = sum(v is not None and (v < r.min_value or v > r.max_value) for v in values)
        elif r.rule == "accepted_values":
            n = sum(missing(v) or v not in r.allowed for v in col)
        elif r.rule == "only_when":
            when = list(df[r.when_column])
            n = sum(not missing(v) and (missing(w) or w != r.when_value) for v, w in zip(col, when))
        elif r.rule == "orders_without_purchase":
            n = len(order_ids - ev_purchase_ids)
        elif r.rule == "purchases_without_order":
            n = len(ev_purchase_ids - order_ids)
        else:
            continue
        out[(r.table_name, r.rule, r.column_name, r.severity)] = n
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_landed_rules_match_brute_force(spark, folder):
    d = f"{data_root()}/{folder}"
    rules = [r for r in jobs.load_rules(spark, d) if r.stage == "raw"]
    want = expected_counts(d, rules)
    got = {}
    for job in (jobs.raw_gate, jobs.quality_report):
        for row in job(spark, d).collect():
            got[(row.table_name, row.rule, row.column_name, row.severity)] = row.violations
            assert row.passed == (row.violations == 0)
    assert got == want
