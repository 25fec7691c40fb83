"""Orders from daily exports, against reference SQL and merged export by export."""

from __future__ import annotations

import pytest

from cartlens.operators import exports
from cartlens.plans import jobs
from tests.compare import diff, duckdb_rows, normalise
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.latest_orders, exports.LATEST_ORDERS_SQL), (jobs.revenue_corrections, exports.REVENUE_CORRECTIONS_SQL)])
def test_matches_reference_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    rows = job(spark, data_dir).collect()
    assert rows and diff(rows, duckdb_rows(data_dir, sql, ("shop_order_exports",))) == ({}, {})


def test_exports_merge_one_by_one(spark, sf001):
    lines = jobs.exported_lines(spark, sf001)
    early, late = lines.where("exported_at < '2024-09-01'"), lines.where("exported_at >= '2024-09-01'")
    merged = exports.latest_orders(exports.latest_orders(early).unionByName(late))
    assert normalise(merged.collect()) == normalise(exports.latest_orders(lines).collect())


def test_corrections_add_up_to_current_revenue(spark, sf001):
    parts = jobs.revenue_corrections(spark, sf001).selectExpr("sum(new_revenue + revenue_change)", "sum(new_orders)").first()
    orders = jobs.latest_orders(spark, sf001).selectExpr("sum(revenue)", "count(*)").first()
    assert parts[0] == pytest.approx(orders[0]) and parts[1] == orders[1]
