"""A revenue beyond the decimal type counts in every revenue report."""

from __future__ import annotations

import pytest

from cartlens.plans import jobs
from tests.builders import GOLDEN_ORDERS, golden_folder

# Made up for the test: one order of an impossible value, among ordinary ones.
ORDERS = [("2024-01-31 10:00:00", "1", "10", "101", "1.0e31"), *GOLDEN_ORDERS[1:]]


@pytest.mark.parametrize("report, column", [
    (jobs.weekly_revenue, "weekly_revenue"), (jobs.revenue_by_month, "monthly_revenue"), (jobs.revenue_by_weekday, "revenue"),
    (jobs.product_revenue, "revenue"), (jobs.user_revenue, "revenue"), (jobs.revenue_by_source_page, "revenue"),
])
def test_large_revenue_counts(spark, tmp_path, odd, report, column):
    rows = report(spark, golden_folder(tmp_path, odd, orders=ORDERS)).collect()
    assert sum(row[column] for row in rows) == pytest.approx(1e31)
