"""The batch job that sets unusable rows aside, from tables and from CSV files."""

from __future__ import annotations

import pytest
from cartlens.plans import clean
from cartlens.sources.publish import read_published
from cartlens.sources.tables import raw_events, raw_events_from_csv, raw_orders
from tests.builders import GOLDEN_EVENTS, GOLDEN_ORDERS, golden_folder, landed
from tests.compare import diff
from tests.conftest import data_root

RULES_DIR = f"{data_root()}/sf0.001"
# Made-up rows: a page full of characters that CSV treats specially, an event
# without a user, and a later, a cheaper and a repeated line for one order.
PAGE = ' a "b", \\c\\ \n"\r\n, é '
EVENTS = [*GOLDEN_EVENTS, ("2024-01-29 09:00:00", "1", "view", PAGE, "", None), ("2024-01-29 09:00:00", "NA", "view", "pdp", None, None)]
ORDERS = [*GOLDEN_ORDERS, ("2024-02-01 10:00:00", "1", "10", "101", "90"), ("2024-02-01 10:00:00", "1", "10", "101.0", "80"),
          ("2024-02-01 10:00:00", "1", "10", "101", "80.0"), (None, "1", "10", "101", "1")]


def _folder(tmp_path) -> str:
    return golden_folder(tmp_path, RULES_DIR, landed(EVENTS), ORDERS)


def test_one_line_of_an_order_stays(spark, tmp_path, out_root):
    folder = _folder(tmp_path)
    found = {r.dataset: (r.rows, r.revenue) for r in clean.clean_run(spark, folder, out_root).collect()}
    assert found["events"] == (15, None) and found["events_quarantine"] == (1, None)
    assert found["orders"] == (5, 1380.5) and found["orders_superseded"][0] == 3 and found["orders_quarantine"][0] == 1
    assert found["events_with_revenue"] == (15, 1380.5) and found["weekly_revenue"][1] == 1380.5
    assert read_published(spark, "orders", out_root).where("order_id = 101").first().revenue == 80


def test_csv_files_with_other_column_orders_are_refused(spark, tmp_path):
    for n, columns in enumerate((["datetime", "user_id", "event_name", "page", "product_id", "order_id"],) * 2):
        (tmp_path / f"{n}.csv").write_text(",".join(columns[::-1] if n else columns) + "\n1,2,3,4,5,6\n")
    with pytest.raises(Exception, match="header"):
        raw_events_from_csv(spark, str(tmp_path)).collect()
