"""Landed CSV files read by column name and typed like the Parquet tables."""

from __future__ import annotations

import pytest

from cartlens.operators.prepare import prepare_events
from cartlens.sources import MissingColumnsError, raw_events_from_csv
from tests.compare import normalise

# Made-up landed lines: columns in a different order, a quoted page with a
# doubled quote and a comma, missing-value tokens and surrounding spaces.
CSV_TEXT = (
    'page,event_name,user_id,datetime,order_id,product_id\n'
    'catalog,view,1,2024-01-29 09:01:00,,10\n'
    '"search?q=""milk, 2%""",view,2,2024-02-01 11:00:00,,\n'
    'cart,purchase, 101.0 ,2024-01-31 10:00:00,1000000101.0,10\n'
    'NA,click,NA,2024-01-29,NULL,abc\n'
)


def test_csv_binds_by_name_and_types_like_parquet(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(CSV_TEXT)
    got = prepare_events(raw_events_from_csv(spark, str(path))).collect()
    rows = [
        ("2024-01-29 09:01:00", "1", "view", "catalog", "10", None),
        ("2024-02-01 11:00:00", "2", "view", 'search?q="milk, 2%"', None, None),
        ("2024-01-31 10:00:00", " 101.0 ", "purchase", "cart", "10", "1000000101.0"),
        ("2024-01-29", "NA", "click", "NA", "abc", "NULL"),
    ]
    schema = "datetime string, user_id string, event_name string, page string, product_id string, order_id string"
    want = prepare_events(spark.createDataFrame(rows, schema)).collect()
    assert normalise(got) == normalise(want)
    by_page = {r.page: r for r in got}
    assert by_page['search?q="milk, 2%"'].user_id == 2
    assert by_page["cart"].user_id == 101 and by_page["cart"].order_id == 1000000101
    assert by_page[None].datetime is None and by_page[None].product_id is None


def test_csv_missing_column_fails_with_its_name(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text("datetime,user_id,event_name,product_id,order_id\n2024-01-29 09:01:00,1,view,10,\n")
    with pytest.raises(MissingColumnsError, match="page"):
        raw_events_from_csv(spark, str(path))
