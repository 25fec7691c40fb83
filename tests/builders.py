"""Small landed tables that tests build themselves.

The golden example is a hand-checked shop history: a week that spans two
months, weeks 53 and 00 around New Year, January in two years, zero
denominators, rates above 100, a sort tie and an id written as a float.
All of it is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

EVENT_FIELDS = [
    ("datetime", pa.string()),
    ("user_id", pa.string()),
    ("event_name", pa.string()),
    ("page", pa.string()),
    ("product_id", pa.string()),
    ("order_id", pa.string()),
    ("source_file", pa.string()),
    ("received_at", pa.timestamp("us")),
]
ORDER_FIELDS = [(c, pa.string()) for c in ("datetime", "user_id", "product_id", "order_id", "revenue")]

# datetime, user_id, event_name, page, product_id, order_id
GOLDEN_EVENTS = [
    ("2024-01-29 09:00:00", "1", "view", "main_page", None, None),
    ("2024-01-29 09:01:00", "1", "view", "catalog", "10", None),
    ("2024-01-29 09:02:00", "1", "view", "catalog", "11", None),
    ("2024-01-29 09:03:00", "1", "click", "catalog", "10", None),
    ("2024-01-29 09:04:00", "1", "add", "pdp", "10", None),
    ("2024-01-31 10:00:00", "1", "purchase", "cart", "10", "101"),
    ("2024-02-01 11:00:00", "2", "view", "search", "20", None),
    ("2024-02-01 11:01:00", "2", "click", "search", "20", None),
    ("2024-02-01 11:02:00", "2", "click", "recommendations", "21", None),
    ("2024-02-01 11:05:00", "2", "purchase", "cart", "20", "102.0"),
    ("2024-12-31 23:59:59", "3", "purchase", "cart", "500", "103"),
    ("2025-01-01 00:00:00", "3", "purchase", "cart", "1", "104"),
    ("2025-01-06 08:00:00", "10000", "view", "main_page", None, None),
    ("2025-01-06 08:10:00", "2", "purchase", "cart", "21", "105"),
]

# datetime, user_id, product_id, order_id, revenue
GOLDEN_ORDERS = [
    ("2024-01-31 10:00:00", "1", "10", "101", "100.00"),
    ("2024-02-01 11:05:00", "2", "20", "102", "250.50"),
    ("2024-12-31 23:59:59", "3", "500", "103", "1000.00"),
    ("2025-01-01 00:00:00", "3", "1", "104", "10.00"),
    ("2025-01-06 08:10:00", "2", "21", "105", "40.00"),
]


def landed(events: list[tuple], file_name: str = "landing/events/test.csv") -> list[tuple]:
    """Add landing metadata: a file name and an arrival two minutes after the event."""
    out = []
    for i, row in enumerate(events):
        try:
            arrival = dt.datetime.strptime(row[0], "%Y-%m-%d %H:%M:%S") + dt.timedelta(minutes=2)
        except (TypeError, ValueError):
            arrival = dt.datetime(2024, 6, 1, 12, 0) + dt.timedelta(seconds=i)
        out.append((*row, file_name, arrival))
    return out


def _table(rows: list[tuple], fields) -> pa.Table:
    schema = pa.schema(fields)
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.Table.from_arrays([pa.array(list(c), type=f[1]) for c, f in zip(columns, fields)], schema=schema)


def write_events(path: str, events: list[tuple]) -> None:
    pq.write_table(_table(events, EVENT_FIELDS), path)


def write_folder(folder: str, events: list[tuple], orders: list[tuple], rules_dir: str) -> str:
    """A data folder with shop_events, shop_orders and the rule table copied from `rules_dir`."""
    os.makedirs(folder, exist_ok=True)
    write_events(f"{folder}/shop_events.parquet", events)
    pq.write_table(_table(orders, ORDER_FIELDS), f"{folder}/shop_orders.parquet")
    pq.write_table(pq.read_table(f"{rules_dir}/quality_rules.parquet"), f"{folder}/quality_rules.parquet")
    return folder


def golden_folder(tmp_path, rules_dir: str, events=None, orders=None) -> str:
    return write_folder(
        str(tmp_path / "data"),
        landed(GOLDEN_EVENTS if events is None else events),
        GOLDEN_ORDERS if orders is None else orders,
        rules_dir,
    )
