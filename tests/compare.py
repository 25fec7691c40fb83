"""Comparing Spark results with reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def ordered_rows(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def diff(spark_rows, reference_rows, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only Spark has, rows only the reference has), after rounding floats."""
    a, b = normalise(spark_rows, digits), normalise(reference_rows, digits)
    return a - b, b - a


def duckdb_rows(data_dir: str, sql: str, tables=("shop_events", "shop_orders", "quality_rules")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
