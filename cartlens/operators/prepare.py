"""Typing the landed tables.

`prepare_events` and `prepare_orders` keep every input row (repeats
included), turn text into typed values by the rules in
`cartlens.functions.parsing`, and add calendar columns. Both are plain
projections (typing, then calendar fields from the typed time), so Catalyst
prunes whatever a report does not read; only the monthly mean of
`prepare_orders` needs an aggregate, which is at most twelve rows and is
broadcast back onto the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import (
    month_number,
    parse_amount,
    parse_integer,
    parse_timestamp_strict,
    present,
    weekday_name,
)
from cartlens.functions import sql_text
from cartlens.functions.money import exact_mean
from cartlens.schemas import PREPARED_EVENTS_SCHEMA, PREPARED_ORDERS_SCHEMA


def typed_event_columns() -> dict[str, Column]:
    """Typed event columns (without calendar fields) over the landed text columns."""
    return {
        "datetime": parse_timestamp_strict("datetime"),
        "user_id": parse_integer("user_id"),
        "event_name": present("event_name"),
        "page": present("page"),
        "product_id": parse_integer("product_id"),
        "order_id": parse_integer("order_id"),
    }


def typed_order_columns() -> dict[str, Column]:
    """Typed order columns (without calendar fields or the mean) over the landed text."""
    return {
        "datetime": parse_timestamp_strict("datetime"),
        "user_id": parse_integer("user_id"),
        "product_id": parse_integer("product_id"),
        "order_id": parse_integer("order_id"),
        "revenue": parse_amount("revenue"),
    }


def calendar_columns(ts: str = "datetime") -> dict[str, Column]:
    """month and weekday of an already typed time column."""
    return {"month": month_number(ts), "weekday": weekday_name(ts)}


def with_calendar(df: DataFrame, ts: str = "datetime", prefix: str = "") -> DataFrame:
    """Add month and weekday from a typed time column.

    A projection of its own: the time is parsed once and read here as a
    column, since Catalyst does not fold two projections together when that
    would repeat an expensive expression.
    """
    return df.withColumns({prefix + n: e for n, e in calendar_columns(ts).items()})


def type_events(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Typed event columns; `keep_landing` also carries source_file and received_at."""
    landing = ["source_file", "received_at"] if keep_landing else []
    typed = raw.select(*[e.alias(n) for n, e in typed_event_columns().items()], *landing)
    return with_calendar(typed).select(*PREPARED_EVENTS_SCHEMA.fieldNames(), *landing)


def prepare_events(raw: DataFrame) -> DataFrame:
    """The prepared event log: one typed row per landed row.

    Missing-value tokens become NULL in every column. datetime is exact
    yyyy-MM-dd HH:mm:ss or NULL; ids are exact 64-bit integers or NULL;
    event_name and page are otherwise kept verbatim; month and weekday
    follow datetime.
    """
    return type_events(raw)


def type_orders(raw: DataFrame) -> DataFrame:
    """Typed order columns with month and weekday, before the monthly mean."""
    return with_calendar(raw.select(*[e.alias(n) for n, e in typed_order_columns().items()]))


def monthly_mean_revenue(typed_orders: DataFrame, keys: tuple[str, ...] = ("month",)) -> DataFrame:
    """Mean revenue per month number, years pooled; NULL months and revenues skipped.

    Every order row counts, repeated and corrected lines included. `keys`
    lets a caller group by something else, such as (year, month).
    """
    cond = F.col("revenue").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return typed_orders.where(cond).groupBy(*keys).agg(
        exact_mean("revenue").alias("average_revenue_for_month")
    )


def prepare_orders(raw: DataFrame) -> DataFrame:
    """The prepared order export: typed rows with each month's mean revenue.

    The monthly means are one row per month number (at most twelve), so they
    are broadcast to the orders instead of shuffling the orders by month.
    """
    return with_monthly_mean(type_orders(raw))


def with_monthly_mean(typed_orders: DataFrame) -> DataFrame:
    """Typed orders with their month's mean revenue on every row."""
    means = monthly_mean_revenue(typed_orders)
    return typed_orders.join(F.broadcast(means), "month", "left").select(
        *PREPARED_ORDERS_SCHEMA.fieldNames()
    )


# Reference SQL (DuckDB, over views named after the landed tables), used by
# the tests to check the jobs above on an independent engine.

PREPARED_EVENTS_SQL = sql_text.typed_events_sql()

MONTHLY_MEAN_REVENUE_SQL = f"""
WITH o AS ({sql_text.typed_orders_sql()})
SELECT month,
       CAST({sql_text.money_sum('revenue')} AS DOUBLE) / COUNT(revenue) AS average_revenue_for_month
FROM o
WHERE month IS NOT NULL AND revenue IS NOT NULL
GROUP BY month
"""

PREPARED_ORDERS_SQL = f"""
WITH o AS ({sql_text.typed_orders_sql()}),
m AS ({MONTHLY_MEAN_REVENUE_SQL})
SELECT o.datetime, o.user_id, o.product_id, o.order_id, o.revenue, o.month, o.weekday,
       m.average_revenue_for_month
FROM o LEFT JOIN m ON o.month = m.month
"""
