"""Splitting landed rows into loadable typed rows and quarantined raw rows.

Every input row goes to exactly one side. A row is quarantined when a
column the stored tables require is NULL after typing; it keeps its raw text
and the first such column as its reason. Out-of-range values, unknown names
and repeated ids are left to the advisory report and are not quarantined.

Typed and raw columns are computed side by side in one projection, so each
side is a filter over the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.functions import sql_text
from cartlens.operators.prepare import (
    calendar_columns,
    typed_event_columns,
    typed_order_columns,
    with_calendar,
    with_monthly_mean,
)

# Columns checked for the quarantine reason, in the order they are reported.
EVENT_REASON_COLUMNS = ("datetime", "user_id", "event_name", "page")
ORDER_REASON_COLUMNS = ("datetime", "user_id", "product_id", "order_id", "revenue")

_TYPED = "_typed_"


def _first_null(columns: tuple[str, ...]) -> Column:
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(_TYPED + c).isNull(), F.lit(c)).otherwise(reason)
    return reason


def _split(raw: DataFrame, typed: dict[str, Column], reasons: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    raw_cols = raw.columns
    staged = raw.select("*", *[e.alias(_TYPED + n) for n, e in typed.items()]).withColumn(
        "reason", _first_null(reasons)
    )
    staged = with_calendar(staged, ts=_TYPED + "datetime", prefix=_TYPED)
    names = [*typed, *calendar_columns()]
    accepted = staged.where(F.col("reason").isNull()).select(
        *[F.col(_TYPED + n).alias(n) for n in names]
    )
    quarantined = staged.where(F.col("reason").isNotNull()).select(*raw_cols, "reason")
    return accepted, quarantined


def split_events(raw_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted prepared events, quarantined raw event rows with reason)."""
    return _split(raw_events, typed_event_columns(), EVENT_REASON_COLUMNS)


def split_order_lines(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed order rows, quarantined raw order rows with reason)."""
    return _split(raw_orders.select(*schemas.RAW_ORDER_COLUMNS), typed_order_columns(), ORDER_REASON_COLUMNS)


def split_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted prepared orders, quarantined raw order rows with reason).

    The monthly mean on accepted rows is taken over accepted rows only.
    """
    accepted, quarantined = split_order_lines(raw_orders)
    return with_monthly_mean(accepted), quarantined


# Reference SQL (DuckDB, over views named after the landed tables), used by
# the tests to check the quarantined side on an independent engine.

EVENT_REASON_SQL = f"""
    CASE WHEN {sql_text.strict_ts('datetime')} IS NULL THEN 'datetime'
         WHEN {sql_text.integer('user_id')} IS NULL THEN 'user_id'
         WHEN {sql_text.present('event_name')} IS NULL THEN 'event_name'
         WHEN {sql_text.present('page')} IS NULL THEN 'page' END"""

EVENT_QUARANTINE_SQL = f"""
SELECT datetime, user_id, event_name, page, product_id, order_id, source_file, received_at, reason
FROM (SELECT *, {EVENT_REASON_SQL} AS reason FROM shop_events) WHERE reason IS NOT NULL
"""

ORDER_REASON_SQL = f"""
    CASE WHEN {sql_text.strict_ts('datetime')} IS NULL THEN 'datetime'
         WHEN {sql_text.integer('user_id')} IS NULL THEN 'user_id'
         WHEN {sql_text.integer('product_id')} IS NULL THEN 'product_id'
         WHEN {sql_text.integer('order_id')} IS NULL THEN 'order_id'
         WHEN {sql_text.amount('revenue')} IS NULL THEN 'revenue' END"""

ORDER_QUARANTINE_SQL = f"""
SELECT datetime, user_id, product_id, order_id, revenue, reason
FROM (SELECT *, {ORDER_REASON_SQL} AS reason FROM shop_orders) WHERE reason IS NOT NULL
"""
