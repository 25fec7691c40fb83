"""Merging an order export into a keyed orders table.

The orders table holds one row per order id. A new export inserts orders the
table does not have and replaces those it has. When an export carries
several lines for one order id (a corrected line next to the original), the
line that wins is the latest by datetime; among lines with the same time the
lower revenue wins, since corrections lower an order's value; remaining ties
are broken on the other columns so the result never depends on row order.

The winner is chosen with a max_by aggregate, which combines map-side, so an
order id with many lines never gathers them in one place. The merge is an
anti join plus a union: both sides are shuffled once on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.schemas import PREPARED_ORDERS_SCHEMA

ORDER_COLUMNS = PREPARED_ORDERS_SCHEMA.fieldNames()


def latest_line_per_order(orders: DataFrame) -> DataFrame:
    """One line per non-NULL order id: the latest, then the lowest revenue."""
    others = [c for c in orders.columns if c not in ("order_id", "datetime", "revenue")]
    rank = F.struct(
        F.col("datetime"),
        (-F.col("revenue")).alias("neg_revenue"),
        *[F.col(c) for c in others],
    )
    winner = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in orders.columns if c != "order_id"]), rank).alias("w"))
    )
    return winner.select("order_id", "w.*").select(*orders.columns)


def upsert_orders(current: DataFrame, export: DataFrame) -> DataFrame:
    """Orders table after merging `export` into `current`, keyed by order_id."""
    incoming = latest_line_per_order(export)
    kept = current.join(incoming.select("order_id"), "order_id", "left_anti")
    return kept.select(*export.columns).unionByName(incoming)
