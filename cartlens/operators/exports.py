"""Orders as the daily exports tell them: their current state, and what later exports changed.

Each export has lines for new orders and for orders that changed since: goods
weighed anew, another product, or a cancellation. Line ids grow with time, so
the last usable line of an order holds its current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import sql_text
from cartlens.functions.money import exact_total
from cartlens.operators.prepare import typed_order_columns


def usable_lines(exports: DataFrame) -> DataFrame:
    """Typed export lines without missing or unreadable values, with line_id and exported_at."""
    typed = typed_order_columns()
    return exports.select("line_id", "exported_at", *[e.alias(n) for n, e in typed.items()]).dropna(subset=list(typed))


def latest_orders(lines: DataFrame) -> DataFrame:
    """The last of the usable `lines` of each order.

    The result can stand for the lines it came from: to merge a new export
    into stored orders, apply this to both together.
    """
    last = lines.groupBy("order_id").agg(F.max_by(F.struct(*lines.columns), "line_id").alias("last"))
    return last.select("last.*")


def revenue_corrections(lines: DataFrame) -> DataFrame:
    """Per export: new orders with their revenue, and earlier orders whose value it changed, with the difference.

    An order counts with its last usable line of the export. The new revenue
    and the changes of all exports add up to the current revenue of all orders.
    """
    # At most one row an export remains of each order before they are put in order.
    states = lines.groupBy("order_id", "exported_at").agg(F.max_by("revenue", "line_id").alias("revenue"))
    before = F.lag("revenue").over(Window.partitionBy("order_id").orderBy("exported_at"))
    states = states.withColumn("before", before).withColumn("change", F.col("revenue") - F.col("before"))
    new = F.col("before").isNull()
    return states.groupBy("exported_at").agg(
        F.count_if(new).alias("new_orders"),
        F.coalesce(exact_total(F.when(new, F.col("revenue"))), F.lit(0.0)).alias("new_revenue"),
        F.count_if(F.col("change") != 0).alias("changed_orders"),
        F.coalesce(exact_total("change"), F.lit(0.0)).alias("revenue_change"),
    )


# Reference SQL (DuckDB, over a view named after the exports table).

_USABLE_SQL = f"""
typed AS (
  SELECT line_id, exported_at, {sql_text.strict_ts('datetime')} AS datetime, {sql_text.integer('user_id')} AS user_id,
         {sql_text.integer('product_id')} AS product_id, {sql_text.integer('order_id')} AS order_id,
         {sql_text.amount('revenue')} AS revenue
  FROM shop_order_exports
),
usable AS (
  SELECT * FROM typed
  WHERE datetime IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND order_id IS NOT NULL AND revenue IS NOT NULL
)"""

LATEST_ORDERS_SQL = f"""
WITH {_USABLE_SQL}
SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) = 1
"""

REVENUE_CORRECTIONS_SQL = f"""
WITH {_USABLE_SQL},
states AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY line_id DESC) = 1),
steps AS (SELECT *, lag(revenue) OVER (PARTITION BY order_id ORDER BY exported_at) AS before FROM states)
SELECT exported_at, COUNT(*) FILTER (before IS NULL) AS new_orders,
       COALESCE(SUM(revenue) FILTER (before IS NULL), 0) AS new_revenue,
       COUNT(*) FILTER (revenue <> before) AS changed_orders,
       COALESCE(SUM(revenue - before), 0) AS revenue_change
FROM steps GROUP BY exported_at
"""
