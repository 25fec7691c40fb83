"""Revenue reports: purchase events matched to order lines.

A matched purchase is a pair of an event named exactly 'purchase' with a
non-NULL datetime and an order line with the same order_id and a non-NULL
revenue. Every pair counts, so a purchase logged twice, or an order exported
twice, counts twice.

Pairs are never materialised. Both sides are first reduced per order id
(and per report key): the orders to (order_id -> lines, exact revenue
total), the events to (order_id, key -> number of purchase events). The join
then sees at most one row per order id on the order side and one per
(order id, key) on the event side, whatever the duplication or skew in the
input; a report's pair count is events x lines and its revenue events x
total. Partial aggregation before each shuffle makes hot order ids cheap.
The join is left to the planner: adaptive execution broadcasts a side that
turns out small at runtime and sort-merge joins otherwise, since both sides
grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.calendar import day_name, four_digits, monday_week_number, two_digits
from cartlens.functions import sql_text
from cartlens.functions.money import money_resum, money_sum, money_times, money_value
from cartlens.operators.prepare import PREPARED_ORDERS_SQL


def purchase_events(events: DataFrame) -> DataFrame:
    """Events that can form matched purchases."""
    return events.where(
        (F.col("event_name") == F.lit("purchase"))
        & F.col("datetime").isNotNull()
        & F.col("order_id").isNotNull()
    )


def order_totals(orders: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per order id (and keys): number of lines with revenue and their exact total."""
    usable = orders.where(F.col("order_id").isNotNull() & F.col("revenue").isNotNull())
    return usable.groupBy("order_id", *keys).agg(
        F.count(F.lit(1)).alias("lines"), *money_sum("revenue", "amount")
    )


def _pairs_by_event_keys(events: DataFrame, orders: DataFrame, keys: dict[str, Column], extra: list[Column] = ()) -> DataFrame:
    """Purchase events reduced to (order_id, keys) joined to per-order totals.

    Output: keys, `pairs` (events x lines), `revenue` (events x total, exact)
    and any `extra` per-(order, key) aggregates of the events.
    """
    per_order_key = (
        purchase_events(events)
        .select("order_id", "datetime", *[c.alias(n) for n, c in keys.items()])
        .groupBy("order_id", *keys)
        .agg(F.count(F.lit(1)).alias("events"), *extra)
    )
    joined = per_order_key.join(order_totals(orders), "order_id")
    carried = [c for c in joined.columns if c not in ("order_id", "events", "lines", "amount", "amount_huge")]
    return joined.select(
        *carried,
        (F.col("events") * F.col("lines")).alias("pairs"),
        *money_times("amount", F.col("events"), "revenue"),
    )


def running_total(df: DataFrame, value: str, order: list[str], name: str) -> DataFrame:
    """Add `name`, the sum of the money in `value` over all rows up to this one in `order`."""
    # A window without partitioning runs in one task; the input here is one
    # row per calendar period (about 54 weeks or 12 months a year), so it
    # stays tiny whatever the data volume.
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({name: F.sum(value).over(w), f"{name}_huge": F.sum(f"{value}_huge").over(w)})


def weekly_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per year and Monday-based week of the purchase event, with a running total.

    month is the smallest event month of the week's pairs; weeks without
    pairs do not appear; the running total never resets. Keys stay numbers
    while aggregating (hash-based, fixed-width buffers) and become text at
    the end, once per week.
    """
    dt = F.col("datetime")
    keys = {"year": F.year(dt), "week": monday_week_number(dt)}
    pairs = _pairs_by_event_keys(events, orders, keys, [F.min(F.month(dt)).alias("min_month")])
    weekly = pairs.groupBy("year", "week").agg(
        F.min("min_month").alias("month"), *money_resum("revenue", "weekly_revenue")
    )
    return weekly_report(weekly)


def weekly_report(weekly: DataFrame) -> DataFrame:
    """The weekly revenue report from exact revenue per `year` and `week` and the week's first `month`."""
    out = running_total(weekly, "weekly_revenue", ["year", "week"], "cumulative_revenue")
    return out.select(
        four_digits(F.col("year")).alias("year"),
        two_digits(F.col("month")).alias("month"),
        two_digits(F.col("week")).alias("week"),
        money_value("weekly_revenue"),
        money_value("cumulative_revenue"),
    ).orderBy("year", "week")


def revenue_by_month(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs and revenue per year and month of the purchase event, with a running total."""
    dt = F.col("datetime")
    pairs = _pairs_by_event_keys(events, orders, {"year": F.year(dt), "month": F.month(dt)})
    monthly = pairs.groupBy("year", "month").agg(
        F.sum("pairs").alias("purchases"), *money_resum("revenue", "monthly_revenue")
    )
    out = running_total(monthly, "monthly_revenue", ["year", "month"], "cumulative_revenue")
    return out.select(
        four_digits(F.col("year")).alias("year"),
        two_digits(F.col("month")).alias("month"),
        "purchases",
        money_value("monthly_revenue"),
        money_value("cumulative_revenue"),
    ).orderBy("year", "month")


def revenue_by_weekday(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs, revenue and mean revenue per day of the week of the purchase event."""
    pairs = _pairs_by_event_keys(events, orders, {"dow": F.dayofweek("datetime")})
    agg = pairs.groupBy("dow").agg(
        F.sum("pairs").alias("purchases"), *money_resum("revenue", "revenue")
    )
    return agg.select(
        day_name(F.col("dow")).alias("weekday"),
        "purchases",
        money_value("revenue"),
        F.try_divide(money_value("revenue"), F.col("purchases").cast("double")).alias("mean_revenue"),
    )


def product_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs and revenue per product of the order line, highest revenue first."""
    per_order = purchase_events(events).groupBy("order_id").agg(F.count(F.lit(1)).alias("events"))
    totals = order_totals(orders.where(F.col("product_id").isNotNull()), ("product_id",))
    joined = per_order.join(totals, "order_id")
    sold = joined.select(
        "product_id", (F.col("events") * F.col("lines")).alias("pairs"), *money_times("amount", F.col("events"), "revenue")
    )
    agg = sold.groupBy("product_id").agg(F.sum("pairs").alias("purchases"), *money_resum("revenue", "revenue"))
    return agg.select(
        "product_id", "purchases", money_value("revenue")
    ).orderBy(F.col("revenue").desc(), F.col("product_id"))


def user_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per buyer: pairs, revenue, first and last purchase event time; highest revenue first."""
    known = events.where(F.col("user_id").isNotNull())
    pairs = _pairs_by_event_keys(
        known,
        orders,
        {"user_id": F.col("user_id")},
        [F.min("datetime").alias("first_ts"), F.max("datetime").alias("last_ts")],
    )
    agg = pairs.groupBy("user_id").agg(
        F.sum("pairs").alias("purchases"),
        *money_resum("revenue", "revenue"),
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
    )
    return agg.select(
        "user_id",
        "purchases",
        money_value("revenue"),
        "first_purchase",
        "last_purchase",
    ).orderBy(F.col("revenue").desc(), F.col("user_id"))


EVENTS_WITH_REVENUE_COLUMNS = (
    "user_id",
    "datetime",
    "weekday",
    "month",
    "event_name",
    "page",
    "revenue",
    "average_revenue_for_month",
)


def events_with_revenue(events: DataFrame, prepared_orders: DataFrame) -> DataFrame:
    """Every event with its order lines' revenue and monthly mean; NULL without an order.

    One row per (event, order line) with equal non-NULL order_id; an event
    with no order id or no matching line gives one row with NULL revenue.
    Most events carry no order id. Sending them through the join would put
    all of them in the one shuffle partition of the NULL key, so only keyed
    events are joined and the rest are appended without a shuffle.
    """
    return keyed_events_with_revenue(events, prepared_orders).unionByName(unkeyed_events_with_revenue(events))


def keyed_events_with_revenue(events: DataFrame, prepared_orders: DataFrame) -> DataFrame:
    """The rows of `events_with_revenue` for events with an order id."""
    lines = prepared_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "revenue", "average_revenue_for_month"
    )
    keyed = events.where(F.col("order_id").isNotNull()).join(lines, "order_id", "left")
    return keyed.select(*EVENTS_WITH_REVENUE_COLUMNS)


def unkeyed_events_with_revenue(events: DataFrame) -> DataFrame:
    """The rows of `events_with_revenue` for events without an order id, which no order ever changes."""
    unkeyed = events.where(F.col("order_id").isNull()).select(
        "*",
        F.lit(None).cast("double").alias("revenue"),
        F.lit(None).cast("double").alias("average_revenue_for_month"),
    )
    return unkeyed.select(*EVENTS_WITH_REVENUE_COLUMNS)


# Reference SQL (DuckDB, over views named after the landed tables), used by
# the tests to check the jobs above on an independent engine. These state
# the pairs directly, a join of every purchase event with every order line.

_PAIRS = f"""e AS ({sql_text.typed_events_sql()}),
o AS ({sql_text.typed_orders_sql()}),
p AS (
  SELECT e.datetime, e.user_id, e.weekday, o.product_id AS order_product_id, o.revenue
  FROM e JOIN o ON e.order_id = o.order_id
  WHERE e.event_name = 'purchase' AND e.datetime IS NOT NULL AND o.revenue IS NOT NULL
)"""

WEEKLY_REVENUE_SQL = f"""
WITH {_PAIRS},
w AS (
  SELECT strftime(datetime, '%Y') AS year, strftime(datetime, '%W') AS week,
         MIN(strftime(datetime, '%m')) AS month, {sql_text.money_sum('revenue')} AS rev
  FROM p GROUP BY 1, 2
)
SELECT year, month, week, CAST(rev AS DOUBLE) AS weekly_revenue,
       CAST(SUM(rev) OVER (ORDER BY year, week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS cumulative_revenue
FROM w ORDER BY year, week
"""

REVENUE_BY_MONTH_SQL = f"""
WITH {_PAIRS},
m AS (
  SELECT strftime(datetime, '%Y') AS year, strftime(datetime, '%m') AS month,
         COUNT(*) AS purchases, {sql_text.money_sum('revenue')} AS rev
  FROM p GROUP BY 1, 2
)
SELECT year, month, purchases, CAST(rev AS DOUBLE) AS monthly_revenue,
       CAST(SUM(rev) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS cumulative_revenue
FROM m ORDER BY year, month
"""

REVENUE_BY_WEEKDAY_SQL = f"""
WITH {_PAIRS}
SELECT weekday, COUNT(*) AS purchases, CAST({sql_text.money_sum('revenue')} AS DOUBLE) AS revenue,
       CAST({sql_text.money_sum('revenue')} AS DOUBLE) / COUNT(*) AS mean_revenue
FROM p GROUP BY weekday
"""

PRODUCT_REVENUE_SQL = f"""
WITH {_PAIRS}
SELECT order_product_id AS product_id, COUNT(*) AS purchases,
       CAST({sql_text.money_sum('revenue')} AS DOUBLE) AS revenue
FROM p WHERE order_product_id IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, product_id
"""

USER_REVENUE_SQL = f"""
WITH {_PAIRS}
SELECT user_id, COUNT(*) AS purchases, CAST({sql_text.money_sum('revenue')} AS DOUBLE) AS revenue,
       MIN(datetime) AS first_purchase, MAX(datetime) AS last_purchase
FROM p WHERE user_id IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, user_id
"""

EVENTS_WITH_REVENUE_SQL = f"""
WITH e AS ({sql_text.typed_events_sql()}),
o AS ({PREPARED_ORDERS_SQL})
SELECT e.user_id, e.datetime, e.weekday, e.month, e.event_name, e.page,
       o.revenue, o.average_revenue_for_month
FROM e LEFT JOIN o ON e.order_id = o.order_id
"""
