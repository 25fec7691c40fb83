"""The batch job that sets unusable rows aside instead of stopping at them.

Rows that cannot be loaded go to quarantine tables with the first reason.
Of several accepted lines for one order, one stays and the others are kept
as superseded lines. Everything is published by one commit after the rules
for stored tables have passed, so a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.functions import sql_text
from cartlens.functions.money import exact_total
from cartlens.operators import funnels, prepare, quality, quarantine, revenue, traffic
from cartlens.plans import batch, jobs
from cartlens.sources import tables
from cartlens.sources.publish import Publication

EVENTS, EVENTS_QUARANTINE = "events", "events_quarantine"
ORDERS, ORDERS_QUARANTINE, ORDERS_SUPERSEDED = "orders", "orders_quarantine", "orders_superseded"


def staying_lines(lines: DataFrame) -> DataFrame:
    """One of the typed order `lines` per order id: the latest, then the lowest revenue, user and product.

    `line` numbers the rows and settles ties between copies. Values are
    reduced before the shuffle, so an order with very many lines is no burden.
    """
    rank = F.struct("datetime", -F.col("revenue"), *[F.bitwise_not(c) for c in ("user_id", "product_id", "line")])
    best = lines.groupBy("order_id").agg(F.max_by(F.struct(*lines.columns), rank).alias("best"))
    return best.select("best.*")


def staying_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines of `data_dir` that the job keeps, one per order id (lazy; nothing is written)."""
    accepted, _ = quarantine.split_order_lines(tables.raw_orders(spark, data_dir))
    # Only copies share all other values, and it does not matter which of them stays.
    return staying_lines(accepted.withColumn("line", F.lit(0))).drop("line")


def publish_clean(spark: SparkSession, raw_events: DataFrame, raw_orders: DataFrame, rules: list[quality.Rule],
                  root: str | None = None) -> Publication:
    """Split, load and report landed events and orders; returns the committed run.

    Raises GateFailed, and leaves what was published before, if any of the
    `rules` for stored tables does not hold.
    """
    pub = Publication(spark, root)
    total = {"revenue": F.coalesce(exact_total("revenue"), F.lit(0.0))}
    try:
        accepted, held = quarantine.split_events(raw_events)
        pub.write(EVENTS, accepted)
        pub.write(EVENTS_QUARANTINE, held)

        accepted, held = quarantine.split_order_lines(raw_orders)
        pub.write(ORDERS_QUARANTINE, held)
        # Row numbers are only fixed once they are written.
        lines = pub.stage("order_lines", accepted.withColumn("line", F.monotonically_increasing_id()))
        staying = pub.stage("staying_order_lines", staying_lines(lines))
        pub.write(ORDERS, prepare.with_monthly_mean(staying), metrics=total)
        pub.write(ORDERS_SUPERSEDED, lines.join(staying.select("line"), "line", "left_anti").drop("line"))

        events, orders = pub.read(EVENTS), pub.read(ORDERS)
        rows = {name: w.metrics["rows"] for name, w in pub.written.items()}
        expected = {
            schemas.EVENTS: raw_events.count() - rows[EVENTS_QUARANTINE],
            schemas.ORDERS: raw_orders.count() - rows[ORDERS_QUARANTINE] - rows[ORDERS_SUPERSEDED],
        }
        findings = batch.stored_findings({schemas.EVENTS: events, schemas.ORDERS: orders}, expected, rules)
        if not all(r.passed for r in findings):
            raise quality.GateFailed("stored", findings)

        pub.write(batch.EVENTS_WITH_REVENUE_CSV, revenue.events_with_revenue(events, orders), fmt="csv", metrics=total)
        for name, report in batch.build_reports(events, orders).items():
            weekly = {"revenue": F.coalesce(exact_total("weekly_revenue"), F.lit(0.0))}
            pub.write(name, report, metrics=weekly if name == "weekly_revenue" else None)
        pub.commit()
    finally:
        pub.abandon()
    return pub


def clean_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the job on the landed tables of `data_dir`; rows and revenue of every published dataset."""
    rules = quality.select_rules(jobs.load_rules(spark, data_dir), stage="stored")
    pub = publish_clean(spark, tables.raw_events(spark, data_dir), tables.raw_orders(spark, data_dir), rules, root)
    found = [(name, w.metrics["rows"], w.metrics.get("revenue")) for name, w in pub.written.items()]
    return spark.createDataFrame(found, "dataset string, rows bigint, revenue double")


def clean_run_from_csv(spark: SparkSession, events_csv: str, orders_csv: str, rules: list[quality.Rule],
                       root: str | None = None) -> DataFrame:
    """Run the job on landed CSV files; every accepted event with its order's revenue.

    The files are parsed once, into tables that the run removes at its end.
    """
    landing = Publication(spark, root)
    try:
        events = landing.stage("landed_events", tables.raw_events_from_csv(spark, events_csv))
        orders = landing.stage("landed_orders", tables.raw_orders_from_csv(spark, orders_csv))
        pub = publish_clean(spark, events, orders, rules, root)
    finally:
        landing.abandon()
    return revenue.events_with_revenue(pub.read(EVENTS), pub.read(ORDERS))


# Reference SQL (DuckDB, over views named after the landed tables). The rows
# that the job keeps take the place of the landed tables, and the reference
# SQL of each report runs on them.

_KEPT_SQL = f"""
WITH landed_lines AS (
  SELECT *, {quarantine.ORDER_REASON_SQL} AS reason, {sql_text.integer('order_id')} AS typed_order
  FROM main.shop_orders
),
placed_lines AS (
  SELECT *, row_number() OVER (PARTITION BY typed_order ORDER BY {sql_text.strict_ts('datetime')} DESC,
    {sql_text.amount('revenue')}, {sql_text.integer('user_id')}, {sql_text.integer('product_id')}) AS place
  FROM landed_lines WHERE reason IS NULL
),
shop_orders AS (SELECT datetime, user_id, product_id, order_id, revenue FROM placed_lines WHERE place = 1),
shop_events AS (SELECT * FROM main.shop_events WHERE {quarantine.EVENT_REASON_SQL} IS NULL)
"""

CLEAN_EVENTS_WITH_REVENUE_SQL = f"{_KEPT_SQL} SELECT * FROM ({revenue.EVENTS_WITH_REVENUE_SQL})"

CLEAN_RUN_SQL = f"""{_KEPT_SQL}
SELECT 'events' AS dataset, COUNT(*) AS rows, CAST(NULL AS DOUBLE) AS revenue FROM shop_events
UNION ALL SELECT 'events_quarantine', COUNT(*), NULL FROM main.shop_events WHERE {quarantine.EVENT_REASON_SQL} IS NOT NULL
UNION ALL SELECT 'orders', COUNT(*), COALESCE(SUM({sql_text.amount('revenue')}), 0) FROM shop_orders
UNION ALL SELECT 'orders_quarantine', COUNT(*), NULL FROM landed_lines WHERE reason IS NOT NULL
UNION ALL SELECT 'orders_superseded', COUNT(*), NULL FROM placed_lines WHERE place > 1
UNION ALL SELECT 'events_with_revenue', COUNT(*), COALESCE(SUM(revenue), 0) FROM ({revenue.EVENTS_WITH_REVENUE_SQL})
UNION ALL SELECT 'funnel_overall', COUNT(*), NULL FROM ({funnels.FUNNEL_OVERALL_SQL})
UNION ALL SELECT 'funnel_by_user', COUNT(*), NULL FROM ({funnels.FUNNEL_BY_USER_SQL})
UNION ALL SELECT 'weekly_revenue', COUNT(*), COALESCE(SUM(weekly_revenue), 0) FROM ({revenue.WEEKLY_REVENUE_SQL})
UNION ALL SELECT 'page_views', COUNT(*), NULL FROM ({traffic.PAGE_VIEWS_SQL})
"""
