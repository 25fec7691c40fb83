"""One job per report: read the landed tables of a data folder, return a DataFrame.

Each function takes a session and the folder holding ``shop_events.parquet``,
``shop_orders.parquet`` and ``quality_rules.parquet``. Reports type the
landed text on the fly: typing is a projection, so Catalyst reads only the
columns a report needs and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.operators import exports, funnels, prepare, profiling, quality, revenue, shoppers, traffic
from cartlens.sources import tables


def prepared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of a data folder (lazy; nothing is written)."""
    return prepare.prepare_events(tables.raw_events(spark, data_dir))


def prepared_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders with monthly means (lazy; nothing is written)."""
    return prepare.prepare_orders(tables.raw_orders(spark, data_dir))


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders without the monthly mean, for reports that do not read it."""
    return prepare.type_orders(tables.raw_orders(spark, data_dir))


def named_events(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Prepared events with one of `names`; the scan skips the others, as names are kept as they landed."""
    return prepare.prepare_events(tables.raw_events(spark, data_dir).where(F.col("event_name").isin(*names)))


# Funnels


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users at each funnel step, with step conversion percentages."""
    return funnels.funnel_overall(prepared_events(spark, data_dir))


def funnel_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user step counts and rates, best view-to-purchase rate first."""
    return funnels.funnel_by_user(prepared_events(spark, data_dir))


def funnel_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per calendar year and Monday-based week."""
    return funnels.funnel_by_week(prepared_events(spark, data_dir))


def funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per calendar year and month."""
    return funnels.funnel_by_month(prepared_events(spark, data_dir))


def funnel_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per product id, most buyers first."""
    return funnels.funnel_by_product(prepared_events(spark, data_dir))


def funnel_overall_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall funnel from approximate (HLL sketch) distinct counts."""
    return funnels.funnel_overall_approx(prepared_events(spark, data_dir))


# Revenue


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched purchase revenue per year and Monday-based week, with a running total."""
    return revenue.weekly_revenue(named_events(spark, data_dir, "purchase"), typed_orders(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched purchase revenue per year and month, with a running total."""
    return revenue.revenue_by_month(named_events(spark, data_dir, "purchase"), typed_orders(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched purchases and revenue per day of the week."""
    return revenue.revenue_by_weekday(named_events(spark, data_dir, "purchase"), typed_orders(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched purchases and revenue per product, highest revenue first."""
    return revenue.product_revenue(named_events(spark, data_dir, "purchase"), typed_orders(spark, data_dir))


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched purchases, revenue and first/last purchase per buyer."""
    return revenue.user_revenue(named_events(spark, data_dir, "purchase"), typed_orders(spark, data_dir))


def monthly_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order revenue per month number, years pooled."""
    return prepare.monthly_mean_revenue(typed_orders(spark, data_dir))


# Traffic


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """View events per page, most viewed first."""
    return traffic.page_views(named_events(spark, data_dir, "view"))


def page_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact views and approximate distinct viewers per page."""
    return traffic.page_visitors_approx(named_events(spark, data_dir, "view"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct active users per calendar day."""
    return traffic.daily_active_users(prepared_events(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximate distinct active users per calendar day."""
    return traffic.daily_active_users_approx(prepared_events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and exact distinct active users per Monday-based week."""
    return traffic.weekly_active_users(prepared_events(spark, data_dir))


def weekly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximate distinct active users per week, from daily sketches."""
    return traffic.weekly_active_users_approx(prepared_events(spark, data_dir))


def events_by_page_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users for every recorded (page, event_name)."""
    return traffic.events_by_page_and_type(prepared_events(spark, data_dir))


def traffic_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step event counts and distinct users per day of the week."""
    return traffic.traffic_by_weekday(prepared_events(spark, data_dir))


# Shoppers


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every shopper, split at breaks of over 30 minutes."""
    return shoppers.user_sessions(prepared_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products put in the cart and not bought since."""
    return shoppers.abandoned_carts(named_events(spark, data_dir, "add", "purchase"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who come back, by month of first visit and months since."""
    return shoppers.retention_cohorts(prepared_events(spark, data_dir))


def revenue_by_source_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the page where the buyer last added the product."""
    return shoppers.revenue_by_source_page(named_events(spark, data_dir, "add", "purchase"), typed_orders(spark, data_dir))


# Profiling


def repeated_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed event rows delivered more than once, with their number of copies."""
    return profiling.repeated_event_rows(tables.raw_events(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unusable cells per landed column of events and orders."""
    return profiling.null_profile(tables.raw_events(spark, data_dir), tables.raw_orders(spark, data_dir))


def bad_timestamp_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct time texts not in the exact layout, and whether they parse leniently."""
    return profiling.bad_timestamp_values(tables.raw_events(spark, data_dir), tables.raw_orders(spark, data_dir))


def unknown_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event names and pages outside the accepted lists, with counts."""
    rules = quality.select_rules(load_rules(spark, data_dir), table=schemas.EVENTS, kinds=("accepted_values",))
    accepted: dict[str, tuple[str, ...]] = {}
    for r in rules:
        accepted.setdefault(r.column_name, r.allowed or ())
    return profiling.unknown_values(tables.raw_events(spark, data_dir), accepted)


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed ids and revenues outside the advisory ranges, with counts."""
    rules = quality.select_rules(load_rules(spark, data_dir), stage="raw", kinds=("range",))
    ranges = [(r.table_name, r.column_name, r.min_value, r.max_value) for r in rules]
    frames = {schemas.EVENTS: tables.raw_events(spark, data_dir), schemas.ORDERS: tables.raw_orders(spark, data_dir)}
    return profiling.out_of_range_values(frames, ranges)


def stray_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-purchase events carrying an order id, and whether the order exists."""
    return profiling.stray_order_events(prepared_events(spark, data_dir), typed_orders(spark, data_dir))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids found only among order lines or only among purchase events."""
    return profiling.order_reconciliation(prepared_events(spark, data_dir), typed_orders(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one order line."""
    return profiling.duplicate_order_ids(typed_orders(spark, data_dir))


def double_counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids logged by more than one purchase event."""
    return profiling.double_counted_orders(prepared_events(spark, data_dir))


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, arrival window and event-time range."""
    return profiling.landing_file_summary(tables.raw_events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per landing date: rows, late rows, rows timed after arrival, longest delay."""
    return profiling.late_arrivals(tables.raw_events(spark, data_dir), lateness_seconds)


def frequent_searches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """What shoppers search for most."""
    return traffic.frequent_searches(prepared_events(spark, data_dir), k)


# Daily order exports


def exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines of all daily order exports."""
    return exports.usable_lines(tables.read_table(spark, data_dir, schemas.ORDER_EXPORTS))


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported order as its last usable line has it."""
    return exports.latest_orders(exported_lines(spark, data_dir))


def revenue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each daily export added in new orders and changed in earlier ones."""
    return exports.revenue_corrections(exported_lines(spark, data_dir)).orderBy("exported_at")


# Rules and gates


def load_rules(spark: SparkSession, data_dir: str) -> list[quality.Rule]:
    """The rule set of a data folder (a small configuration table)."""
    return quality.rules_from_frame(tables.read_table(spark, data_dir, schemas.RULES))


def landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Landed events and orders with the columns that they have; the rules report absent ones."""
    columns = {schemas.EVENTS: schemas.RAW_EVENT_COLUMNS, schemas.ORDERS: schemas.RAW_ORDER_COLUMNS}
    return {name: tables.landed_text(spark, data_dir, name, own) for name, own in columns.items()}


def raw_gate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking landed-table rules as finding rows (lazy; does not raise)."""
    rules = quality.select_rules(load_rules(spark, data_dir), stage="raw", blocking=True)
    return quality.ordered(quality.landed_findings(landed_tables(spark, data_dir), rules))


def raw_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking checks on the landed tables, one row per rule.

    Returns the rows; `enforce_raw_gate` is the step that stops a run.
    """
    return raw_gate_findings(spark, data_dir)


def enforce_raw_gate(spark: SparkSession, data_dir: str) -> list:
    """Evaluate the raw gate and raise GateFailed (carrying the rows) if a rule fails."""
    rows = raw_gate_findings(spark, data_dir).collect()
    quality.enforce("raw", rows)
    return rows


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisory rules on the landed tables, one row per rule; never stops the run."""
    rules = quality.select_rules(load_rules(spark, data_dir), stage="raw", blocking=False)
    return quality.ordered(quality.landed_findings(landed_tables(spark, data_dir), rules))


def prepared_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking checks on the prepared tables: non-empty and derived columns present."""
    rules = quality.select_rules(load_rules(spark, data_dir), stage="prepared")
    prepared = {schemas.EVENTS: prepared_events(spark, data_dir), schemas.ORDERS: prepared_orders(spark, data_dir)}
    frames = [
        quality.table_findings(df, [r for r in rules if r.table_name == t], typed=True)
        for t, df in prepared.items()
        if any(r.table_name == t for r in rules)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return quality.ordered(out)


def enforce_prepared_check(spark: SparkSession, data_dir: str) -> list:
    """Evaluate the prepared tables' checks and raise GateFailed (carrying the rows) if a rule fails."""
    rows = prepared_check(spark, data_dir).collect()
    quality.enforce("prepared", rows)
    return rows


# Reference SQL (DuckDB, over views named after the landed tables): the
# prepared-table checks, driven by the rule table like the job above. The
# prepared tables keep every landed row, so their row counts are the landed
# ones, and their columns are the prepared layouts.
_PREPARED_COLUMNS = {
    schemas.EVENTS: schemas.PREPARED_EVENTS_SCHEMA.fieldNames(),
    schemas.ORDERS: schemas.PREPARED_ORDERS_SCHEMA.fieldNames(),
}
PREPARED_CHECK_SQL = f"""
WITH r AS (SELECT * FROM quality_rules WHERE stage = 'prepared'),
v AS (
  SELECT r.rule_id, r.table_name, r.rule, r.column_name,
         CASE WHEN r.blocking THEN 'blocking' ELSE 'advisory' END AS severity,
         CAST(CASE r.rule
           WHEN 'non_empty' THEN CASE WHEN (CASE r.table_name
               WHEN 'shop_events' THEN (SELECT COUNT(*) FROM shop_events)
               ELSE (SELECT COUNT(*) FROM shop_orders) END) = 0 THEN 1 ELSE 0 END
           WHEN 'required_columns' THEN len(list_filter(r.allowed, lambda c: NOT list_contains(
               CASE r.table_name
                 WHEN 'shop_events' THEN {list(_PREPARED_COLUMNS[schemas.EVENTS])}
                 ELSE {list(_PREPARED_COLUMNS[schemas.ORDERS])} END, c)))
         END AS BIGINT) AS violations
  FROM r
)
SELECT table_name, rule, column_name, severity, violations, violations = 0 AS passed
FROM v ORDER BY rule_id
"""
