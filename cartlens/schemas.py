"""Table layouts of the landed, prepared and stored tables.

Raw tables hold landed CSV text: every data column is a string, bound by
name. Prepared tables are the typed form the reports read.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENTS = "shop_events"
ORDERS = "shop_orders"
ORDER_EXPORTS = "shop_order_exports"
RULES = "quality_rules"

# Columns every landed events file must carry (plus landing metadata).
RAW_EVENT_COLUMNS = ("datetime", "user_id", "event_name", "page", "product_id", "order_id")
RAW_ORDER_COLUMNS = ("datetime", "user_id", "product_id", "order_id", "revenue")
LANDING_COLUMNS = ("source_file", "received_at")

RAW_EVENTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_EVENT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
RAW_ORDERS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_ORDER_COLUMNS])

PREPARED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
    ]
)
PREPARED_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("average_revenue_for_month", T.DoubleType()),
    ]
)

# Columns that may not be NULL once loaded into the stored tables.
STORED_REQUIRED = {
    EVENTS: ("datetime", "user_id", "event_name", "page", "month", "weekday"),
    ORDERS: tuple(f.name for f in PREPARED_ORDERS_SCHEMA.fields),
}

# The shop's funnel steps, in funnel order. Accepted names, pages and
# advisory ranges are not fixed here: they come from the rule table.
FUNNEL_STEPS = ("view", "click", "add", "purchase")

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("allowed", T.ArrayType(T.StringType())),
        T.StructField("when_column", T.StringType()),
        T.StructField("when_value", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("blocking", T.BooleanType()),
    ]
)

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
STAGED_FINDINGS_SCHEMA = T.StructType(
    [T.StructField("stage", T.StringType())] + list(FINDINGS_SCHEMA.fields)
)
