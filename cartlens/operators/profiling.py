"""Data-profiling reports over landed and prepared tables.

Each report is a scan plus one aggregate. Several checks over one table are
fused into a single pass: failing cells are emitted as (column, value)
structs, exploded, and grouped once, instead of one scan per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.functions import sql_text
from cartlens.functions import (
    is_missing,
    parse_amount,
    parse_integer,
    parse_timestamp_lenient,
    parse_timestamp_strict,
)
from cartlens.operators.digests import rows_with_digests

RAW_EVENT_ALL_COLUMNS = schemas.RAW_EVENT_COLUMNS + schemas.LANDING_COLUMNS


def typed_value(table: str, column: str) -> Column:
    """The typed value of a landed text column, by the prepare-step rules."""
    field = {
        schemas.EVENTS: schemas.PREPARED_EVENTS_SCHEMA,
        schemas.ORDERS: schemas.PREPARED_ORDERS_SCHEMA,
    }[table][column]
    kind = field.dataType.typeName()
    if kind == "long":
        return parse_integer(column)
    if kind == "double":
        return parse_amount(column)
    if kind == "timestamp_ntz":
        return parse_timestamp_strict(column)
    return F.col(column)


def _explode_nonnull(df: DataFrame, items: list[Column], name: str = "item") -> DataFrame:
    exploded = df.select(F.explode(F.array(*items)).alias(name))
    return exploded.where(F.col(name).isNotNull()).select(f"{name}.*")


def repeated_event_rows(raw_events: DataFrame) -> DataFrame:
    """Landed event rows that occur more than once, with their number of copies.

    All eight columns must be equal, NULL equal to NULL, text compared
    exactly. Grouping every row by all of its columns would shuffle the
    whole table (long URLs included) to find a small share of copies, so
    the work is split in two: first only a 64-bit hash of each row is
    shuffled to find hashes seen more than once; then just the rows that may
    have those hashes are grouped by their full values, which also rules out
    hash collisions. Partial aggregation collapses a heavily copied row in
    both steps.
    """
    cols = list(RAW_EVENT_ALL_COLUMNS)
    hashed = raw_events.select(*cols, F.xxhash64(*cols).alias("row_hash"))
    repeated = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        rows_with_digests(hashed, "row_hash", repeated)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def null_profile(raw_events: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Missing and unusable cells per landed column of both tables.

    missing: NULL or a missing-value token (NULL only for received_at).
    unusable: present text that typing turns into NULL.
    """
    parts = []
    for table, df, columns in (
        (schemas.EVENTS, raw_events, RAW_EVENT_ALL_COLUMNS),
        (schemas.ORDERS, raw_orders, schemas.RAW_ORDER_COLUMNS),
    ):
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            if c == "received_at":
                aggs.append(F.count_if(F.col(c).isNull()).alias(f"m_{c}"))
                aggs.append(F.lit(0).cast("long").alias(f"u_{c}"))
                continue
            aggs.append(F.count_if(is_missing(c)).alias(f"m_{c}"))
            if c in ("event_name", "page", "source_file"):
                aggs.append(F.lit(0).cast("long").alias(f"u_{c}"))
            else:
                aggs.append(F.count_if(~is_missing(c) & typed_value(table, c).isNull()).alias(f"u_{c}"))
        summary = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("rows"),
                F.col(f"m_{c}").alias("missing"),
                F.col(f"u_{c}").alias("unusable"),
            )
            for c in columns
        ]
        parts.append(_explode_nonnull(summary, rows))
    return parts[0].unionByName(parts[1])


def bad_timestamp_values(raw_events: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Distinct present time texts not in the exact layout, per table, with counts.

    `lenient` says whether the text still parses under the lenient rule; it
    is evaluated once per distinct text, after grouping.
    """
    def bad(df: DataFrame, table: str) -> DataFrame:
        dt = F.col("datetime")
        return df.where(~is_missing(dt) & parse_timestamp_strict(dt).isNull()).select(
            F.lit(table).alias("table_name"), dt.alias("value")
        )

    grouped = (
        bad(raw_events, schemas.EVENTS)
        .unionByName(bad(raw_orders, schemas.ORDERS))
        .groupBy("table_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return grouped.select(
        "table_name", "value", "rows", parse_timestamp_lenient("value").isNotNull().alias("lenient")
    )


def unknown_values(raw_events: DataFrame, accepted: dict[str, tuple[str, ...]]) -> DataFrame:
    """Distinct present texts outside each column's accepted list, with counts.

    `accepted` maps a column to its allowed values (exact match). All
    columns are checked in one scan.
    """
    items = [
        F.when(
            ~is_missing(c) & ~F.col(c).isin(*allowed),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
        )
        for c, allowed in accepted.items()
        if c in raw_events.columns
    ]
    if not items:
        return raw_events.sparkSession.createDataFrame([], "column_name string, value string, rows bigint")
    return (
        _explode_nonnull(raw_events, items)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def out_of_range_values(
    tables: dict[str, DataFrame], ranges: list[tuple[str, str, float | None, float | None]]
) -> DataFrame:
    """Distinct typed values outside inclusive (min, max) bounds, with counts.

    `ranges` holds (table, column, min, max); a NULL bound is open. Values
    are typed by the prepare-step rules; NULLs are skipped.
    """
    parts = []
    for table, df in tables.items():
        items = []
        for t, c, lo, hi in ranges:
            if t != table or c not in df.columns:
                continue
            v = typed_value(t, c).cast("double")
            outside = F.lit(False)
            if lo is not None:
                outside = outside | (v < F.lit(lo))
            if hi is not None:
                outside = outside | (v > F.lit(hi))
            items.append(
                F.when(
                    v.isNotNull() & outside,
                    F.struct(
                        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), v.alias("value")
                    ),
                )
            )
        if items:
            parts.append(_explode_nonnull(df, items))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, value double, rows bigint")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def order_id_sides(prepared_events: DataFrame, prepared_orders: DataFrame) -> DataFrame:
    """Each distinct order id with where it occurs: 1 = order lines, 2 = purchase events, 3 = both.

    Both sides are reduced to distinct ids map-side and meet in a single
    aggregate, so there is one shuffle and no join.
    """
    in_orders = prepared_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", F.lit(1).alias("side")
    )
    in_events = prepared_events.where(
        (F.col("event_name") == F.lit("purchase")) & F.col("order_id").isNotNull()
    ).select("order_id", F.lit(2).alias("side"))
    return in_orders.unionByName(in_events).groupBy("order_id").agg(F.bit_or("side").alias("sides"))


def order_reconciliation(prepared_events: DataFrame, prepared_orders: DataFrame) -> DataFrame:
    """Order ids found only among order lines or only among purchase events."""
    sides = order_id_sides(prepared_events, prepared_orders)
    return sides.where(F.col("sides") != 3).select(
        "order_id",
        F.when(F.col("sides") == 1, F.lit("events")).otherwise(F.lit("orders")).alias("missing_from"),
    )


def duplicate_order_ids(prepared_orders: DataFrame) -> DataFrame:
    """Order ids held by more than one order line, with the line count."""
    return (
        prepared_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def double_counted_orders(prepared_events: DataFrame) -> DataFrame:
    """Order ids carried by more than one purchase event, with the event count."""
    return (
        prepared_events.where(
            (F.col("event_name") == F.lit("purchase")) & F.col("order_id").isNotNull()
        )
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("purchase_events"))
        .where(F.col("purchase_events") > 1)
    )


def stray_order_events(prepared_events: DataFrame, prepared_orders: DataFrame) -> DataFrame:
    """Non-purchase events carrying an order id, and whether that order exists.

    The order side is reduced to distinct ids before the join, so repeated
    order lines cannot multiply the events.
    """
    stray = prepared_events.where(
        F.col("order_id").isNotNull() & ~F.col("event_name").eqNullSafe(F.lit("purchase"))
    )
    known = (
        prepared_orders.where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("order_found", F.lit(True))
    )
    return stray.join(known, "order_id", "left").select(
        "user_id",
        "datetime",
        "event_name",
        "page",
        "product_id",
        "order_id",
        F.coalesce(F.col("order_found"), F.lit(False)).alias("order_found"),
    )


def landing_file_summary(raw_events: DataFrame) -> DataFrame:
    """Per landing file: rows, arrival window, event-time range and unusable event times."""
    ts = parse_timestamp_strict("datetime")
    return raw_events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(ts).alias("min_event_time"),
        F.max(ts).alias("max_event_time"),
        F.count_if(ts.isNull()).alias("unparsed_rows"),
    )


def late_arrivals(raw_events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per landing date: rows, rows later than the allowed lateness, rows timed after arrival.

    delay = received_at - event time, computed on zone-less times (no
    daylight-saving shifts). max_delay_seconds is the largest delay in whole
    seconds (floor), NULL when no row of the date has an event time.
    """
    ts = parse_timestamp_strict("datetime")
    delay_us = F.timestamp_diff("MICROSECOND", ts, F.col("received_at"))
    return (
        raw_events.select(F.to_date("received_at").alias("landing_date"), delay_us.alias("delay_us"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_us") > F.lit(lateness_seconds * 1_000_000)).alias("late_rows"),
            F.count_if(F.col("delay_us") < 0).alias("early_rows"),
            F.count_if(F.col("delay_us").isNull()).alias("unparsed_rows"),
            F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
        .orderBy("landing_date")
    )


# Reference SQL (DuckDB, over views named after the landed tables), used by
# the tests to check the jobs above on an independent engine.

_RAW_EVENT_LIST = ", ".join(RAW_EVENT_ALL_COLUMNS)

REPEATED_EVENT_ROWS_SQL = f"""
SELECT {_RAW_EVENT_LIST}, COUNT(*) AS copies
FROM shop_events GROUP BY ALL HAVING COUNT(*) > 1
"""


def _null_profile_part(table: str, column: str, unusable: str) -> str:
    missing = f"{column} IS NULL" if column == "received_at" else sql_text.missing(column)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, "
        f"COUNT(*) FILTER (WHERE {missing}) AS missing, {unusable} AS unusable FROM {table}"
    )


def _unusable_sql(table: str, column: str) -> str:
    typed = {
        "datetime": sql_text.strict_ts,
        "user_id": sql_text.integer,
        "product_id": sql_text.integer,
        "order_id": sql_text.integer,
        "revenue": sql_text.amount,
    }
    if column not in typed:
        return "CAST(0 AS BIGINT)"
    return f"COUNT(*) FILTER (WHERE NOT {sql_text.missing(column)} AND {typed[column](column)} IS NULL)"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [_null_profile_part(schemas.EVENTS, c, _unusable_sql(schemas.EVENTS, c)) for c in RAW_EVENT_ALL_COLUMNS]
    + [_null_profile_part(schemas.ORDERS, c, _unusable_sql(schemas.ORDERS, c)) for c in schemas.RAW_ORDER_COLUMNS]
)

BAD_TIMESTAMP_VALUES_SQL = f"""
WITH b AS (
  SELECT 'shop_events' AS table_name, datetime AS value FROM shop_events
  UNION ALL
  SELECT 'shop_orders', datetime FROM shop_orders
)
SELECT table_name, value, COUNT(*) AS rows, {sql_text.lenient_ts('value')} IS NOT NULL AS lenient
FROM b
WHERE NOT {sql_text.missing('value')} AND {sql_text.strict_ts('value')} IS NULL
GROUP BY table_name, value
"""

_EVENT_CELLS = "\n  UNION ALL\n  ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM shop_events" for c in schemas.RAW_EVENT_COLUMNS
)

UNKNOWN_VALUES_SQL = f"""
WITH r AS (
  SELECT column_name, allowed FROM quality_rules
  WHERE rule = 'accepted_values' AND table_name = 'shop_events'
),
cells AS (
  {_EVENT_CELLS}
)
SELECT c.column_name, c.value, COUNT(*) AS rows
FROM cells c JOIN r ON c.column_name = r.column_name
WHERE NOT {sql_text.missing('c.value')} AND NOT list_contains(r.allowed, c.value)
GROUP BY 1, 2
"""

_TYPED_CELLS = "\n  UNION ALL\n  ".join(
    [f"SELECT 'shop_events' AS table_name, '{c}' AS column_name, CAST({sql_text.integer(c)} AS DOUBLE) AS value FROM shop_events"
     for c in ("user_id", "product_id", "order_id")]
    + [f"SELECT 'shop_orders', '{c}', CAST({sql_text.integer(c)} AS DOUBLE) FROM shop_orders"
       for c in ("user_id", "product_id", "order_id")]
    + [f"SELECT 'shop_orders', 'revenue', {sql_text.amount('revenue')} FROM shop_orders"]
)

OUT_OF_RANGE_VALUES_SQL = f"""
WITH r AS (
  SELECT table_name, column_name, min_value, max_value FROM quality_rules
  WHERE stage = 'raw' AND rule = 'range'
),
cells AS (
  {_TYPED_CELLS}
)
SELECT c.table_name, c.column_name, c.value, COUNT(*) AS rows
FROM cells c JOIN r ON c.table_name = r.table_name AND c.column_name = r.column_name
WHERE c.value IS NOT NULL
  AND ((r.min_value IS NOT NULL AND c.value < r.min_value) OR (r.max_value IS NOT NULL AND c.value > r.max_value))
GROUP BY 1, 2, 3
"""

_TYPED = f"""e AS ({sql_text.typed_events_sql()}),
o AS ({sql_text.typed_orders_sql()})"""

STRAY_ORDER_EVENTS_SQL = f"""
WITH {_TYPED}
SELECT user_id, datetime, event_name, page, product_id, order_id,
       order_id IN (SELECT order_id FROM o WHERE order_id IS NOT NULL) AS order_found
FROM e
WHERE order_id IS NOT NULL AND event_name IS DISTINCT FROM 'purchase'
"""

ORDER_RECONCILIATION_SQL = f"""
WITH {_TYPED},
a AS (SELECT DISTINCT order_id FROM o WHERE order_id IS NOT NULL),
b AS (SELECT DISTINCT order_id FROM e WHERE event_name = 'purchase' AND order_id IS NOT NULL)
SELECT order_id, 'events' AS missing_from FROM a WHERE order_id NOT IN (SELECT order_id FROM b)
UNION ALL
SELECT order_id, 'orders' FROM b WHERE order_id NOT IN (SELECT order_id FROM a)
"""

DUPLICATE_ORDER_IDS_SQL = f"""
WITH {_TYPED}
SELECT order_id, COUNT(*) AS row_count FROM o
WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
"""

DOUBLE_COUNTED_ORDERS_SQL = f"""
WITH {_TYPED}
SELECT order_id, COUNT(*) AS purchase_events FROM e
WHERE event_name = 'purchase' AND order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) > 1
"""

LANDING_FILE_SUMMARY_SQL = f"""
WITH r AS (SELECT source_file, received_at, {sql_text.strict_ts('datetime')} AS ts FROM shop_events)
SELECT source_file, COUNT(*) AS rows, MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at, MIN(ts) AS min_event_time, MAX(ts) AS max_event_time,
       COUNT(*) FILTER (WHERE ts IS NULL) AS unparsed_rows
FROM r GROUP BY source_file
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT CAST(received_at AS DATE) AS landing_date,
         epoch_us(received_at) - epoch_us({sql_text.strict_ts('datetime')}) AS delay_us
  FROM shop_events
)
SELECT landing_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE delay_us > CAST(3600000000 AS BIGINT)) AS late_rows,
       COUNT(*) FILTER (WHERE delay_us < 0) AS early_rows,
       COUNT(*) FILTER (WHERE delay_us IS NULL) AS unparsed_rows,
       CAST(floor(MAX(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY landing_date ORDER BY landing_date
"""
