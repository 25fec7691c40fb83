"""The typing rules as DuckDB SQL text.

Each report that SQL can state exactly carries a reference query (a
module-level ``*_SQL`` constant beside its code) written for DuckDB over
views named after the landed tables. The tests run those queries on an
independent engine and compare them with the Spark jobs. The helpers here
spell the shared typing rules in DuckDB's dialect; they are deliberately a
second, separate formulation (decimal casts, strptime) of what
`cartlens.functions.parsing` does with Spark expressions.
"""

from __future__ import annotations

from cartlens.functions.parsing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STRICT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_LENIENT = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?)?"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def present(c: str) -> str:
    return f"(CASE WHEN NOT {missing(c)} THEN {c} END)"


def trimmed(c: str) -> str:
    return f"regexp_replace({present(c)}, '^\\s+|\\s+$', '', 'g')"


def integer(c: str) -> str:
    t = trimmed(c)
    d = f"TRY_CAST({t} AS DECIMAL(38,10))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND {d} = floor({d}) "
        f"THEN TRY_CAST({d} AS BIGINT) END)"
    )


def amount(c: str) -> str:
    t = trimmed(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def strict_ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_STRICT}') AND substr({c}, 1, 4) <> '0000' "
        f"THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') END)"
    )


def lenient_ts(c: str) -> str:
    t = trimmed(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_LENIENT}') AND substr({t}, 1, 4) <> '0000' "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END)"
    )


def typed_events_sql(source: str = "shop_events", landing: bool = False) -> str:
    """SELECT of the prepared event columns over a landed events relation."""
    extra = ", source_file, received_at" if landing else ""
    return f"""SELECT datetime, user_id, event_name, page, product_id, order_id,
       CAST(month(datetime) AS INTEGER) AS month, dayname(datetime) AS weekday{extra}
FROM (
  SELECT {strict_ts('datetime')} AS datetime,
         {integer('user_id')} AS user_id,
         {present('event_name')} AS event_name,
         {present('page')} AS page,
         {integer('product_id')} AS product_id,
         {integer('order_id')} AS order_id{extra}
  FROM {source}
)"""


def typed_orders_sql(source: str = "shop_orders") -> str:
    """SELECT of the typed order columns (no monthly mean) over a landed orders relation."""
    return f"""SELECT datetime, user_id, product_id, order_id, revenue,
       CAST(month(datetime) AS INTEGER) AS month, dayname(datetime) AS weekday
FROM (
  SELECT {strict_ts('datetime')} AS datetime,
         {integer('user_id')} AS user_id,
         {integer('product_id')} AS product_id,
         {integer('order_id')} AS order_id,
         {amount('revenue')} AS revenue
  FROM {source}
)"""


# Exact money in DuckDB: sums over DECIMAL(38,8), results as DOUBLE.
def money_sum(c: str) -> str:
    return f"SUM(CAST({c} AS DECIMAL(38,8)))"


def pct_scaled_first(n: str, d: str) -> str:
    return f"round(CAST({n} AS DOUBLE) * 100 / NULLIF(CAST({d} AS DOUBLE), 0), 2)"


def pct_divided_first(n: str, d: str) -> str:
    return f"round(CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0) * 100, 2)"
