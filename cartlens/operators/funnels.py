"""Conversion funnels over prepared events.

Steps are matched by exact event name (case and spaces matter) and counted
independently: no ordering, session or time limit, so a buyer need not have
viewed and rates can exceed 100.

Distinct users per step are never counted with several COUNT(DISTINCT ...)
in one aggregate (Spark would expand every input row once per distinct
column). Instead rows are first reduced to one row per user (per group),
with map-side partial aggregation, so a scripted account with a tenth of all
events costs one row per task before the shuffle; the second aggregate then
counts users per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import STEP_RATES, pct_divided_first, pct_scaled_first
from cartlens.functions.calendar import four_digits, monday_week_number, two_digits
from cartlens.functions import sql_text
from cartlens.operators.prepare import PREPARED_EVENTS_SQL
from cartlens.schemas import FUNNEL_STEPS

# Output names: per-step distinct users and per-step event counts.
USER_COLUMNS = {s: f"{s}_users" for s in FUNNEL_STEPS}
COUNT_COLUMNS = {"view": "views", "click": "clicks", "add": "adds", "purchase": "purchases"}


def _is_step(step: str) -> Column:
    return F.col("event_name") == F.lit(step)


def _rates(columns: dict[str, str], pct) -> list[Column]:
    return [pct(F.col(columns[num]), F.col(columns[den])).alias(name) for name, num, den in STEP_RATES]


def user_step_counts(events: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (keys, user_id) with the user's event count at each step.

    Rows with a NULL user_id are kept as their own (keys, NULL) row so that
    a group exists even when none of its users is known.
    """
    return events.groupBy(*keys, "user_id").agg(
        *[F.count_if(_is_step(s)).alias(COUNT_COLUMNS[s]) for s in FUNNEL_STEPS]
    )


def _distinct_users(per_user: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    known = F.col("user_id").isNotNull()
    counts = [
        F.count_if(known & (F.col(COUNT_COLUMNS[s]) > 0)).alias(USER_COLUMNS[s]) for s in FUNNEL_STEPS
    ]
    grouped = per_user.groupBy(*keys) if keys else per_user
    return grouped.agg(*counts)


def _with_overall_rates(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.select(*keys, *USER_COLUMNS.values(), *_rates(USER_COLUMNS, pct_scaled_first))


def funnel_overall(events: DataFrame) -> DataFrame:
    """One row: distinct users at each step and the four step conversion rates.

    Rates are round(numerator * 100 / denominator, 2), NULL on a zero
    denominator. Empty input gives zero counts and NULL rates.
    """
    return funnel_overall_of(user_step_counts(events.where(F.col("user_id").isNotNull())))


def funnel_overall_of(per_user: DataFrame) -> DataFrame:
    """The report of `funnel_overall` from every known user's step counts."""
    return _with_overall_rates(_distinct_users(per_user, ()), ())


def funnel_by(events: DataFrame, keys: dict[str, Column], row_filter: Column, order: list[Column]) -> DataFrame:
    """Overall-style funnel per group; a user counts in every group where they have the step."""
    names = tuple(keys)
    grouped = events.where(row_filter).select(*[c.alias(n) for n, c in keys.items()], "user_id", "event_name")
    per_user = user_step_counts(grouped, names)
    out = _with_overall_rates(_distinct_users(per_user, names), names)
    return out.orderBy(*order) if order else out


def _period_funnel(events: DataFrame, second: str, second_number: Column) -> DataFrame:
    # Grouped on numbers; the text form is made once per group, not per event.
    dt = F.col("datetime")
    out = funnel_by(events, {"year": F.year(dt), second: second_number}, dt.isNotNull(), [])
    return out.withColumns(
        {"year": four_digits(F.col("year")), second: two_digits(F.col(second))}
    ).orderBy("year", second)


def funnel_by_week(events: DataFrame) -> DataFrame:
    """Funnel per calendar year and Monday-based week of the event time."""
    return _period_funnel(events, "week", monday_week_number("datetime"))


def funnel_by_month(events: DataFrame) -> DataFrame:
    """Funnel per calendar year and month of the event time (years not pooled)."""
    return _period_funnel(events, "month", F.month("datetime"))


def funnel_by_product(events: DataFrame) -> DataFrame:
    """Funnel per product id, most buyers first; out-of-range ids are their own groups."""
    keys = {"product_id": F.col("product_id")}
    return funnel_by(
        events,
        keys,
        F.col("product_id").isNotNull(),
        [F.col("purchase_users").desc(), F.col("product_id")],
    )


def funnel_by_user(events: DataFrame) -> DataFrame:
    """Per user: event counts at each step and rates, best view-to-purchase first.

    Repeated rows count each time. Rates are round(numerator / denominator
    * 100, 2), NULL on a zero denominator. Users whose events are all of
    unknown types still get a row of zeros.
    """
    return funnel_by_user_of(user_step_counts(events.where(F.col("user_id").isNotNull())))


def funnel_by_user_of(per_user: DataFrame) -> DataFrame:
    """The report of `funnel_by_user` from every known user's step counts."""
    return per_user.select(
        "user_id", *COUNT_COLUMNS.values(), *_rates(COUNT_COLUMNS, pct_divided_first)
    ).orderBy(F.col("view_to_purchase_pct").desc_nulls_last(), F.col("user_id"))


def approx_distinct(c: Column, lg_k: int) -> Column:
    """Approximate distinct count of non-NULL values with a DataSketches HLL sketch.

    The sketch stays exact-sized (a list of hashes) while it is small, so
    small counts come out nearly exact; its relative standard error is about
    1.04 / sqrt(2 ** lg_k) (0.8% for lg_k = 14, 0.4% for 16).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def funnel_overall_approx(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """funnel_overall with approximate distinct counts, for very large logs.

    One pass with no shuffle of user ids: every task builds four sketches
    and only the sketches are merged. With lg_k = 16 the counts stay well
    within 3% of the exact ones; a count is 0 exactly when no user has the
    step, since an empty sketch estimates 0.
    """
    counts = [
        approx_distinct(F.when(_is_step(s), F.col("user_id")), lg_k).alias(USER_COLUMNS[s])
        for s in FUNNEL_STEPS
    ]
    return _with_overall_rates(events.agg(*counts), ())


# Reference SQL (DuckDB, over views named after the landed tables), used by
# the tests to check the jobs above on an independent engine.

_EVENTS = f"e AS ({PREPARED_EVENTS_SQL})"
_STEP_USERS = ",\n       ".join(
    f"COUNT(DISTINCT CASE WHEN event_name = '{s}' THEN user_id END) AS {s}_users" for s in FUNNEL_STEPS
)
_STEP_COUNTS = ",\n       ".join(
    f"COUNT(*) FILTER (WHERE event_name = '{s}') AS {COUNT_COLUMNS[s]}" for s in FUNNEL_STEPS
)
_USER_RATES = ",\n       ".join(
    f"{sql_text.pct_scaled_first(n + '_users', d + '_users')} AS {name}" for name, n, d in STEP_RATES
)
_COUNT_RATES = ",\n       ".join(
    f"{sql_text.pct_divided_first(COUNT_COLUMNS[n], COUNT_COLUMNS[d])} AS {name}" for name, n, d in STEP_RATES
)
_USERS = "view_users, click_users, add_users, purchase_users"

FUNNEL_OVERALL_SQL = f"""
WITH {_EVENTS},
s AS (SELECT {_STEP_USERS} FROM e)
SELECT {_USERS},
       {_USER_RATES}
FROM s
"""

FUNNEL_BY_USER_SQL = f"""
WITH {_EVENTS},
c AS (SELECT user_id, {_STEP_COUNTS} FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, views, clicks, adds, purchases,
       {_COUNT_RATES}
FROM c
ORDER BY view_to_purchase_pct DESC NULLS LAST, user_id
"""


def _grouped_funnel_sql(keys: dict[str, str], where: str, order: str) -> str:
    key_list = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    names = ", ".join(keys)
    return f"""
WITH {_EVENTS},
s AS (SELECT {key_list}, {_STEP_USERS} FROM e WHERE {where} GROUP BY ALL)
SELECT {names}, {_USERS},
       {_USER_RATES}
FROM s
ORDER BY {order}
"""


FUNNEL_BY_WEEK_SQL = _grouped_funnel_sql(
    {"year": "strftime(datetime, '%Y')", "week": "strftime(datetime, '%W')"},
    "datetime IS NOT NULL",
    "year, week",
)
FUNNEL_BY_MONTH_SQL = _grouped_funnel_sql(
    {"year": "strftime(datetime, '%Y')", "month": "strftime(datetime, '%m')"},
    "datetime IS NOT NULL",
    "year, month",
)
FUNNEL_BY_PRODUCT_SQL = _grouped_funnel_sql(
    {"product_id": "product_id"}, "product_id IS NOT NULL", "purchase_users DESC, product_id"
)
