"""What single shoppers do over time: visits, open carts, returns, and where purchases start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.money import money_resum, money_times, money_value
from cartlens.operators.revenue import order_totals, purchase_events
from cartlens.schemas import FUNNEL_STEPS

SESSION_GAP_SECONDS = 1800


def epoch_seconds(column: str) -> Column:
    """Seconds since 1970 of a time without zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))


def _joined_visits(parts: DataFrame, gap_seconds: int, *within: str) -> DataFrame:
    """`parts` of visits with equal columns `within`, joined where the next begins at most `gap_seconds` after one's end."""
    in_order = Window.partitionBy(*within).orderBy("session_start")
    gap = epoch_seconds("session_start") - F.lag(epoch_seconds("session_end")).over(in_order)
    starts = F.coalesce(gap > gap_seconds, F.lit(True)).cast("int")
    numbered = parts.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order))
    return (
        numbered.groupBy(*within, "visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in ("events", *[f"{step}s" for step in FUNNEL_STEPS])],
        )
        .drop("visit")
    )


def visits_by_day(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits as in `user_sessions`, but cut at midnight, with their `day`."""
    timed = events.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
    counts = [F.count_if(F.col("event_name") == step).alias(f"{step}s") for step in FUNNEL_STEPS]
    moments = timed.groupBy("user_id", "datetime").agg(F.count(F.lit(1)).alias("events"), *counts)
    moments = moments.withColumnRenamed("datetime", "session_start").withColumn("session_end", F.col("session_start"))
    return _joined_visits(moments.withColumn("day", F.col("session_start").cast("date")), gap_seconds, "user_id", "day")


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits: runs of one user's events, each at most `gap_seconds` after the one before.

    Events are first counted per user and second and put in order day by day,
    so that no task has to hold all events of a busy account.
    """
    return _joined_visits(visits_by_day(events, gap_seconds), gap_seconds, "user_id")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that a user put in the cart after buying them last, or without ever buying them."""
    key = ["user_id", "product_id"]
    used = events.where(F.col("event_name").isin("add", "purchase")).dropna(subset=[*key, "datetime"])
    moments = used.groupBy(*key, "datetime").agg(
        F.count_if(F.col("event_name") == "add").alias("adds"), F.count_if(F.col("event_name") == "purchase").alias("bought")
    )
    bought = F.max(F.when(F.col("bought") > 0, F.col("datetime"))).over(Window.partitionBy(*key))
    open_adds = moments.withColumn("last_bought", bought).where(
        (F.col("adds") > 0) & (F.col("last_bought").isNull() | (F.col("datetime") > F.col("last_bought")))
    )
    return open_adds.groupBy(*key).agg(
        F.sum("adds").alias("adds"), F.min("datetime").alias("first_added"), F.max("datetime").alias("last_added")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Active users by the month of their first event and the months since."""
    month = F.trunc(F.col("datetime").cast("date"), "month")
    active = events.dropna(subset=["user_id", "datetime"]).select("user_id", month.alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # The first month of a cohort has all of its users.
    cohort = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    counts = counts.withColumn("cohort_users", cohort)
    rate = F.round(F.col("active_users").cast("double") * 100 / F.col("cohort_users"), 2)
    return counts.select("cohort_month", "months_later", "cohort_users", "active_users", rate.alias("retention_pct")).orderBy(
        "cohort_month", "months_later"
    )


def revenue_by_source_page(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Purchases and revenue by the page where the buyer last added the product.

    Adds and purchases of a user and product are put in one order, and each
    purchase takes the page of the last add before it.
    """
    key = ["user_id", "product_id", "datetime"]
    bought = purchase_events(events).groupBy("order_id", *key).agg(F.count(F.lit(1)).alias("events"))
    bought = bought.join(order_totals(orders), "order_id").select(
        *key, (F.col("events") * F.col("lines")).alias("purchases"), *money_times("amount", F.col("events"), "revenue")
    )
    bought = bought.groupBy(*key).agg(F.sum("purchases").alias("purchases"), *money_resum("revenue", "revenue"))
    named = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    adds = events.where((F.col("event_name") == "add") & named).dropna(subset=["page", "datetime"])
    adds = adds.groupBy(*key).agg(F.min("page").alias("page"))
    moments = bought.where(named).join(adds, key, "full")
    last = Window.partitionBy("user_id", "product_id").orderBy("datetime")
    credited = moments.withColumn("source_page", F.last("page", ignorenulls=True).over(last)).where("purchases IS NOT NULL")
    others = bought.where(~named).withColumn("source_page", F.lit(None).cast("string"))
    columns = ["source_page", "purchases", "revenue", "revenue_huge"]
    return (
        credited.select(columns)
        .unionByName(others.select(columns))
        .groupBy("source_page")
        .agg(F.sum("purchases").alias("purchases"), *money_resum("revenue", "revenue"))
        .select("source_page", "purchases", money_value("revenue"))
    )
