"""Jobs that look into orders and shoppers beyond the regular reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import audiences, changes, forecast, matching, outliers, paths, recommendations, revenue
from cartlens.plans import jobs
from cartlens.plans.clean import staying_orders
from cartlens.sources.publish import Publication

DAILY_SKETCHES = "daily_step_sketches"
ROW_CHANGES = "events_with_revenue_changes"
PURCHASE_MODEL, PURCHASE_CHANCES, FORECAST_QUALITY = "purchase_model", "purchase_chances", "purchase_forecast_quality"


def order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely order of every purchase that was logged without an order id."""
    events = jobs.named_events(spark, data_dir, "purchase")
    orders = matching.orders_without_purchase(events, staying_orders(spark, data_dir))
    return matching.match_orders(matching.purchases_without_order(events), orders)


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose value is far from what is usual for their product."""
    return outliers.revenue_outliers(staying_orders(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Users who did one step but not another, per month and in all.

    The events are read once, into published daily sketches. Sizes for any
    other period follow from these, with `audiences.audience_overlap`.
    """
    pub = Publication(spark, root)
    try:
        pub.write(DAILY_SKETCHES, audiences.daily_step_sketches(jobs.prepared_events(spark, data_dir)))
        pub.commit()
    finally:
        pub.abandon()
    return audiences.audience_overlap(pub.read(DAILY_SKETCHES))


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Products for each shopper's recommendations page, best first."""
    interests = recommendations.user_interests(jobs.named_events(spark, data_dir, *recommendations.INTEREST))
    return recommendations.product_recommendations(interests, recommendations.product_similarity(interests), n)


def page_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchases that the shop would lose without each page."""
    return paths.page_influence(paths.page_moves(jobs.prepared_events(spark, data_dir)))


def purchase_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2025, 2, 1),
                      root: str | None = None) -> DataFrame:
    """Each shopper's chance to buy in the four weeks from `cutoff`, and whether they did.

    The model and the reached quality are published next to the chances. To
    score later events, apply the published model to `forecast.user_levels`.
    """
    pub = Publication(spark, root)
    try:
        days = pub.stage("active_days", forecast.active_days(jobs.prepared_events(spark, data_dir), cutoff))
        pub.write(PURCHASE_MODEL, forecast.learn(days))
        pub.write(PURCHASE_CHANCES, forecast.purchase_chances(forecast.user_levels(days), pub.read(PURCHASE_MODEL)))
        pub.write(FORECAST_QUALITY, forecast.forecast_quality(pub.read(PURCHASE_CHANCES)))
        pub.commit()
    finally:
        pub.abandon()
    return pub.read(PURCHASE_CHANCES)


def run_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows of the revenue table that change when orders come from the daily exports instead of the order export."""
    events, mean = jobs.prepared_events(spark, data_dir), F.lit(None).cast("double")
    versions = {"before": staying_orders(spark, data_dir), "after": jobs.latest_orders(spark, data_dir)}
    pub = Publication(spark, root)
    try:
        for name, orders in versions.items():
            rows = revenue.events_with_revenue(events, orders.withColumn("average_revenue_for_month", mean))
            versions[name] = pub.stage(name, rows.drop("average_revenue_for_month"))
        pub.write(ROW_CHANGES, changes.changed_rows(**versions))
        pub.commit()
    finally:
        pub.abandon()
    return pub.read(ROW_CHANGES)
