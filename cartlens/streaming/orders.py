"""Weekly revenue while purchases and orders both keep arriving.

Purchase events and order lines are one stream. Of each batch, a log keeps how
many purchases every order has per week, and the last line of every order. The
report puts the batches together: purchases are added up, and each order has
the value of its latest line, so it does not matter which came first and no
order is too late to count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.functions.calendar import monday_week_number
from cartlens.functions.money import money_resum, money_times
from cartlens.operators.exports import usable_lines
from cartlens.operators.prepare import type_events
from cartlens.operators.revenue import order_totals, purchase_events, weekly_report
from cartlens.streaming.reports import StreamPaths, landed_events, start_updates

EXPORTS_SCHEMA = f"line_id long, exported_at timestamp_ntz, {', '.join(f'{c} string' for c in schemas.RAW_ORDER_COLUMNS)}"
LOG = "order_id long, year int, week int, month int, purchases long, line_id long, revenue double, batch_id long"


def purchases_and_lines(events: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream of the purchases among typed `events` and of usable order `lines`."""
    none = lambda kind: F.lit(None).cast(kind)
    bought = purchase_events(events).select(
        "order_id", F.year("datetime").alias("year"), monday_week_number("datetime").cast("int").alias("week"), F.month("datetime").alias("month"),
        F.lit(1).cast("long").alias("purchases"), none("long").alias("line_id"), none("double").alias("revenue"),
    )
    priced = lines.select("order_id", *[none("int").alias(c) for c in ("year", "week", "month")], none("long").alias("purchases"), "line_id", "revenue")
    return bought.unionByName(priced)


def by_order(arrived: DataFrame) -> DataFrame:
    """What one batch has of each order: its purchases per week, and its last line in a row without a week."""
    return arrived.groupBy("order_id", "year", "week").agg(
        F.min("month").alias("month"), F.sum("purchases").alias("purchases"),
        F.max("line_id").alias("line_id"), F.max_by("revenue", "line_id").alias("revenue"),
    )


def current_weeks(spark: SparkSession, log: str) -> DataFrame:
    """Exact weekly revenue as all batches so far have it; a batch that was written again counts once."""
    try:
        batches = spark.read.schema(LOG).parquet(log)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        batches = spark.createDataFrame([], LOG)
    week = ["order_id", "year", "week"]
    bought = batches.where("purchases IS NOT NULL").groupBy(*week, "batch_id").agg(F.max("month").alias("month"), F.max("purchases").alias("purchases"))
    bought = bought.groupBy(*week).agg(F.min("month").alias("month"), F.sum("purchases").alias("purchases"))
    orders = batches.where("line_id IS NOT NULL").groupBy("order_id").agg(F.max_by("revenue", "line_id").alias("revenue"))
    sold = bought.join(order_totals(orders), "order_id").select("year", "week", "month", *money_times("amount", F.col("purchases"), "revenue"))
    return sold.groupBy("year", "week").agg(F.min("month").alias("month"), *money_resum("revenue", "weekly_revenue"))


def stream_revenue_both_sides(spark: SparkSession, data_dir: str, location: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly revenue from the landed events and order exports of `data_dir`, both read as streams.

    Run again with the same `location`, it goes on where it stopped, on both sides.
    """
    paths = StreamPaths(spark, "stream_revenue_both_sides", location)
    events = landed_events(spark, data_dir, f"{schemas.EVENTS}*.parquet", max_files_per_trigger)
    exports = spark.readStream.schema(EXPORTS_SCHEMA)
    if max_files_per_trigger:
        exports = exports.option("maxFilesPerTrigger", max_files_per_trigger)
    exports = exports.parquet(f"{data_dir.rstrip('/')}/{schemas.ORDER_EXPORTS}*.parquet")
    start_updates(purchases_and_lines(type_events(events), usable_lines(exports)), paths, summary=by_order)
    return weekly_report(current_weeks(spark, paths.output))
