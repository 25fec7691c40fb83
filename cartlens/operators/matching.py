"""Finding the orders of purchases that were logged without an order id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.shoppers import epoch_seconds

WITHIN_SECONDS = 600


def purchases_without_order(events: DataFrame) -> DataFrame:
    """Distinct user_id, product_id and datetime of purchase events that lack an order id."""
    key = ["user_id", "product_id", "datetime"]
    return events.where((F.col("event_name") == "purchase") & F.col("order_id").isNull()).select(*key).dropna().distinct()


def orders_without_purchase(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Those of `orders` whose id no purchase event has."""
    known = events.where((F.col("event_name") == "purchase") & F.col("order_id").isNotNull()).select("order_id").distinct()
    return orders.join(known, "order_id", "left_anti").select("user_id", "product_id", "datetime", "order_id", "revenue")


def match_orders(purchases: DataFrame, orders: DataFrame, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """Give each purchase the order of the same user and product that is nearest in time.

    Every purchase and order is used at most once. Of all pairs at most
    `within_seconds` apart, the nearest is matched first, then the next whose
    purchase and order are both free; equal distances go to the earlier
    purchase, then to the smaller order id. Purchases without a match stay,
    with NULL order_id and revenue.

    Candidates meet by time slot, so a busy user's purchases are not paired
    with all of that user's orders. Pairs can only compete within a run of
    purchases that are close together, and each run is settled on its own.
    """
    slot = lambda: F.floor(epoch_seconds("datetime") / within_seconds)
    near = purchases.withColumn("slot", F.explode(F.sequence(slot() - 1, slot() + 1)))
    offers = orders.withColumn("slot", slot()).withColumnRenamed("datetime", "ordered_at")
    distance = F.abs(epoch_seconds("datetime") - epoch_seconds("ordered_at"))
    pairs = near.join(offers, ["user_id", "product_id", "slot"]).withColumn("distance", distance).where(F.col("distance") <= within_seconds)

    # Two purchases can want the same order only if they are at most twice the limit apart.
    in_order = Window.partitionBy("user_id", "product_id").orderBy("datetime")
    gap = epoch_seconds("datetime") - F.lag(epoch_seconds("datetime")).over(in_order)
    pairs = pairs.withColumn("starts", F.coalesce(gap > 2 * within_seconds, F.lit(True)).cast("int"))
    pairs = pairs.withColumn("run", F.sum("starts").over(in_order))
    nearest_first = F.array_sort(F.collect_list(F.struct("distance", "datetime", "order_id", "revenue")))
    runs = pairs.groupBy("user_id", "product_id", "run").agg(nearest_first.alias("pairs"))
    matched = F.aggregate(
        "pairs",
        F.slice("pairs", 1, 0),
        lambda taken, pair: F.when(
            F.exists(taken, lambda t: (t["datetime"] == pair["datetime"]) | (t["order_id"] == pair["order_id"])), taken
        ).otherwise(F.array_append(taken, pair)),
    )
    found = runs.select("user_id", "product_id", F.explode(matched).alias("pair"))
    found = found.select("user_id", "product_id", "pair.datetime", "pair.order_id", "pair.revenue")
    return purchases.join(found, ["user_id", "product_id", "datetime"], "left")
