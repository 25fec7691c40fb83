"""Orders whose value is far from what is usual for their product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Revenue in exact arithmetic; what is larger than this holds is compared as double.
VALUE, LARGEST = "decimal(24,8)", 1e15


def revenue_outliers(orders: DataFrame, spread: int = 3) -> DataFrame:
    """Orders outside the quartiles of their product by more than `spread` times the distance between these.

    Quartiles are interpolated between neighbouring values and exact. Orders
    are counted per product and value first, so the values of a product that
    is in very many orders stay few when they are put in order.
    """
    priced = orders.dropna(subset=["product_id", "revenue"])
    values = priced.groupBy("product_id", "revenue").agg(F.count(F.lit(1)).alias("orders"))
    in_order = Window.partitionBy("product_id").orderBy("revenue")
    until = F.sum("orders").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    last = F.sum("orders").over(Window.partitionBy("product_id")) - 1
    values = values.select("product_id", "revenue", "orders", until.alias("until"), last.alias("last"))

    def quartile(number: int):
        """Four times a quartile: each value counts by how near it lies to the quartile's position."""
        quarter = F.col("last") * number
        place, rest = F.floor(quarter / 4), quarter % 4
        holds = lambda at: (at >= F.col("until") - F.col("orders")) & (at < F.col("until"))
        share = F.when(holds(place), 4 - rest).otherwise(0) + F.when(holds(place + 1), rest).otherwise(0)
        value = F.when(F.abs("revenue") < LARGEST, F.col("revenue")).cast(VALUE)
        exact = F.sum(F.when(share > 0, value * share.cast("decimal(1,0)"))).cast("decimal(28,8)")
        # A quartile that is itself too large makes the bounds unknown.
        return F.when(F.count_if((share > 0) & (F.abs("revenue") >= LARGEST)) == 0, exact)

    quartiles = values.groupBy("product_id").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    margin = ((F.col("q3") - F.col("q1")) * F.lit(spread).cast("decimal(4,0)")).cast("decimal(32,8)")
    bounds = quartiles.select("product_id", (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high"))
    four_times = F.when(F.abs("revenue") < LARGEST, F.col("revenue")).cast(VALUE) * F.lit(4).cast("decimal(1,0)")
    outside = F.when(F.abs("revenue") >= LARGEST, F.col("low").isNotNull()).otherwise((four_times < F.col("low")) | (four_times > F.col("high")))
    # Dividing a double by four loses nothing.
    as_bound = lambda name, bound: (F.col(bound).cast("double") / 4).alias(name)
    return priced.join(bounds, "product_id").where(outside).select(
        "order_id", "product_id", "revenue", as_bound("lower", "low"), as_bound("upper", "high")
    )
