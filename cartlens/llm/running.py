"""Running totals over groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import settle


def with_running(rows: DataFrame, key: str, part: str, order: list[str | Column], values: list[str], total: str = "sum") -> DataFrame:
    """Replace each of `values` by its total over all rows of the same key up to this one.

    `part` cuts each key into parts that fit a task and follow each other in
    `order`. `total` is `sum` or `bit_xor`.
    """
    of = lambda value: F.call_function(total, F.col(value))
    parts = rows.groupBy(key, part).agg(*[of(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # Most keys have a single part, and nothing comes before it.
    before = parts.select(key, part, *[of(v).over(earlier).alias(f"{v} before") for v in values]).where(F.col(f"{values[0]} before").isNotNull())
    so_far = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select("*", *[of(v).over(so_far).alias(f"{v} within") for v in values]).join(before, [key, part], "left")
    plus = Column.bitwiseXOR if total == "bit_xor" else Column.__add__
    both = {v: plus(F.col(f"{v} within"), F.coalesce(f"{v} before", F.lit(0))) for v in values}
    return within.select(*[both[c].alias(c) if c in both else c for c in rows.columns])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """`conversations` (conv_id, turn, role, text) to conv_id, place, role, text.

    `place` counts the turns of a conversation from 1, ordered by turn (null
    first), role and text. Null roles and texts are empty. Repeated rows count
    each; rows without conv_id belong to no conversation and are left out.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", empty("role"), empty("text"), F.lit(1).cast("long").alias("place"))
    # The first letters of texts are in the same order as the texts, and shorter to compare.
    ranged = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 50))
    ranged = settle(ranged.withColumn("part", F.spark_partition_id()), "turns-in-order")
    return with_running(ranged, "conv_id", "part", ["turn", "role", "text"], ["place"]).select("conv_id", "place", "role", "text")
