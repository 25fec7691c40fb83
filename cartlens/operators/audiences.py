"""Audience sizes from mergeable summaries: how many users did one step but not another.

A theta sketch keeps a small sample of the users who did a step. Sketches of
days can be joined to any period, and subtracted from each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.schemas import FUNNEL_STEPS

# Sketches keep up to 2**15 users each. The error is about 0.6% of the users of both steps; it is exact below that.
SKETCH_SIZE = 15


def daily_step_sketches(events: DataFrame) -> DataFrame:
    """One sketch of users for each day and funnel step: day, step, sketch."""
    steps = events.where(F.col("event_name").isin(*FUNNEL_STEPS)).dropna(subset=["user_id", "datetime"])
    day = F.col("datetime").cast("date").alias("day")
    return steps.groupBy(day, F.col("event_name").alias("step")).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("sketch"))


def audience_overlap(daily: DataFrame) -> DataFrame:
    """Users who did one step and not another, per calendar month and (month NULL) in all: month, did, did_not, users."""
    month = F.trunc("day", "month").cast("date")
    merged = F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch")
    months = daily.groupBy(month.alias("month"), "step").agg(merged)
    # The whole is joined from months, of which there are few.
    periods = months.unionByName(months.groupBy("step").agg(merged).withColumn("month", F.lit(None).cast("date")))
    sketch = lambda step: F.max(F.when(F.col("step") == step, F.col("sketch"))).alias(step)
    wide = periods.groupBy("month").agg(*[sketch(step) for step in FUNNEL_STEPS])

    def users(did: str, did_not: str):
        # A step that nobody did in the period has no sketch to subtract.
        rest = F.when(F.col(did_not).isNull(), F.col(did)).otherwise(F.theta_difference(did, did_not))
        return F.coalesce(F.theta_sketch_estimate(rest), F.lit(0)).cast("long")

    pairs = [(a, b) for a in FUNNEL_STEPS for b in FUNNEL_STEPS if a != b]
    rows = F.array(*[F.struct(F.lit(a).alias("did"), F.lit(b).alias("did_not"), users(a, b).alias("users")) for a, b in pairs])
    return wide.select("month", F.explode(rows).alias("r")).select("month", "r.*")
