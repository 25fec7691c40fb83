"""How likely each shopper is to buy in the next four weeks, learned from past weeks.

What a shopper did before some day is put into a few coarse levels, and the
same levels four, eight and twelve weeks earlier are compared with who bought
in the four weeks that followed. Shoppers with equal levels are counted
together, so learning reads a small table of exact counts whatever the
number of shoppers, and gives the same weights each time.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 28
# Earlier periods to learn from.
PERIODS = 3
# Keeps weights small where few shoppers speak for them.
RIDGE = 1.0
LEVELS = ("since_last", "since_first", "active_lately", "active_days", "bought_last_period", "bought_lately", "bought_days")
MODEL_SCHEMA = "level string, weight double"


def active_days(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Days on which each user did anything: user_id, day (0 starts at `cutoff`, earlier ones are negative), bought."""
    timed = events.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.lit(str(cutoff)).cast("timestamp_ntz"), F.col("datetime"))
    day = F.floor(seconds / 86400).alias("day")
    return timed.groupBy("user_id", day).agg(F.max(F.coalesce(F.col("event_name") == "purchase", F.lit(False))).alias("bought"))


def _level(days: Column) -> Column:
    """0, 1, 2-3, 4-7, 8-15 days and so on."""
    return F.coalesce(F.length(F.bin(F.when(days > 0, days))), F.lit(0))


def user_levels(days: DataFrame, periods_ago: int = 0) -> DataFrame:
    """What each user had done when a period began, as levels, and whether they bought in it: user_id, LEVELS, purchased."""
    start = -PERIOD_DAYS * periods_ago
    before, bought = F.col("day") < start, F.col("bought")
    lately = before & (F.col("day") >= start - 3 * PERIOD_DAYS)
    totals = {
        "since_last": start - F.max(F.when(before, F.col("day"))),
        "since_first": start - F.min("day"),
        "active_lately": F.count_if(lately),
        "active_days": F.count_if(before),
        "bought_last_period": F.count_if(before & bought & (F.col("day") >= start - PERIOD_DAYS)),
        "bought_lately": F.count_if(lately & bought),
        "bought_days": F.count_if(before & bought),
    }
    purchased = F.count_if(~before & bought) > 0
    users = days.where(F.col("day") < start + PERIOD_DAYS).groupBy("user_id").agg(
        *[total.alias(name) for name, total in totals.items()], purchased.alias("purchased")
    )
    return users.where("active_days > 0").select("user_id", *[_level(F.col(name)).alias(name) for name in LEVELS], "purchased")


def learn(days: DataFrame) -> DataFrame:
    """Weights of a logistic model, from the periods before day 0: level (NULL: the constant part), weight."""
    past = days.where("day < 0")
    known = user_levels(past, 1)
    for ago in range(2, PERIODS + 1):
        known = known.unionByName(user_levels(past, ago))
    counts = known.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("users"), F.count_if("purchased").alias("buyers"))
    rows = np.array(sorted(map(tuple, counts.collect())), dtype=float).reshape(-1, len(LEVELS) + 2)
    levels, users, buyers = np.insert(rows[:, :-2], 0, 1, axis=1), rows[:, -2], rows[:, -1]

    weights, ridge = np.zeros(levels.shape[1]), np.full(levels.shape[1], RIDGE)
    ridge[0] = RIDGE / 100
    for _ in range(100):
        chance = 1 / (1 + np.exp(-levels @ weights))
        slope = levels.T @ (buyers - users * chance) - ridge * weights
        curve = (levels.T * (users * chance * (1 - chance))) @ levels + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        # Short steps cannot overshoot where buyers and others are fully apart.
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return days.sparkSession.createDataFrame(list(zip([None, *LEVELS], weights.tolist())), MODEL_SCHEMA)


def purchase_chances(levels: DataFrame, model: DataFrame) -> DataFrame:
    """Apply a learned `model` to the users of `user_levels`: user_id, probability, purchased."""
    weights = {r.level: r.weight for r in model.collect()}
    total = F.lit(weights[None])
    for name in LEVELS:
        total = total + F.col(name) * F.lit(weights[name])
    return levels.select("user_id", (1 / (1 + F.exp(-total))).alias("probability"), "purchased")


def forecast_quality(chances: DataFrame) -> DataFrame:
    """One row: users, buyers, expected_buyers, and ranked_right, the share of pairs of a buyer and another user
    in which the buyer has the higher probability (equal ones count half; NULL without such pairs)."""
    # There are no more different probabilities than combinations of levels.
    groups = chances.groupBy("probability").agg(F.count_if("purchased").alias("buyers"), F.count_if(~F.col("purchased")).alias("others"))
    lower = F.sum("others").over(Window.orderBy("probability")) - F.col("others") / 2
    buyers, others = F.sum("buyers"), F.sum("others")
    return groups.withColumn("lower", lower).agg(
        F.coalesce(buyers + others, F.lit(0)).alias("users"),
        F.coalesce(buyers, F.lit(0)).alias("buyers"),
        F.coalesce(F.sum(F.col("probability") * (F.col("buyers") + F.col("others"))), F.lit(0.0)).alias("expected_buyers"),
        F.try_divide(F.sum(F.col("buyers") * F.col("lower")), buyers * others).alias("ranked_right"),
    )
