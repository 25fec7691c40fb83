"""How shoppers move between pages, and what each page contributes to purchases."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.shoppers import SESSION_GAP_SECONDS, epoch_seconds

# The chances of all pages are solved in one matrix on Spark's driver, of 200 MB at this number of pages.
MOST_PAGES = 5000
MOST_MOVES = 1_000_000


def steps_by_day(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's distinct events with what came before them on the same day: user_id, day, datetime, step, before, begun.

    `step` has bought and page (NULL for a purchase), and is NULL for other
    events without a page. `before` is the last step before the event, with
    its datetime. `begun` is when the last visit of that day began, NULL if
    none has begun since the day's first event. Days are put in order one by
    one, so that no task has to hold all events of a busy account.
    """
    bought = F.coalesce(F.col("event_name") == "purchase", F.lit(False))
    timed = events.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
    seen = timed.select("user_id", "datetime", bought.alias("bought"), F.when(~bought, F.col("page")).alias("page")).distinct()
    seen = seen.withColumn("day", F.col("datetime").cast("date"))
    # Events without a page keep a visit going, but are no steps.
    seen = seen.withColumn("step", F.when(F.col("bought") | F.col("page").isNotNull(), F.struct("bought", "page")))

    in_order = Window.partitionBy("user_id", "day").orderBy("datetime", "bought", "page")
    gap = epoch_seconds("datetime") - F.lag(epoch_seconds("datetime")).over(in_order)
    step = F.when(F.col("step").isNotNull(), F.struct("datetime", "step"))
    before = F.last(step, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = seen.withColumn("starts", F.when(gap > gap_seconds, F.col("datetime"))).withColumn("before", before)
    begun = F.last("starts", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return found.select("user_id", "day", "datetime", "step", "before", begun.alias("begun"))


def page_moves(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Numbers of moves from page to page: from_page (NULL: a path's start), to_page (NULL: a purchase), moves.

    A path begins with a visit and after each purchase, and ends with the
    next purchase or the visit. Moves out of the shop are not listed: they are
    the times a page was reached beyond those it was left for another page or
    a purchase. Events at one time go by page, a purchase last; copies and
    several events on a page at the same time make one step.
    """
    days = steps_by_day(events, gap_seconds)
    # The first step of a day may follow one of an earlier day. There is one row for each user and day.
    in_day = Window.partitionBy("user_id").orderBy("day")
    breaks = F.coalesce(epoch_seconds("first_time") - F.lag(epoch_seconds("last_time")).over(in_day) > gap_seconds, F.lit(True))
    ends = days.groupBy("user_id", "day").agg(
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        F.max("begun").alias("last_begun"),
        F.max(F.when(F.col("step").isNotNull(), F.struct("datetime", "step"))).alias("last"),
        F.min(F.when(F.col("step").isNotNull() & F.col("before").isNull(), F.struct("datetime", "step", "begun"))).alias("first"),
    )
    ends = ends.withColumn("begun", F.coalesce("last_begun", F.when(breaks, F.col("first_time")))).withColumn("breaks", breaks)
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("visit", F.last("begun", ignorenulls=True).over(earlier)).withColumn(
        "before", F.last("last", ignorenulls=True).over(earlier)
    )
    same_visit = ~F.col("breaks") & F.col("first.begun").isNull() & (F.col("before.datetime") >= F.col("visit"))
    firsts = ends.where("first IS NOT NULL").select(
        F.when(same_visit, F.col("before.step.page")).alias("from_page"), F.col("first.step.page").alias("to_page")
    )
    same_visit = F.col("begun").isNull() | (F.col("before.datetime") >= F.col("begun"))
    others = days.where("step IS NOT NULL AND before IS NOT NULL").select(
        F.when(same_visit, F.col("before.step.page")).alias("from_page"), F.col("step.page").alias("to_page")
    )
    return firsts.unionByName(others).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))


def page_influence(moves: DataFrame) -> DataFrame:
    """Share of purchases that would be lost if every move to a page left the shop instead: page, influence.

    Shoppers are taken to choose each step by the page they are on alone. A
    page then takes part in a purchase if it is reached at all and a purchase
    follows from it, and these two chances are independent. Without any
    purchase, influence is NULL. Raises ValueError beyond MOST_PAGES pages or
    MOST_MOVES pairs of them; group addresses with parameters, such as
    searches, before that.
    """
    spark = moves.sparkSession
    found = moves.limit(MOST_MOVES + 1).collect()
    pages = {to_page for _, to_page, _ in found} - {None}
    if len(pages) > MOST_PAGES or len(found) > MOST_MOVES:
        raise ValueError(f"over {MOST_PAGES} pages or {MOST_MOVES} kinds of moves: group pages before asking for their influence")
    # Place 0 is the start of a path as a source, and a purchase as a target.
    place = {page: i for i, page in enumerate([None, *sorted(pages)])}
    counts = np.zeros((len(place), len(place)))
    for source, target, n in found:
        counts[place[source], place[target]] = n

    reached = counts.sum(axis=0)
    reached[0] = counts[0].sum()
    chances = counts / np.maximum(reached, 1)[:, None]
    buys = chances[:, 0].copy()
    chances[:, 0] = 0
    visits = np.linalg.inv(np.eye(len(place)) - chances)
    buys = visits @ buys
    ever_reached = visits[0] / visits.diagonal()
    influence = ever_reached * buys / buys[0] if buys[0] > 0 else [None] * len(place)
    rows = [(page, None if influence[i] is None else float(influence[i])) for page, i in place.items() if i]
    return spark.createDataFrame(rows, "page string, influence double")
