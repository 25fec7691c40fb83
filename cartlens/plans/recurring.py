"""The recurring job: take in what landed since the last run, then publish everything anew.

Each run covers one calendar month of arrivals. It types only that month's
rows, keeps accepted events as a part of the stored events, and merges order
lines into the orders that the run before left. What a run stores carries its
month in its name, so running a month again replaces that part instead of
adding to it.

A run's work follows what landed, not all that is stored. Counts by user and
page go on from the reports of the run before. Orders change later, so events
with an order id are matched and exported anew each time; they are kept apart
for that. The export of all other events stays as the run that took them in
wrote it, and is a part of every later export.

One commit makes all of a run's outputs current together; if a
run fails, those of the run before stay.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.operators import exports, funnels, prepare, quarantine, revenue, traffic
from cartlens.plans import batch, jobs
from cartlens.session import output_root
from cartlens.sources import tables
from cartlens.sources.publish import Publication, current_versions, new_run_id

# Each is followed by the month of the run: recurring_events/2024-01-01.
EVENTS, EVENTS_QUARANTINE = "recurring_events", "recurring_events_quarantine"
ORDERS, ORDERS_QUARANTINE = "recurring_orders", "recurring_orders_quarantine"
ORDER_EVENTS, OTHER_EVENTS_CSV = "recurring_order_events", "recurring_other_events_csv"
USERS, PAGES = "recurring_funnel_by_user", "recurring_page_views"
RUNS = "recurring_runs"
# What earlier runs stored and later ones read.
PARTS_READ = (ORDERS, ORDER_EVENTS, OTHER_EVENTS_CSV, USERS, PAGES)
RUN_SCHEMA = (
    "run_month date, events_added bigint, events_quarantined bigint, orders_inserted bigint, "
    "orders_replaced bigint, lines_quarantined bigint, revenue double"
)
ORDER_VALUES = ("datetime", "user_id", "product_id", "revenue")


def _stored(versions: dict, name: str) -> dict[str, str]:
    """Month and path of every current part of a stored table, oldest first."""
    return {key.split("/")[1]: v.path for key, v in sorted(versions.items()) if key.startswith(f"{name}/")}


def _order_changes(before: DataFrame | None, after: DataFrame) -> tuple[int, int]:
    """Numbers of orders that are new, and of those whose values changed."""
    if before is None:
        return after.count(), 0
    old = before.select("order_id", F.struct(*ORDER_VALUES).alias("old"))
    both = after.select("order_id", F.struct(*ORDER_VALUES).alias("new")).join(old, "order_id", "left")
    found = both.agg(F.count_if(F.col("old").isNull()), F.count_if(F.col("old") != F.col("new"))).first()
    return found[0], found[1]


def _added_up(spark: SparkSession, before: list[str], new: DataFrame, key: str) -> DataFrame:
    """Counts by `key`: the `new` ones and those in the last report of `before`, if there is any."""
    if not before:
        return new
    both = spark.read.parquet(before[-1]).select(*new.columns).unionByName(new)
    return both.groupBy(key).agg(*[F.sum(c).alias(c) for c in new.columns if c != key])


def _write_together(pub: Publication, outputs: dict[str, dict]) -> None:
    """Write datasets that do not depend on each other at the same time; the first error is raised after all have ended."""
    with ThreadPoolExecutor(len(outputs)) as pool:
        writes = [pool.submit(pub.write, name, **how) for name, how in outputs.items()]
    for write in writes:
        write.result()


def take_in_month(spark: SparkSession, month: dt.date, new_events: DataFrame, new_lines: DataFrame, root: str) -> None:
    """One run: add the raw events and export lines that landed in `month` to what `root` stores, and publish.

    Months are taken in from old to new; only the last one can be repeated.
    """
    versions = current_versions(spark, root)
    earlier = {name: [p for m, p in _stored(versions, name).items() if m < str(month)] for name in PARTS_READ}
    pub = Publication(spark, root)
    try:
        accepted, events_held = quarantine.split_events(new_events)
        before = spark.read.parquet(earlier[ORDERS][-1]) if earlier[ORDERS] else None
        lines = exports.usable_lines(new_lines)
        parts = {
            EVENTS: accepted,
            EVENTS_QUARANTINE: events_held,
            ORDERS: exports.latest_orders(lines if before is None else before.unionByName(lines)),
            ORDERS_QUARANTINE: quarantine.split_order_lines(new_lines)[1],
        }
        _write_together(pub, {f"{name}/{month}": {"df": df} for name, df in parts.items()})
        added, events_held, lines_held = (
            pub.written[f"{name}/{month}"].metrics["rows"] for name in (EVENTS, EVENTS_QUARANTINE, ORDERS_QUARANTINE)
        )
        stored = pub.read(f"{ORDERS}/{month}")
        inserted, replaced = _order_changes(before, stored)

        events = pub.read(f"{EVENTS}/{month}")
        with_order = events.where(F.col("order_id").isNotNull())
        order_events = with_order
        if earlier[ORDER_EVENTS]:
            order_events = spark.read.schema(events.schema).parquet(*earlier[ORDER_EVENTS]).unionByName(with_order)
        orders = prepare.with_monthly_mean(prepare.with_calendar(stored))
        users = _added_up(spark, earlier[USERS], funnels.user_step_counts(events), "user_id")
        pages = _added_up(spark, earlier[PAGES], traffic.page_view_counts(events), "page")
        last = F.max_by("cumulative_revenue", F.struct("year", "week"))
        other_events = f"{OTHER_EVENTS_CSV}/{month}"
        _write_together(pub, {
            f"{ORDER_EVENTS}/{month}": {"df": with_order},
            other_events: {"df": revenue.unkeyed_events_with_revenue(events), "fmt": "csv"},
            batch.EVENTS_WITH_REVENUE_CSV: {
                "df": revenue.keyed_events_with_revenue(order_events, orders),
                "fmt": "csv",
                "parts": [*earlier[OTHER_EVENTS_CSV], pub.path(other_events)],
            },
            "funnel_overall": {"df": funnels.funnel_overall_of(users)},
            "funnel_by_user": {"df": funnels.funnel_by_user_of(users)},
            "weekly_revenue": {"df": revenue.weekly_revenue(order_events, orders), "metrics": {"revenue": last}},
            "page_views": {"df": traffic.most_viewed_first(pages)},
        })
        pub.publish_also_as(f"{USERS}/{month}", "funnel_by_user")
        pub.publish_also_as(f"{PAGES}/{month}", "page_views")
        total = pub.written["weekly_revenue"].metrics["revenue"] or 0.0
        run = (month, added, events_held, inserted, replaced, lines_held, total)
        pub.write(f"{RUNS}/{month}", spark.createDataFrame([run], RUN_SCHEMA))
        pub.commit()
    finally:
        pub.abandon()


def incremental_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the job for every month in which anything landed; one row per run with what it took in.

    With a `root` that earlier calls used, only the last month they covered
    (more of it may have landed) and later ones run. Without one, the job
    starts afresh in a folder of its own below the session's output folder.
    """
    root = root or f"{output_root(spark)}/recurring-{new_run_id()}"
    landed = {
        "received_at": tables.raw_events(spark, data_dir),
        "exported_at": tables.read_table(spark, data_dir, schemas.ORDER_EXPORTS),
    }
    month_of = lambda column: F.trunc(F.col(column).cast("date"), "month")
    months = {r[0] for column, df in landed.items() for r in df.select(month_of(column)).distinct().collect()}
    # Without the parts that runs go on from, all months are taken in again.
    done = max(_stored(current_versions(spark, root), OTHER_EVENTS_CSV), default="")
    due = sorted(m for m in months if str(m) >= done)
    landing = Publication(spark, root)
    try:
        # Split by month in one pass, or every run would read and type rows of other months.
        by_month = [
            landing.stage(c, df.where(F.col(c) >= F.lit(due[0])).withColumn("run_month", month_of(c)), by=("run_month",))
            for c, df in landed.items() if due
        ]
        for month in due:
            take_in_month(spark, month, *[df.where(F.col("run_month") == F.lit(month)).drop("run_month") for df in by_month], root)
    finally:
        landing.abandon()
    runs = _stored(current_versions(spark, root), RUNS)
    return spark.read.parquet(*runs.values()).orderBy("run_month") if runs else spark.createDataFrame([], RUN_SCHEMA)
