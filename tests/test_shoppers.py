"""Shopper reports against plain Python over the same prepared rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlens.operators import shoppers
from cartlens.plans import jobs
from tests.compare import normalise


@pytest.fixture(scope="module")
def events(spark, odd):
    return jobs.prepared_events(spark, odd).select("datetime", "user_id", "event_name", "page", "product_id", "order_id").collect()


def test_sessions(spark, odd, events):
    by_user = defaultdict(list)
    for e in events:
        if e.user_id is not None and e.datetime is not None:
            by_user[e.user_id].append(e)
    expected = []
    for user, own in by_user.items():
        visit = []
        for e in [*sorted(own, key=lambda e: e.datetime), None]:
            if visit and (e is None or e.datetime - visit[-1].datetime > dt.timedelta(minutes=30)):
                names = Counter(v.event_name for v in visit)
                counts = [names[n] for n in ("view", "click", "add", "purchase")]
                expected.append((user, visit[0].datetime, visit[-1].datetime, len(visit), *counts))
                visit = []
            visit.append(e)
    assert normalise(jobs.user_sessions(spark, odd).collect()) == normalise(expected)


def test_abandoned_carts(spark, odd, events):
    usable = [e for e in events if None not in (e.user_id, e.product_id, e.datetime)]
    bought, adds = {}, defaultdict(list)
    for e in usable:
        if e.event_name == "purchase":
            bought[e.user_id, e.product_id] = max(e.datetime, bought.get((e.user_id, e.product_id), e.datetime))
    for e in usable:
        if e.event_name == "add" and e.datetime > bought.get((e.user_id, e.product_id), dt.datetime.min):
            adds[e.user_id, e.product_id].append(e.datetime)
    expected = [(*key, len(t), min(t), max(t)) for key, t in adds.items()]
    assert normalise(jobs.abandoned_carts(spark, odd).collect()) == normalise(expected)


def test_retention(spark, odd, events):
    months = defaultdict(set)
    for e in events:
        if e.user_id is not None and e.datetime is not None:
            months[e.user_id].add(e.datetime.year * 12 + e.datetime.month - 1)
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    expected = [(dt.date(c // 12, c % 12 + 1, 1), n, active[c, 0], k, round(k * 100 / active[c, 0], 2)) for (c, n), k in active.items()]
    found = jobs.retention_cohorts(spark, odd).collect()
    assert normalise(found, 1) == normalise(expected, 1) and found == sorted(found)


def test_revenue_by_source_page(spark, odd, events):
    orders = defaultdict(list)
    for o in jobs.typed_orders(spark, odd).collect():
        if o.order_id is not None and o.revenue is not None:
            orders[o.order_id].append(o.revenue)
    added = defaultdict(list)
    for a in events:
        if a.event_name == "add" and None not in (a.user_id, a.product_id, a.page, a.datetime):
            added[a.user_id, a.product_id].append((-a.datetime.timestamp(), a.page))
    totals = defaultdict(lambda: [0, 0.0])
    for p in events:
        if p.event_name != "purchase" or p.datetime is None or not orders[p.order_id]:
            continue
        adds = [a for a in added[p.user_id, p.product_id] if -a[0] <= p.datetime.timestamp()]
        entry = totals[min(adds)[1] if adds else None]
        entry[0] += len(orders[p.order_id])
        entry[1] += sum(orders[p.order_id])
    assert normalise(jobs.revenue_by_source_page(spark, odd).collect(), 4) == normalise([(k, *v) for k, v in totals.items()], 4)


def test_a_busy_account_is_shared_between_tasks(spark):
    """One shopper active every ten minutes for 60 days: a single visit, put in order day by day."""
    at = F.timestamp_add("MINUTE", F.col("id") * 10, F.lit("2024-01-01").cast("timestamp_ntz"))
    events = spark.range(60 * 144).select(F.lit(1).alias("user_id"), at.alias("datetime"), F.lit("view").alias("event_name"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        days = shoppers.visits_by_day(events).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(days) > 1 and sum(r["count"] for r in days) == 60
    assert [r.events for r in shoppers.user_sessions(events).collect()] == [60 * 144]
