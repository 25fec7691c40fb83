"""The recurring job against one run over everything, and forecasts and page influence against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlens.operators import exports, forecast, paths, prepare, quarantine, revenue
from cartlens.plans import batch, findings, jobs, recurring
from cartlens.sources import tables
from cartlens.sources.publish import current_versions, read_published
from tests.compare import normalise


def land_until(odd: str, folder, end: dt.datetime) -> str:
    """A data folder with what landed before `end`."""
    folder.mkdir(exist_ok=True)
    for table, arrival in (("shop_events", "received_at"), ("shop_order_exports", "exported_at")):
        rows = pq.read_table(f"{odd}/{table}.parquet")
        pq.write_table(rows.filter(pc.less(rows[arrival], pa.scalar(end, rows[arrival].type))), folder / f"{table}.parquet")
    return str(folder)


def test_recurring_runs_publish_what_one_run_would(spark, odd, tmp_path, out_root):
    data = land_until(odd, tmp_path / "data", dt.datetime(2024, 2, 10))
    recurring.incremental_run(spark, data, out_root)
    # The last month has gone on since; it is taken in again, whole, and so is the next.
    land_until(odd, tmp_path / "data", dt.datetime(2024, 4, 1))
    runs = [tuple(r) for r in recurring.incremental_run(spark, data, out_root).collect()]
    assert [r[0] for r in runs] == [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]

    accepted, held = quarantine.split_events(tables.raw_events(spark, data))
    assert (sum(r[1] for r in runs), sum(r[2] for r in runs)) == (accepted.count(), held.count())
    orders = prepare.with_monthly_mean(prepare.with_calendar(jobs.latest_orders(spark, data)))
    whole = {**batch.build_reports(accepted, orders), "events_with_revenue": revenue.events_with_revenue(accepted, orders)}
    for name, expected in whole.items():
        assert normalise(read_published(spark, name, out_root).collect()) == normalise(expected.collect()), name
    assert runs[-1][6] == pytest.approx(whole["weekly_revenue"].collect()[-1].cumulative_revenue)

    exported = tables.read_table(spark, data, "shop_order_exports")
    state, changes = {}, defaultdict(lambda: [0, 0])
    lines = sorted(exports.usable_lines(exported).collect(), key=lambda r: r.line_id)
    for month, new in groupby(lines, key=lambda r: r.exported_at.date().replace(day=1)):
        last = {r.order_id: (r.datetime, r.user_id, r.product_id, r.revenue) for r in new}
        changes[month] = [len(last.keys() - state.keys()), sum(o in state and state[o] != v for o, v in last.items())]
        state |= last
    assert [[r[3], r[4]] for r in runs] == [changes[r[0]] for r in runs]
    assert sum(r[5] for r in runs) == exported.count() - len(lines)

    assert [tuple(r) for r in recurring.incremental_run(spark, data, out_root).collect()] == runs, "nothing new, nothing changed"


def test_events_without_an_order_are_exported_once(spark, odd, tmp_path, out_root):
    data = land_until(odd, tmp_path / "data", dt.datetime(2024, 2, 1))
    recurring.incremental_run(spark, data, out_root)
    accepted = quarantine.split_events(tables.raw_events(spark, data))[0]
    with_order = accepted.where("order_id IS NOT NULL").count()
    last = current_versions(spark, out_root)["events_with_revenue"]
    assert 0 < spark.read.csv(last.path, header=True).count() == with_order < accepted.count()
    assert len(last.parts) == 2 and read_published(spark, "events_with_revenue", out_root).count() == accepted.count()


def test_failed_run_leaves_the_last_one(spark, odd, tmp_path, out_root):
    data = land_until(odd, tmp_path / "data", dt.datetime(2024, 1, 1))
    recurring.incremental_run(spark, data, out_root)
    before = read_published(spark, "page_views", out_root).collect()
    events = tables.raw_events(spark, odd).withColumn("page", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        recurring.take_in_month(spark, dt.date(2024, 1, 1), events, tables.read_table(spark, data, "shop_order_exports"), out_root)
    assert read_published(spark, "page_views", out_root).collect() == before


def influence_by_hand(events: list) -> dict:
    users = defaultdict(set)
    for user, time, name, page in events:
        if user is not None and time is not None:
            users[user].add((time, True, "") if name == "purchase" else (time, False, page or "", page is None))
    moves, pages = Counter(), set()
    for moments in users.values():
        at, last = "start", None
        for time, bought, page, *unknown in sorted(moments):
            if last is not None and (time - last).total_seconds() > 1800:
                if at != "start":
                    moves[at, "left"] += 1
                at = "start"
            last = time
            if bought:
                moves[at, "bought"] += 1
                at = "start"
            elif not unknown[0]:
                moves[at, page] += 1
                pages.add(page)
                at = page
        if at != "start":
            moves[at, "left"] += 1

    def chance(without: str | None = None) -> float:
        places = {p: i for i, p in enumerate(["start", *sorted(pages)])}
        a, b = np.eye(len(places)), np.zeros(len(places))
        total = Counter()
        for (source, _), n in moves.items():
            total[source] += n
        for (source, target), n in moves.items():
            if target == "bought":
                b[places[source]] += n / total[source]
            elif target not in ("left", without):
                a[places[source], places[target]] -= n / total[source]
        return np.linalg.solve(a, b)[0]

    return {p: 1 - chance(p) / chance() if chance() else None for p in pages}


def test_influence_is_what_removing_a_page_costs(spark, odd):
    events = jobs.prepared_events(spark, odd).select("user_id", "datetime", "event_name", "page")
    found = {r.page: r.influence for r in findings.page_influence(spark, odd).collect()}
    expected = influence_by_hand(events.collect())
    assert found.keys() == expected.keys() and found == pytest.approx(expected, abs=1e-9)
    assert paths.page_influence(paths.page_moves(events.limit(0))).count() == 0
    views = paths.page_influence(paths.page_moves(events.where("event_name = 'view'"))).collect()
    assert views and all(r.influence is None for r in views)


def test_forecast_ranks_buyers_first_and_knows_no_future(spark, odd, out_root):
    found = findings.purchase_forecast(spark, odd, root=out_root).collect()
    buyers, others = ([r.probability for r in found if r.purchased is b] for b in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in buyers for b in others) / (len(buyers) * len(others))
    assert right >= 0.85 and 0.5 * len(buyers) <= sum(r.probability for r in found) <= 2 * len(buyers)
    quality = read_published(spark, findings.FORECAST_QUALITY, out_root).first()
    assert (quality.users, quality.buyers, quality.ranked_right) == (len(found), len(buyers), pytest.approx(right))

    cutoff = dt.datetime(2025, 2, 1)
    past = jobs.prepared_events(spark, odd).where(F.col("datetime") < F.lit("2025-02-01").cast("timestamp_ntz"))
    days = forecast.active_days(past, cutoff)
    alone = forecast.purchase_chances(forecast.user_levels(days), forecast.learn(days)).collect()
    assert {r.user_id: r.probability for r in alone} == {r.user_id: r.probability for r in found}
    assert not any(r.purchased for r in alone)
    none = forecast.active_days(past.limit(0), cutoff)
    chances = forecast.purchase_chances(forecast.user_levels(none), forecast.learn(none))
    assert chances.count() == 0 and tuple(forecast.forecast_quality(chances).first()) == (0, 0, 0.0, None)
