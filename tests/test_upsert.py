"""Order upsert against a brute-force merge."""

from __future__ import annotations

import datetime as dt

from cartlens.operators.upsert import upsert_orders

SCHEMA = ("datetime timestamp_ntz, user_id bigint, product_id bigint, order_id bigint, revenue double, "
          "month int, weekday string, average_revenue_for_month double")


def row(day, order_id, revenue, user=1):
    t = dt.datetime(2024, 5, day, 12, 0)
    return (t, user, 7, order_id, revenue, 5, t.strftime("%A"), 50.0)


def brute_force(current, export):
    merged = {r[3]: r for r in current}
    best = {}
    for r in export:
        if r[3] is None:
            continue
        key = (r[0], -r[4] if r[4] is not None else float("-inf"))
        if r[3] not in best or key > best[r[3]][0]:
            best[r[3]] = (key, r)
    merged.update({k: v[1] for k, v in best.items()})
    return sorted(merged.values(), key=lambda r: r[3])


def test_upsert_matches_brute_force(spark):
    # Made-up orders: a stored table and an export that changes, adds and corrects lines.
    current = [row(1, 1, 10.0), row(1, 2, 20.0), row(1, 3, 30.0)]
    export = [
        row(2, 2, 25.0),                       # changed order
        row(2, 4, 40.0), row(2, 4, 40.0),      # new order, repeated line
        row(3, 5, 50.0), row(3, 5, 0.0),       # corrected line, same time: lower wins
        row(3, 3, 30.0), row(4, 3, 28.0),      # later correction wins
        (None, 1, 7, None, 5.0, None, None, None),  # no order id: ignored
    ]
    got = upsert_orders(spark.createDataFrame(current, SCHEMA), spark.createDataFrame(export, SCHEMA))
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[3]) == brute_force(current, export)
