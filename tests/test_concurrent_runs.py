"""Runs that publish at the same time, and inputs stored as several files or with odd cells."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from cartlens.functions import parse_integer, parse_timestamp_strict
from cartlens.functions.money import exact_mean, times
from cartlens.sources import read_published
from cartlens.sources.publish import Publication


def test_commits_of_several_threads_all_become_visible(spark, out_root):
    def publish(n: int) -> None:
        run = Publication(spark, out_root)
        run.write(f"numbers_{n}", spark.range(n))
        run.commit()
        run.abandon()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(publish, range(12)))
    assert [read_published(spark, f"numbers_{n}", out_root).count() for n in range(12)] == list(range(12))


def test_extreme_cells_do_not_stop_a_job(spark):
    cells = spark.createDataFrame([("1e2147483647",), ("1e-2147483647",), ("0e2147483647",), ("1e3",)], "c string")
    assert [r[0] for r in cells.select(parse_integer("c")).collect()] == [None, None, 0, 1000]
    times_text = spark.createDataFrame([("2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00",)], "c string")
    assert [r[0] is None for r in times_text.select(parse_timestamp_strict("c")).collect()] == [True, False]
    money = spark.createDataFrame([(1e31,), (2.0,)], "c double")
    assert money.agg(exact_mean("c")).first()[0] == 5e30
    exact = spark.range(1).select(times(F.lit("100.00000004").cast("decimal(38,8)"), F.lit(3)).cast("string")).first()[0]
    assert exact == "300.00000012"
