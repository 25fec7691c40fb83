"""The batch job publishes whole runs only, and reruns end where one clean run would."""

from __future__ import annotations

import pytest
from cartlens.plans import batch
from cartlens.sources import publish
from cartlens.sources.publish import current_versions, read_published
from tests.builders import GOLDEN_EVENTS, golden_folder
from tests.compare import normalise
from tests.conftest import data_root

RULES_DIR = f"{data_root()}/sf0.001"
DATASETS = ("prepared_events", "prepared_orders", "stored_events", "stored_orders", "events_with_revenue",
            *batch.REPORTS)


def published(spark, root):
    return {name: normalise(read_published(spark, name, root).collect()) for name in DATASETS}


def test_clean_run_publishes_everything(spark, tmp_path, out_root):
    folder = golden_folder(tmp_path, RULES_DIR)
    result = batch.run_batch(spark, folder, out_root)
    rows = result.findings.collect()
    assert result.failed_stage is None
    assert {r.stage for r in rows} == {"raw", "prepare", "prepared", "stored"}
    assert len(rows) == 47 and all(r.passed for r in rows)
    assert set(DATASETS) <= set(current_versions(spark, out_root))
    by_user = batch.read_report(spark, "funnel_by_user", out_root).collect()
    assert [r.user_id for r in by_user] == [2, 1, 10000, 3]
    assert read_published(spark, "stored_events", out_root).count() == 14


def test_rerun_after_crash_equals_one_clean_run(spark, tmp_path, monkeypatch):
    folder = golden_folder(tmp_path, RULES_DIR)
    clean_root, crash_root = str(tmp_path / "clean"), str(tmp_path / "crash")
    batch.run_batch(spark, folder, clean_root)
    expected = published(spark, clean_root)

    real_write = publish.Publication.write
    calls = {"n": 0}

    def crashing_write(self, dataset, df, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 6:
            raise RuntimeError("simulated crash while writing")
        return real_write(self, dataset, df, *args, **kwargs)

    monkeypatch.setattr(publish.Publication, "write", crashing_write)
    with pytest.raises(RuntimeError, match="simulated crash"):
        batch.run_batch(spark, folder, crash_root)
    monkeypatch.setattr(publish.Publication, "write", real_write)
    assert current_versions(spark, crash_root) == {}

    first = batch.rerun_after_stop(spark, folder, crash_root).collect()
    assert published(spark, crash_root) == expected
    second = batch.rerun_after_stop(spark, folder, crash_root).collect()
    assert normalise(first) == normalise(second)
    assert published(spark, crash_root) == expected


def test_load_tables_refuses_nulls_and_changes_nothing(spark, tmp_path, out_root):
    good = golden_folder(tmp_path / "good", RULES_DIR)
    written = {r.table_name: r.rows_written for r in batch.load_tables(spark, good, out_root).collect()}
    assert written == {"shop_events": 14, "shop_orders": 5}
    before = {d: read_published(spark, d, out_root).count() for d in ("stored_events", "stored_orders")}
    bad = golden_folder(tmp_path / "bad", RULES_DIR, events=GOLDEN_EVENTS + [("2024-05-01 10:00:00", "abc", "view", "cart", None, None)])
    with pytest.raises(Exception, match="user_id is NULL"):
        batch.load_tables(spark, bad, out_root)
    after = {d: read_published(spark, d, out_root).count() for d in ("stored_events", "stored_orders")}
    assert after == before


def test_loaded_gate_counts_stored_defects(spark, tmp_path, out_root):
    orders_twice = [("2024-01-31 10:00:00", "1", "10", "101", "100.00")]
    folder = golden_folder(tmp_path, RULES_DIR, orders=None)
    from tests.builders import GOLDEN_ORDERS, write_folder, landed

    write_folder(folder, landed(GOLDEN_EVENTS), GOLDEN_ORDERS + orders_twice, RULES_DIR)
    rows = {(r.table_name, r.rule, r.column_name): (r.violations, r.passed)
            for r in batch.loaded_gate(spark, folder, out_root).collect()}
    assert len(rows) == 21
    assert rows[("shop_orders", "unique", "order_id")] == (1, False)
    assert rows[("shop_orders", "row_count_matches", None)] == (0, True)
    assert current_versions(spark, out_root) == {}


def test_report_bundle_counts_and_order(spark, tmp_path, out_root):
    folder = golden_folder(tmp_path, RULES_DIR)
    counts = {r.report: r.rows for r in batch.report_bundle(spark, folder, out_root).collect()}
    assert counts == {"funnel_overall": 1, "funnel_by_user": 4, "weekly_revenue": 4, "page_views": 3}
    weeks = [(r.year, r.week) for r in batch.read_report(spark, "weekly_revenue", out_root).collect()]
    assert weeks == [("2024", "05"), ("2024", "53"), ("2025", "00"), ("2025", "01")]


def test_order_upsert_inserts_and_replaces(spark, tmp_path, out_root):
    from tests.builders import GOLDEN_ORDERS

    first = golden_folder(tmp_path / "a", RULES_DIR)
    batch.order_upsert(spark, first, out_root)
    changed = [("2024-02-01 11:30:00", "2", "20", "102", "200.00"), ("2025-02-01 09:00:00", "9", "9", "107", "15.00")]
    second = golden_folder(tmp_path / "b", RULES_DIR, orders=changed)
    merged = {r.order_id: r.revenue for r in batch.order_upsert(spark, second, out_root).collect()}
    assert merged == {101: 100.0, 102: 200.0, 103: 1000.0, 104: 10.0, 105: 40.0, 107: 15.0}
    assert len(GOLDEN_ORDERS) == 5


def test_command_line_exit_status(spark, tmp_path, capsys):
    from cartlens.__main__ import main

    from cartlens.session import OUTPUT_DIR_KEY

    good = golden_folder(tmp_path / "good", RULES_DIR)
    bad = golden_folder(tmp_path / "bad", RULES_DIR, events=[("not a date", *GOLDEN_EVENTS[0][1:])])
    try:
        assert main(["run", good, "--output", str(tmp_path / "out")]) == 0
        assert main(["run", bad, "--output", str(tmp_path / "out")]) == 1
    finally:
        # The command sets the output folder on the shared session.
        spark.conf.unset(OUTPUT_DIR_KEY)
    assert "parseable_timestamp(datetime) violations=1 FAILED" in capsys.readouterr().out


def test_failed_load_leaves_no_folders_behind(spark, tmp_path, out_root):
    import os

    bad = golden_folder(tmp_path, RULES_DIR, events=GOLDEN_EVENTS + [("2024-05-01 10:00:00", None, "view", "cart", None, None)])
    with pytest.raises(Exception, match="user_id is NULL"):
        batch.load_tables(spark, bad, out_root)
    leftovers = [os.path.join(d, f) for d, _, files in os.walk(out_root) for f in files] if os.path.exists(out_root) else []
    assert leftovers == []


def test_clean_run_rows_match_reference_sql(spark, tmp_path, out_root):
    from tests.compare import duckdb_rows, normalise

    folder = golden_folder(tmp_path, RULES_DIR)
    got = batch.end_to_end_run(spark, folder, out_root).collect()
    want = duckdb_rows(folder, batch.END_TO_END_RUN_SQL)
    assert len(want) == 47
    assert normalise(got) == normalise(want)
