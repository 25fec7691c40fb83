"""The batch job: landed tables in, typed tables and reports published.

Stages run in order and each evaluates its rules from the rule table:

1. raw       landed text: required columns, parseable times, present values
             (blocking) and the advisory report;
2. prepare   event and order times in the exact layout (blocking);
3. prepared  typed tables are non-empty and carry their derived columns;
4. stored    stored tables match the prepared row counts, order ids are
             unique, required values are present.

A failed blocking rule stops the run: later stages are not evaluated and
nothing becomes visible. Everything a run writes goes to folders of its own
and is published by one commit at the very end (see
`cartlens.sources.publish`), so a crash or a failed gate at any point leaves
the previous run's outputs current, and a rerun simply starts a new run.
Landed tables are scanned once per stage; the raw and prepare rules share
one aggregate per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.operators import funnels, prepare, quality, quarantine, revenue, traffic, upsert
from cartlens.plans import jobs
from cartlens.sources import tables
from cartlens.sources.publish import Publication, current_versions, read_published

# Dataset names under the output root.
PREPARED_EVENTS = "prepared_events"
PREPARED_ORDERS = "prepared_orders"
STORED_EVENTS = "stored_events"
STORED_ORDERS = "stored_orders"
EVENTS_WITH_REVENUE_CSV = "events_with_revenue"
QUARANTINED_EVENTS = "quarantined_events"
QUARANTINED_ORDERS = "quarantined_orders"
CURRENT_ORDERS = "current_orders"
REPORTS = ("funnel_overall", "funnel_by_user", "weekly_revenue", "page_views")

STORED = {schemas.EVENTS: STORED_EVENTS, schemas.ORDERS: STORED_ORDERS}
PREPARED = {schemas.EVENTS: PREPARED_EVENTS, schemas.ORDERS: PREPARED_ORDERS}


def build_reports(events: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The four published reports from prepared (or stored) events and orders."""
    return {
        "funnel_overall": funnels.funnel_overall(events),
        "funnel_by_user": funnels.funnel_by_user(events),
        "weekly_revenue": revenue.weekly_revenue(events, orders),
        "page_views": traffic.page_views(events),
    }


def _rows_frame(spark: SparkSession, rows: list, schema) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], schema)


# Writing jobs


def prepare_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type the landed events, publish them as the prepared events table, return it."""
    pub = Publication(spark, root)
    pub.write(PREPARED_EVENTS, prepare.prepare_events(tables.raw_events(spark, data_dir)))
    pub.commit()
    return pub.read(PREPARED_EVENTS)


def prepare_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type the landed orders, publish them as the prepared orders table, return it."""
    pub = Publication(spark, root)
    pub.write(PREPARED_ORDERS, jobs.prepared_orders(spark, data_dir))
    pub.commit()
    return pub.read(PREPARED_ORDERS)


def events_with_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Join events to order revenue, export as CSV with a header, return the rows.

    The rows are those that were computed: text read back from CSV can differ
    from what was written, as where a page holds a line break.
    """
    events = prepare.prepare_events(tables.raw_events(spark, data_dir))
    rows = revenue.events_with_revenue(events, jobs.prepared_orders(spark, data_dir))
    pub = Publication(spark, root)
    pub.write(EVENTS_WITH_REVENUE_CSV, rows, fmt="csv")
    pub.commit()
    return rows


def event_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish loadable events as prepared events and the rest to quarantine; return the quarantine."""
    accepted, held = quarantine.split_events(tables.raw_events(spark, data_dir))
    pub = Publication(spark, root)
    pub.write(PREPARED_EVENTS, accepted)
    pub.write(QUARANTINED_EVENTS, held)
    pub.commit()
    return pub.read(QUARANTINED_EVENTS)


def order_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish loadable orders as prepared orders and the rest to quarantine; return the quarantine."""
    accepted, held = quarantine.split_orders(tables.raw_orders(spark, data_dir))
    pub = Publication(spark, root)
    pub.write(PREPARED_ORDERS, accepted)
    pub.write(QUARANTINED_ORDERS, held)
    pub.commit()
    return pub.read(QUARANTINED_ORDERS)


def _guard_required(df: DataFrame, table: str) -> DataFrame:
    """Fail the write on the first NULL in a column the stored table requires."""
    required = set(schemas.STORED_REQUIRED[table])
    return df.select(
        *[
            F.coalesce(F.col(c), F.raise_error(F.lit(f"{table}.{c} is NULL; stored tables require it"))).alias(c)
            if c in required
            else F.col(c)
            for c in df.columns
        ]
    )


def load_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load prepared events and orders into the stored tables; fail on a missing required value.

    The NULL check runs inside the write itself, so there is no extra pass;
    a failing row aborts the job before the commit, the folders written so
    far are removed, and neither stored table changes.
    """
    prepared = {schemas.EVENTS: jobs.prepared_events(spark, data_dir), schemas.ORDERS: jobs.prepared_orders(spark, data_dir)}
    pub = Publication(spark, root)
    written = {}
    try:
        for table, df in prepared.items():
            written[table] = pub.write(STORED[table], _guard_required(df, table)).metrics["rows"]
        pub.commit()
    finally:
        pub.abandon()
    return _rows_frame(spark, list(written.items()), "table_name string, rows_written bigint")


def stored_findings(stored: dict[str, DataFrame], prepared_counts: dict[str, int], rules: list[quality.Rule]) -> list:
    """Evaluate stored-stage rules; returns finding rows (with rule_id) in rule order."""
    out = []
    simple = [r for r in rules if r.rule in ("not_null", "non_empty", "required_columns")]
    for table, df in stored.items():
        own = [r for r in simple if r.table_name == table]
        if own:
            out.extend(quality.table_findings(df, own, typed=True).collect())
    extra = []
    for r in rules:
        if r.rule == "row_count_matches":
            v = abs(stored[r.table_name].count() - prepared_counts[r.table_name])
        elif r.rule == "unique":
            df = stored[r.table_name]
            v = (
                df.where(F.col(r.column_name).isNotNull())
                .groupBy(r.column_name)
                .count()
                .where(F.col("count") > 1)
                .count()
                if r.column_name in df.columns
                else None
            )
        else:
            continue
        extra.append(
            Row(rule_id=r.rule_id, table_name=r.table_name, rule=r.rule, column_name=r.column_name,
                severity=r.severity, violations=v, passed=v == 0 if v is not None else False)
        )
    return sorted(out + extra, key=lambda row: row.rule_id)


def loaded_gate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Blocking checks on the stored tables, one row per rule.

    The tables that `load_tables` published last are compared with the
    prepared ones. Where it has stored nothing, a full copy of the prepared
    tables is checked as the stored ones; its folders are removed afterwards.
    """
    rules = quality.select_rules(jobs.load_rules(spark, data_dir), stage="stored")
    prepared = {schemas.EVENTS: jobs.prepared_events(spark, data_dir), schemas.ORDERS: jobs.prepared_orders(spark, data_dir)}
    published = current_versions(spark, root)
    pub = Publication(spark, root)
    try:
        if all(STORED[t] in published for t in prepared):
            counts = {t: df.count() for t, df in prepared.items()}
            stored = {t: read_published(spark, STORED[t], root) for t in prepared}
        else:
            counts = {t: pub.write(STORED[t], df).metrics["rows"] for t, df in prepared.items()}
            stored = {t: pub.read(STORED[t]) for t in prepared}
        rows = stored_findings(stored, counts, rules)
    finally:
        pub.abandon()
    return _rows_frame(spark, [tuple(r)[1:] for r in rows], schemas.FINDINGS_SCHEMA)


def enforce_loaded_gate(spark: SparkSession, data_dir: str, root: str | None = None) -> list:
    """Evaluate the gate on the stored tables and raise GateFailed (carrying the rows) if a rule fails."""
    rows = loaded_gate(spark, data_dir, root).collect()
    quality.enforce("stored", rows)
    return rows


def report_order(name: str) -> list:
    """The stated row order of a published report (empty when it has none)."""
    return {
        "funnel_by_user": [F.col("view_to_purchase_pct").desc_nulls_last(), F.col("user_id")],
        "weekly_revenue": [F.col("year"), F.col("week")],
        "page_views": [F.col("views").desc(), F.col("page")],
    }.get(name, [])


def read_report(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """A published report in its stated row order."""
    df = read_published(spark, name, root)
    order = report_order(name)
    return df.orderBy(*order) if order else df


def _publish_reports(pub: Publication, reports: dict[str, DataFrame]) -> dict[str, int]:
    # Reports are written sorted: part files hold consecutive ranges in order.
    return {name: pub.write(name, df).metrics["rows"] for name, df in reports.items()}


def report_bundle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the four reports together, replacing the previous ones; return their row counts."""
    pub = Publication(spark, root)
    try:
        # Type each landed table once; the four reports read the typed copies.
        events = pub.stage(PREPARED_EVENTS, prepare.prepare_events(tables.raw_events(spark, data_dir)))
        orders = pub.stage(PREPARED_ORDERS, jobs.prepared_orders(spark, data_dir))
        counts = _publish_reports(pub, build_reports(events, orders))
        pub.commit()
    finally:
        pub.abandon()
    return _rows_frame(spark, list(counts.items()), "report string, rows bigint")


@dataclass
class RunResult:
    """Outcome of one batch run: the evaluated rules and where the run stopped."""

    findings: DataFrame
    failed_stage: str | None
    run_id: str

    def raise_if_failed(self) -> None:
        if self.failed_stage:
            rows = self.findings.collect()
            raise quality.GateFailed(self.failed_stage, rows)


def run_batch(spark: SparkSession, data_dir: str, root: str | None = None) -> RunResult:
    """Run all stages; publish prepared and stored tables, the CSV export and the reports.

    Returns every evaluated rule row (with its stage). When a stage has a
    failed blocking rule the run stops there, publishes nothing and reports
    `failed_stage`; call `raise_if_failed()` to turn that into an error.
    """
    rules = jobs.load_rules(spark, data_dir)
    raw = jobs.landed_tables(spark, data_dir)
    pub = Publication(spark, root)
    evaluated: list[tuple] = []
    failed = None

    def record(stage: str, rows: list) -> bool:
        nonlocal failed
        evaluated.extend((stage, *tuple(r)[1:]) for r in rows)
        if any(r.severity == "blocking" and not r.passed for r in rows):
            failed = stage
        return failed is None

    try:
        early = quality.select_rules(rules, stage="raw") + quality.select_rules(rules, stage="prepare")
        early_rows = quality.collect_findings(quality.landed_findings(raw, early))
        raw_ids = {r.rule_id for r in rules if r.stage == "raw"}
        ok = record("raw", [r for r in early_rows if r.rule_id in raw_ids])
        ok = ok and record("prepare", [r for r in early_rows if r.rule_id not in raw_ids])
        if ok:
            pub.write(PREPARED_EVENTS, prepare.prepare_events(raw[schemas.EVENTS]))
            pub.write(PREPARED_ORDERS, prepare.prepare_orders(raw[schemas.ORDERS]))
            prepared = {t: pub.read(PREPARED[t]) for t in PREPARED}
            stage_rules = quality.select_rules(rules, stage="prepared")
            rows = []
            for t, df in prepared.items():
                own = [r for r in stage_rules if r.table_name == t]
                if own:
                    rows.extend(quality.table_findings(df, own, typed=True).collect())
            ok = record("prepared", sorted(rows, key=lambda r: r.rule_id))
        if ok:
            counts = {t: pub.write(STORED[t], prepared[t]).metrics["rows"] for t in STORED}
            stored = {t: pub.read(STORED[t]) for t in STORED}
            ok = record("stored", stored_findings(stored, counts, quality.select_rules(rules, stage="stored")))
        if ok:
            events, orders = stored[schemas.EVENTS], stored[schemas.ORDERS]
            pub.write(EVENTS_WITH_REVENUE_CSV, revenue.events_with_revenue(events, orders), fmt="csv")
            _publish_reports(pub, build_reports(events, orders))
            pub.commit()
    finally:
        pub.abandon()
    findings = _rows_frame(spark, evaluated, schemas.STAGED_FINDINGS_SCHEMA)
    return RunResult(findings, failed, pub.run_id)


def end_to_end_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole batch job; returns the evaluated rule rows.

    The rows show where a failed run stopped (a blocking row with
    passed = false); `run_batch(...).raise_if_failed()` is the form that
    fails the calling job.
    """
    return run_batch(spark, data_dir, root).findings


def rerun_after_stop(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the job again after a crash or a failed gate.

    A stopped run never committed, so its folders are invisible and a new
    run replaces nothing until it commits; the outputs then equal those of
    one uninterrupted run, and running twice publishes identical data.
    """
    return run_batch(spark, data_dir, root).findings


def order_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the landed order export into the keyed current orders table; return the new table.

    The export is typed as in prepare_orders; the merged table is published
    as a new version, so readers switch from the old table to the new one
    in one step.
    """
    export = jobs.prepared_orders(spark, data_dir)
    if CURRENT_ORDERS in current_versions(spark, root):
        current = read_published(spark, CURRENT_ORDERS, root)
    else:
        current = spark.createDataFrame([], export.schema)
    pub = Publication(spark, root)
    try:
        merged = upsert.upsert_orders(current, export).drop("average_revenue_for_month")
        pub.write(CURRENT_ORDERS, prepare.with_monthly_mean(merged))
        pub.commit()
    finally:
        pub.abandon()
    return pub.read(CURRENT_ORDERS)


# Reference SQL (DuckDB, over views named after the landed tables): the row
# count of each published report, used by the tests to check report_bundle.
REPORT_BUNDLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, COUNT(*) AS rows FROM ({sql})"
    for name, sql in (
        ("funnel_overall", funnels.FUNNEL_OVERALL_SQL),
        ("funnel_by_user", funnels.FUNNEL_BY_USER_SQL),
        ("weekly_revenue", revenue.WEEKLY_REVENUE_SQL),
        ("page_views", traffic.PAGE_VIEWS_SQL),
    )
)


def _stored_rules_sql() -> str:
    events_sql, orders_sql = prepare.PREPARED_EVENTS_SQL, prepare.PREPARED_ORDERS_SQL
    e_cols = schemas.PREPARED_EVENTS_SCHEMA.fieldNames()
    o_cols = schemas.PREPARED_ORDERS_SCHEMA.fieldNames()

    def null_count(table: str, cols: list[str]) -> str:
        arms = " ".join(f"WHEN '{c}' THEN {c} IS NULL" for c in cols)
        return f"(SELECT COUNT(*) FILTER (WHERE CASE r.column_name {arms} END) FROM {table})"

    return f"""
WITH r AS (SELECT * FROM quality_rules WHERE stage = 'stored'),
pe AS ({events_sql}),
po AS ({orders_sql}),
v AS (
  SELECT r.rule_id, r.table_name, r.rule, r.column_name,
         CASE WHEN r.blocking THEN 'blocking' ELSE 'advisory' END AS severity,
         CAST(CASE r.rule
           WHEN 'row_count_matches' THEN 0
           WHEN 'unique' THEN (SELECT COUNT(*) FROM (
               SELECT order_id FROM po WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1))
           WHEN 'not_null' THEN CASE r.table_name
               WHEN 'shop_events' THEN {null_count('pe', e_cols)}
               ELSE {null_count('po', o_cols)} END
           WHEN 'non_empty' THEN CASE WHEN (CASE r.table_name
               WHEN 'shop_events' THEN (SELECT COUNT(*) FROM pe) ELSE (SELECT COUNT(*) FROM po) END) = 0
               THEN 1 ELSE 0 END
           WHEN 'required_columns' THEN len(list_filter(r.allowed, lambda c: NOT list_contains(
               CASE r.table_name WHEN 'shop_events' THEN {list(e_cols)} ELSE {list(o_cols)} END, c)))
         END AS BIGINT) AS violations
  FROM r
)
SELECT table_name, rule, column_name, severity, violations, violations = 0 AS passed
FROM v ORDER BY rule_id
"""


# Reference SQL (DuckDB, over views named after the landed tables): the
# stored-stage rules of loaded_gate, stored tables being the prepared ones.
LOADED_GATE_SQL = _stored_rules_sql()

# Reference SQL (DuckDB, over views named after the landed tables): every
# stage's rule rows, a stage appearing only when all earlier stages passed
# their blocking rules. Stored tables equal the prepared ones, row for row.
END_TO_END_RUN_SQL = f"""
WITH raw AS MATERIALIZED ({quality.landed_rules_sql("stage = 'raw'")}),
prep AS MATERIALIZED ({quality.landed_rules_sql("stage = 'prepare'")}),
prepared AS MATERIALIZED ({jobs.PREPARED_CHECK_SQL}),
stored AS MATERIALIZED ({LOADED_GATE_SQL}),
gates AS MATERIALIZED (
  SELECT (SELECT COUNT(*) FROM raw WHERE severity = 'blocking' AND NOT passed) = 0 AS raw_ok,
         (SELECT COUNT(*) FROM prep WHERE severity = 'blocking' AND NOT passed) = 0 AS prep_ok,
         (SELECT COUNT(*) FROM prepared WHERE severity = 'blocking' AND NOT passed) = 0 AS prepared_ok
)
SELECT 'raw' AS stage, raw.* FROM raw
UNION ALL SELECT 'prepare', prep.* FROM prep, gates WHERE raw_ok
UNION ALL SELECT 'prepared', prepared.* FROM prepared, gates WHERE raw_ok AND prep_ok
UNION ALL SELECT 'stored', stored.* FROM stored, gates WHERE raw_ok AND prep_ok AND prepared_ok
"""
