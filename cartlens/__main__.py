"""Command line: run the batch job on a data folder.

    python -m cartlens run DATA_DIR [--output DIR]

Prints one line per evaluated rule. Exits with status 1 when a blocking rule
failed (nothing is published then) and 0 when every output was published.
"""

from __future__ import annotations

import argparse
import sys

from cartlens.session import OUTPUT_DIR_KEY, build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="validate, type, load and publish one data folder")
    run.add_argument("data_dir", help="folder holding shop_events, shop_orders and quality_rules")
    run.add_argument("--output", help="root folder for published datasets")
    args = parser.parse_args(argv)

    spark = build_session(conf={OUTPUT_DIR_KEY: args.output} if args.output else None)
    from cartlens.plans.batch import run_batch

    result = run_batch(spark, args.data_dir)
    for r in result.findings.collect():
        status = "ok" if r.passed else "FAILED"
        print(f"{r.stage:9s} {r.severity:8s} {r.table_name}.{r.rule}({r.column_name or ''}) "
              f"violations={r.violations} {status}")
    if result.failed_stage:
        print(f"stopped at stage {result.failed_stage!r}; nothing was published", file=sys.stderr)
        return 1
    print(f"published run {result.run_id}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
