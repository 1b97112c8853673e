"""Command line: run one report by name and show or write its rows.

    spark-submit --py-files tradewise.zip -m tradewise receivables_by_customer \\
        --data /data/erp --param category=Rice --param start=2024-01-01 \\
        --output /data/reports/receivables_by_customer --format parquet

    python -m tradewise --list
"""

from __future__ import annotations

import argparse
import json
import sys


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        if "=" not in pair:
            raise SystemExit(f"--param expects name=value, got {pair!r}")
        name, value = pair.split("=", 1)
        params[name.strip()] = None if value.strip().lower() in ("null", "none") else value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradewise", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("--data", help="folder holding <table>.parquet for every table")
    parser.add_argument("--param", action="append", default=[], help="name=value (repeatable)")
    parser.add_argument("--output", help="write rows here instead of showing them")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--list", action="store_true", help="list reports and their parameters")
    args = parser.parse_args(argv)

    from tradewise.plans import registry

    if args.list or not args.report:
        for name in sorted(registry.REPORTS):
            print(name, json.dumps(registry.describe(name), default=str))
        return 0
    if not args.data:
        parser.error("--data is required to run a report")

    from tradewise.schema import TradeTables
    from tradewise.session import build_session

    spark = build_session()
    tables = TradeTables.load(spark, args.data)
    df = registry.run_named_report(tables, args.report, args.output, args.format,
                                   **parse_params(args.param))
    if args.output is None:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
