"""Command line: list jobs, run one job, or run Spark SQL with parameters.

    python -m nacflow list
    python -m nacflow run auths_by_day --root /data/nac [--out /tables/x --format parquet] [--show 20]
    python -m nacflow sql node_outcomes_since.sql --root /data/nac --param since=2026-11-24T00:00:00 \\
        --param min_attempts=1 [--out ... --format csv]

Outputs are written by the executors (Parquet, CSV with a header, or JSON
lines); ``--show`` prints only the first rows on the Spark driver.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from nacflow.jobs import CATALOG, resolve
from nacflow.session import build_session
from nacflow.sinks.files import write_csv, write_json_lines
from nacflow.sources.sql_files import run_sql


def _param(text: str):
    key, _, value = text.partition("=")
    for parse in (int, float, datetime.fromisoformat):
        try:
            return key, parse(value)
        except ValueError:
            continue
    return key, value


def _emit(df, args) -> None:
    if args.out:
        if args.format == "csv":
            write_csv(df, args.out)
        elif args.format == "json":
            write_json_lines(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nacflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for name in ("run", "sql"):
        p = sub.add_parser(name)
        p.add_argument("target", help="job name" if name == "run" else "SQL text, packaged .sql name or path")
        p.add_argument("--root", required=name == "run", help="folder holding <table>.parquet")
        p.add_argument("--master", default=None, help="omit under spark-submit")
        p.add_argument("--out")
        p.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
        p.add_argument("--show", type=int, default=0)
        if name == "sql":
            p.add_argument("--param", action="append", default=[], help="name=value (bound, not spliced)")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(CATALOG)))
        return 0
    spark = build_session(args.master, "nacflow-cli", shuffle_partitions=None if not args.master else 8)
    if args.command == "run":
        df = resolve(args.target)(spark, args.root)
    else:
        df = run_sql(spark, args.target, args.root, **dict(_param(p) for p in args.param))
    _emit(df, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
