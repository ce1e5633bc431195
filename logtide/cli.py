"""Command line: list the ready-made queries or run one over a table folder.

    python -m logtide list
    python -m logtide run daily_course_clicks /data/weblogs --show 20
    python -m logtide run top_client_ips /data/weblogs --output /data/reports/top_ips
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtide.plans import access, counters, text, visits
from logtide.session import build_session

PLAN_MODULES = (access, counters, text, visits)
HELPERS = {"click_table", "sql_word_totals"}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public query functions of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in HELPERS or fn.__module__ != module.__name__:
                continue
            found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logtide", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name, fn in queries.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {summary}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'python -m logtide list'")
    spark = build_session(app_name=f"logtide-{args.query}", master=args.master)
    result = queries[args.query](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0
