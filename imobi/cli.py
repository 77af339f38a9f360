"""Command line: run any report or job by name over a data folder.

    python -m imobi list
    python -m imobi run price_by_location --data /data/listings --show 20
    python -m imobi run run_all_reports --data /data/listings --out /shared/reports

The session comes from ``spark-submit`` or the local defaults; jobs that
publish tables write below ``spark.checkpoint.dir`` (or ``--out``).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from imobi.plans import operator_runs as OP
from imobi.plans import runners as P
from imobi.streaming import runners as SR

Runner = Callable[[SparkSession, str], DataFrame]


def available() -> dict[str, Runner]:
    """Every runnable report and job, by name."""
    found: dict[str, Runner] = {}
    for module in (OP, P, SR):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            key = f"job_{name[:-len('_job')]}" if name.endswith("_job") else name
            found[key] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="imobi", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding the listing tables")
    run.add_argument("--out", help="shared folder for published tables and checkpoints")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name, fn in queries.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if args.name not in queries:
        print(f"unknown report {args.name!r}; try 'list'", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"imobi-{args.name}")
    if args.out:
        builder = builder.config("spark.checkpoint.dir", args.out)
    spark = builder.getOrCreate()
    df = queries[args.name](spark, args.data)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        df.write.format("noop").mode("overwrite").save()
    return 0
