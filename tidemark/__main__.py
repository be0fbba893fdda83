"""Command-line runner for the jobs.

    python -m tidemark list
    python -m tidemark show awards.age_by_race --folder /data/raw -n 20
    python -m tidemark run fraud.key_audit --folder /data/raw --output /data/out/key_audit \\
        [--format parquet|csv|json] [--overwrite]

With ``spark-submit`` the same arguments follow the path of this file.  The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever the submitter configured.  ``run`` writes the job's
result with Spark's writers (CSV with the lossless options of
``tidemark.sources.files``); it refuses an existing output folder unless
``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import awards, fraud, housing, views
from tidemark.sources.files import write_csv, write_json_lines
from tidemark.streaming import jobs as streams

_MODULES = {"awards": awards, "fraud": fraud, "housing": housing, "views": views, "streams": streams}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public ``job(spark, folder, ...)`` of the plan and stream modules."""
    found = {}
    for prefix, module in _MODULES.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[f"{prefix}.{name}"] = fn
    return dict(sorted(found.items()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run tidemark jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    show = sub.add_parser("show", help="print the first rows of a job's result")
    show.add_argument("job")
    show.add_argument("--folder", required=True, help="folder holding <table>.parquet")
    show.add_argument("-n", type=int, default=20)
    run = sub.add_parser("run", help="write a job's result to a folder")
    run.add_argument("job")
    run.add_argument("--folder", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", required=True)
    run.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    run.add_argument("--overwrite", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:45s} {summary}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.command == "show":
        result.show(args.n, truncate=False)
        return 0
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.format == "csv":
        write_csv(result, args.output, header=True, mode=mode)
    elif args.format == "json":
        write_json_lines(result, args.output, mode=mode)
    else:
        result.write.mode(mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
