"""Run one job from the command line.

    python -m dqloop JOB FOLDER [--rows N] [--out FOLDER] [--as-of DATE] [--run-id NAME]

FOLDER holds the input tables as ``<name>.parquet``.  The job's result is
printed.  Jobs write their tables to a new folder under
``spark.checkpoint.dir``; those that keep tables from call to call take ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from dqloop.plans import current_records, enrich, history, incremental_scan, landing, profile, repair, review, scan, streams

MODULES = (scan, repair, profile, landing, streams, enrich, history, review, current_records, incremental_scan)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dqloop", description="Run one data-quality job.")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--out", dest="out_dir", help="folder for tables that last from call to call")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="date after which dates are in the future")
    parser.add_argument("--run-id", help="name of the run; the same name replaces or resumes it")
    args = vars(parser.parse_args(argv))
    job, folder, rows = find_job(args.pop("job")), args.pop("folder"), args.pop("rows")
    options = {name: value for name, value in args.items() if value is not None}
    unknown = sorted(options.keys() - inspect.signature(job).parameters.keys())
    if unknown:
        parser.error(f"{job.__name__} takes no {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"dqloop-{job.__name__}").getOrCreate()
    job(spark, folder, **options).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
