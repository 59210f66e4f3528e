"""Command line: run one analysis job, or the report, against a data folder.

    spark-submit bazaarlens/cli.py list
    spark-submit bazaarlens/cli.py run rfm_segment_shares --data /data/marketplace --out /data/out/shares
    spark-submit bazaarlens/cli.py report --data /data/marketplace --out /data/out/report

``run`` writes the job's result as Parquet at ``--out`` (replacing earlier
output); ``report`` writes the eight report tables under ``--out``. The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever spark-submit passes.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.plans import jobs

# Job functions of (spark, base_dir) that return a result table.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and not name.startswith("_")
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="bazaarlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    report = sub.add_parser("report", help="write the eight report tables")
    report.add_argument("--data", required=True)
    report.add_argument("--csv", action="store_true", help="--data holds <table>.csv instead of Parquet")
    report.add_argument("--out", required=True)
    report.add_argument("--as-of", default=None, help="recency reference time (default: now)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"bazaarlens-{args.command}").getOrCreate()
    if args.command == "run":
        JOBS[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        write = jobs.marketplace_report_from_csv if args.csv else jobs.marketplace_report
        write(spark, args.data, output_dir=args.out, as_of=args.as_of).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
