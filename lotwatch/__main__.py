"""Command line: run one named job over a folder of tables.

    python -m lotwatch JOB ROOT [--output DIR] [--as-of YYYY-MM-DD] [--min-rows N] [--show N]

The result is written as Parquet to ``--output`` (replacing it) or, without it,
its first rows are printed.  ``python -m lotwatch --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lotwatch.config import AS_OF_CONF, MIN_ROWS_CONF
from lotwatch.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lotwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--as-of")
    parser.add_argument("--min-rows", type=int)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    # Batch jobs need no web interface, so none is started.
    builder = SparkSession.builder.appName(f"lotwatch-{args.job}").config("spark.ui.enabled", "false")
    if args.as_of:
        builder = builder.config(AS_OF_CONF, args.as_of)
    if args.min_rows is not None:
        builder = builder.config(MIN_ROWS_CONF, str(args.min_rows))
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
