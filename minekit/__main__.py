"""Run one job from the command line.

    python -m minekit JOB DATA_DIR [--out RESULT_DIR] [--master URL] [--show N]

JOB is a job name such as ``corpus_pmi`` or ``ppr_converged`` (``--list``
prints them all). DATA_DIR holds the job's tables as ``<table>.parquet``. The
result is written as parquet to RESULT_DIR when given, otherwise its first
rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from minekit.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m minekit", description="Run one minekit job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result table here (parquet, replaced)")
    parser.add_argument("--master", help="Spark master URL; the cluster default when omitted")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.data_dir:
        parser.error("DATA_DIR is required")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"minekit-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
