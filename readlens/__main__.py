"""Run one job from the command line and write its result.

    python -m readlens JOB TABLES_DIR OUTPUT_DIR [--format parquet|csv|json]

``TABLES_DIR`` holds the landed tables (``read_events.parquet`` and the
others); the result is written to ``OUTPUT_DIR`` in the chosen format.
``python -m readlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from readlens.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="readlens", description="Reader-engagement analytics jobs on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output_dir", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"readlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_dir)
    else:
        getattr(writer, args.format)(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
