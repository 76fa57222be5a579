"""Command line: run one job or report and write its result.

    python -m rivulet list
    python -m rivulet run score_cohort --tables s3a://bucket/exports/2025-06-05 \\
        --output s3a://bucket/reports/score_cohort --format parquet

On a cluster, ship the package (``--py-files``) and run
``spark-submit rivulet/__main__.py run ...``; cluster settings come from the
submission, and ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rivulet.plans import JOBS
from rivulet.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and reports")
    run = commands.add_parser("run", help="run one job or report and write its result")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet exports")
    run.add_argument("--output", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    run.add_argument("--mode", default="errorifexists", help="save mode for the output")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    started_here = SparkSession.getActiveSession() is None
    spark = build_session(f"rivulet-{args.name}")
    try:
        result = JOBS[args.name](spark, args.tables)
        writer = result.write.format(args.format).mode(args.mode)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    finally:
        if started_here:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
