"""Run one query by name: ``python -m odflow QUERY DATA_DIR [--output PATH]``.

Under spark-submit the session comes from the submit configuration; the
checkpoint folder is taken from ``spark.checkpoint.dir`` (or ``--checkpoint-dir``
when the session has none).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from odflow.plans import job, jobs
from odflow.sources.sinks import write_table
from odflow.streaming import jobs as streaming_jobs

SOURCES = (jobs, job, streaming_jobs)


def find_query(name: str):
    for module in SOURCES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m odflow", description=__doc__)
    parser.add_argument("query", help="query name, for example od_report or journey_segments")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="overwrite the result as a table at this path")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder if the session has none")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"odflow-{args.query}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = find_query(args.query)(spark, args.data_dir)
    if args.output:
        write_table(result, args.output, args.format)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
