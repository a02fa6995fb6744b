"""Run one job and store its result.

    python -m marketbars plans.metrics_jobs.enrich_bars <tables folder> <output folder> [--format parquet]

The job is named by its module path below ``marketbars`` and called with
the session and the tables folder; its result is written to the output
folder (which must not exist yet).  On a cluster, submit this file with
``spark-submit`` and the package on the Python path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function for ``module.path.function`` below the package."""
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"name the job with its module, e.g. plans.metrics_jobs.{job}")
    return getattr(importlib.import_module(f"marketbars.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marketbars", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function below marketbars, e.g. plans.report_jobs.top_movers")
    parser.add_argument("tables", help="folder holding bar_extracts, fetch_runs, symbols, quotes_wide")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, orc)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"marketbars {args.job}").getOrCreate()
    writer = job(spark, args.tables).write.format(args.format).mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
