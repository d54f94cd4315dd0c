"""Run one job over a folder of tables from the command line.

    python -m tallyframe page_views_by_hour /data/tables --show 24
    spark-submit --py-files tallyframe.zip tallyframe/__main__.py word_count /data/tables --output /data/out/wc

The job is looked up by name in the text, flight and page-view job modules.
With ``--output`` the result is written there as Parquet (the path must not
exist); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallyframe.plans import flights, pageviews, text

JOB_MODULES = (text, flights, pageviews)


def is_job(candidate) -> bool:
    """A job is a public function taking ``(spark, tables_dir)``."""
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    return list(inspect.signature(candidate).parameters)[:2] == ["spark", "tables_dir"]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if job is not None and is_job(job):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. word_count or air_delay_table_refresh")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tallyframe {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
