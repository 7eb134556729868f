"""Run one clinlake job from the command line and write its result as Parquet.

    python -m clinlake JOB SOURCE_DIR OUTPUT_DIR

JOB is ``module.function`` under ``clinlake.plans`` (for example
``gold.summary`` or ``pipeline.end_to_end``); SOURCE_DIR holds the input
tables as ``{name}.parquet``.  ``python -m clinlake --list`` prints the jobs.
``--lakehouse DIR`` names the folder of the layer tables and run log, so that a
later job continues where this one ended; the session needs a catalog that lasts.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from clinlake.sinks.tables import Lakehouse

MODULES = ("pages", "bronze", "silver", "gold", "history", "extract", "live", "audits", "privacy", "storage", "pipeline")


def jobs() -> dict:
    out = {}
    for name in MODULES:
        module = importlib.import_module(f"clinlake.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not attr.startswith("_") and params[:2] == ["spark", "source_dir"]:
                out[f"{name}.{attr}"] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clinlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the runnable jobs")
    parser.add_argument("--lakehouse", metavar="DIR", help="shared folder of the layer tables and the run log")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or '').strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.source_dir or not args.output_dir:
        parser.error("give a job from --list, a source folder and an output folder")
    spark = SparkSession.builder.appName(f"clinlake {args.job}").getOrCreate()
    job, options = available[args.job], {}
    if args.lakehouse:
        if "lakehouse" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no layer tables")
        options["lakehouse"] = Lakehouse(spark, args.lakehouse)
    job(spark, args.source_dir, **options).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
