"""Run one job from the command line.

    python -m dealsmith JOB BASE_DIR [--out PATH] [--format parquet] [--show N] [--explain]

``JOB`` is a job of ``dealsmith.plans`` (``catalogue``, ``events`` or ``jobs``) such as
``search_by_discount`` or ``serving_refresh_job``; ``BASE_DIR`` is the folder of landed tables.
The result is written to ``--out`` or, without it, its first rows are printed; ``--explain``
prints the formatted physical plan instead of running the job's final step.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dealsmith.plans import catalogue, events, jobs

MODULES = (catalogue, events, jobs)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dealsmith", description="Run one dealsmith job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--explain", action="store_true", help="print the physical plan and stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"dealsmith-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.base_dir)
    if args.explain:
        result.explain("formatted")
        return 0
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
