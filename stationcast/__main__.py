"""Run one named job from the command line and write its result.

    spark-submit --py-files stationcast.zip stationcast/__main__.py JOB BASE_DIR OUT_DIR

(or ``python -m stationcast ...`` for a local run). BASE_DIR holds the
input tables as ``{table}.parquet``; the job's result is written as
Parquet to OUT_DIR, replacing earlier output. ``--list`` prints the job
names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stationcast.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stationcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not (args.base_dir and args.out_dir):
        parser.error("give a job name from --list, BASE_DIR and OUT_DIR")
    # The master, checkpoint folder and resources come from spark-submit or
    # the cluster's defaults.
    spark = SparkSession.builder.appName(f"stationcast-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.base_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
