"""Run one job from the command line and store or show its result.

    spark-submit --py-files contrail.zip --conf spark.checkpoint.dir=hdfs:///shared/ck \\
        contrail/__main__.py route_report /data/airline --out /data/reports/route_report

    python -m contrail --list
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from contrail import jobs


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder of source tables")
    parser.add_argument("--out", help="write the result as Parquet here (default: show it)")
    parser.add_argument("--params", default="{}", help="job parameters as a JSON object")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir, **json.loads(args.params))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
