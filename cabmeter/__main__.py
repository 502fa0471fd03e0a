"""Run one named job on a data folder.

    python -m cabmeter JOB DATA_DIR [--set NAME=VALUE ...] [--output PATH] [--show N]
    python -m cabmeter --list

``--list`` names each job's settings.  With ``--output`` the result is written there as Parquet; otherwise the
first N rows are printed.  The session comes from ``spark-submit`` or the
environment; set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cabmeter", description="Run a cabmeter job on a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result to this path as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    parser.add_argument("--list", action="store_true", help="list job names with their settings and exit")
    args = parser.parse_args(argv)

    from cabmeter.plans.catalog import jobs, parse_setting, settings

    known = jobs()
    if args.list:
        for name, job in known.items():
            options = "".join(f" [{p.name}={p.default}]" for p in settings(job).values())
            print(f"{name:36s} {job.__doc__.strip().splitlines()[0]}{options}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job name and a data folder are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        chosen = dict(parse_setting(known[args.job], text) for text in args.set)
    except ValueError as error:
        parser.error(str(error))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cabmeter-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir, **chosen)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
