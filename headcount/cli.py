"""Command-line runner: `python -m headcount JOB DATA_DIR [--param NAME=VALUE] [--output PATH]`.

Runs one job over a folder holding the raw tables and either writes its result as Parquet
(replacing the folder) or prints the first rows. `--param` sets a job's keyword parameter,
for example `--param as_of="2026-03-01 00:00:00"` for `roster_as_of`. Under `spark-submit`,
the session takes the cluster's settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from headcount import jobs


def available_jobs() -> dict:
    """Public job functions of `headcount.jobs`: name -> function(spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and name not in {
            "raw_employees",
            "typed_employees",
            "typed_costs",
            "typed_grid",
        }:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    names = sorted(available_jobs())
    parser = argparse.ArgumentParser(prog="headcount", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=names, help="job to run")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE", help="job parameter"
    )
    args = parser.parse_args(argv)

    job = available_jobs()[args.job]
    accepted = set(list(inspect.signature(job).parameters)[2:])
    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep or name not in accepted:
            parser.error(f"{args.job} takes parameters {sorted(accepted) or 'none'}, not {item!r}")
        params[name] = value

    spark = SparkSession.builder.appName(f"headcount-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
