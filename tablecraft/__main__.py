"""Run one job over a dataset folder and write its result as Parquet.

    spark-submit tablecraft/__main__.py province_access /data/survey /reports/province_access
    python -m tablecraft staff_lookup /data/survey /reports/staff --set 'ids=[3, 17]'
    python -m tablecraft housing_clean /data/sales /reports/clean --set out=/tables/clean_sales
    python -m tablecraft --list

``--set name=value`` gives a parameter of the job, as JSON or as plain text.  The
session comes from the submitting environment (master, shared
``spark.checkpoint.dir`` and the rest of the cluster settings).
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys


def job_parameters() -> dict[str, list[str]]:
    """The jobs and the names of their parameters."""
    from tablecraft.plans import jobs

    found = {}
    for name, function in inspect.getmembers(jobs, inspect.isfunction):
        parameters = list(inspect.signature(function).parameters)
        if not name.startswith("_") and function.__module__ == jobs.__name__ and parameters[:2] == ["spark", "root"]:
            found[name] = parameters[2:]
    return found


def _setting(text: str) -> tuple[str, object]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablecraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data", nargs="?", help="dataset folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="output folder for the result (must not exist)")
    parser.add_argument("--set", dest="settings", action="append", type=_setting, default=[], metavar="NAME=VALUE",
                        help="a parameter of the job; can be given several times")
    parser.add_argument("--list", action="store_true", help="list the jobs with their parameters and exit")
    args = parser.parse_args(argv)
    known = job_parameters()
    if args.list:
        print("\n".join(" ".join([name, *parameters]) for name, parameters in known.items()))
        return 0
    if args.job not in known or not args.data or not args.out:
        parser.error(f"give a job ({', '.join(list(known)[:5])}, ...), a dataset folder and an output folder")
    settings = dict(args.settings)
    if unknown := set(settings) - set(known[args.job]):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}; it has {', '.join(known[args.job]) or 'none'}")
    from pyspark.sql import SparkSession

    from tablecraft.plans import jobs

    spark = SparkSession.builder.appName(f"tablecraft-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.data, **settings).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
