"""Command line: list the jobs, or run one over a tables folder.

    python -m faresight list
    python -m faresight run monthly_revenue_growth s3://bucket/export --show 20
    python -m faresight run warehouse_clean_rides s3://bucket/export --out s3://bucket/clean/rides

``--out`` writes Parquet and refuses to replace an existing path.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from faresight.plans import jobs


def job_names() -> list[str]:
    """Names of the jobs that take (spark, tables_dir)."""
    names = []
    for name in jobs.__all__:
        fn = getattr(jobs, name)
        if inspect.isfunction(fn) and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="faresight", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"faresight-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
