"""Command line: run the full build, or any single job, over a folder of raw exports.

    python -m cyclebook build <exports folder> <output folder>
    python -m cyclebook run <job name> <exports folder> <output folder>

``build`` stores every mart and ledger under the output folder and writes the balance
report next to them; ``run`` writes one job's result as Parquet. The session comes from
``spark-submit`` settings when present, else a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _job_names() -> list[str]:
    from cyclebook import jobs

    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cyclebook", description="Subscription billing jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build every table and the balance report")
    b.add_argument("exports")
    b.add_argument("output")
    r = sub.add_parser("run", help="run one job and write its result as Parquet")
    r.add_argument("job", choices=_job_names())
    r.add_argument("exports")
    r.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        from cyclebook.session import build_session

        spark = build_session()
    from cyclebook.sources.store import VersionedTable

    if args.command == "build":
        from cyclebook.plans.build import full_build
        from cyclebook.sources.tables import read_raw_tables

        report = full_build(spark, read_raw_tables(spark, args.exports), args.output)
        VersionedTable(spark, f"{args.output.rstrip('/')}/balance_report").commit(report)
    else:
        from cyclebook import jobs

        VersionedTable(spark, args.output).commit(getattr(jobs, args.job)(spark, args.exports))
    return 0


if __name__ == "__main__":
    sys.exit(main())
