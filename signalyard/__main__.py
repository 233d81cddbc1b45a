"""Run one job over a folder of stored tables and write its result as parquet.

    python -m signalyard JOB TABLES_DIR OUTPUT [--master local[8]]
    spark-submit signalyard/__main__.py JOB TABLES_DIR OUTPUT

JOB is the name of a job function in ``signalyard.plans`` (for example
``hourly_call_stats`` or ``status_board``). OUTPUT must not exist yet: the result
is written there once and nothing existing is replaced.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from signalyard.plans import avro_feeds, calls, network, streams, transit
from signalyard.session import build_session

# Where job names are looked up, in order: a stream job shadows the batch job of
# the same name (the flagship), as the stream is the job's own form.
PLAN_MODULES = [streams, calls, transit, network, avro_feeds]


def find_job(name: str):
    """The job function called ``name``; private helpers and the ``run_`` helpers,
    which return more than a DataFrame, are not jobs."""
    if name.startswith(("_", "run_")):
        raise SystemExit(f"not a job: {name}")
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="signalyard", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None,
                        help="master for a new session (default: the active or submitted one)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = build_session(args.master or "local[*]")
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
