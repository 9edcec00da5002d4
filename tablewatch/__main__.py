"""Run one job from the command line:

    python -m tablewatch <job> <folder> [--show N] [--out PATH]

``folder`` holds the input tables as ``<table>.parquet``. The result is
printed (``--show``, default 20 rows) or written as Parquet (``--out``).
The exit code of ``quality_run`` is 1 if a stage, a check or a write failed.
``python -m tablewatch --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablewatch.plans import jobs
from tablewatch.session import configure, local_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--local", type=int, default=0, help="run on a local session with this many cores")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    if args.local:
        spark = local_session(cores=args.local)
    else:
        from pyspark.sql import SparkSession

        spark = configure(SparkSession.builder.getOrCreate())
    failed = False
    if args.job == "quality_run":
        report = jobs.daily_run(spark, args.folder)
        df, failed = report.added, not report.succeeded
    else:
        df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode("error").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return int(failed)


if __name__ == "__main__":
    sys.exit(main())
