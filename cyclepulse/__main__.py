"""Run one job over a data folder from the command line.

    python -m cyclepulse duration_by_weekday /data/trips --out /data/reports/weekday
    python -m cyclepulse --list

Without ``--out`` the first rows are printed; with it the result is written as Parquet to
a new folder, or added to an existing one with ``--mode append``. The Spark session comes from the environment
(``spark-submit`` settings or a local master).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cyclepulse import jobs


def job_names() -> list[str]:
    """Every job of ``cyclepulse.jobs`` taking (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="cyclepulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the trip tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"], help="what to do if --out exists")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        for n in names:
            print(n)
        return 0
    if args.job not in names or not args.folder:
        parser.error(f"choose a job from --list and give a folder (got {args.job!r})")
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"cyclepulse-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode(args.mode).parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
