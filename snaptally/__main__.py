"""Command-line runner: ``python -m snaptally JOB BASE [--out PATH] [--show N]``.

A lookup from :mod:`snaptally.operators.lookups` is run the same way, with what
it looks up: ``python -m snaptally winner_of BASE --precinct NAME``.

JOB is the name of a job in :mod:`snaptally.plans` or
:mod:`snaptally.streaming.jobs` (``python -m snaptally --list`` prints them);
BASE is the folder holding ``tally_feed.parquet`` and the request batches.
The result is written as Parquet to ``--out`` or shown on the console.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from pyspark.sql import SparkSession

from snaptally.operators import lookups
from snaptally.plans import analytics, corrections, loading
from snaptally.sources import read_feed
from snaptally.streaming import jobs as stream_jobs

_MODULES = (analytics, corrections, loading, stream_jobs)


def available_jobs() -> dict:
    """Every public job of (spark, base) by name."""
    found = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "base"]:
                found[name] = fn
    return found


def available_lookups() -> dict:
    """Every lookup of (feed, values to look up) by name."""
    return {name: fn for name, fn in vars(lookups).items()
            if inspect.isfunction(fn) and fn.__module__ == lookups.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m snaptally", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("base", nargs="?", help="folder with the feed and request tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--precinct")
    parser.add_argument("--candidate")
    parser.add_argument("--category", help="ALL or a candidate")
    parser.add_argument("--time", dest="t", type=_dt.datetime.fromisoformat,
                        help="snapshot time, as 2020-11-04T06:00:00")
    parser.add_argument("--day", type=_dt.date.fromisoformat, help="as 2020-11-04")
    parser.add_argument("--threshold", type=int, help="votes to reach")
    args = parser.parse_args(argv)
    jobs = available_jobs() | available_lookups()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:42s} {doc}")
        return 0
    if args.job not in jobs or not args.base:
        parser.error(f"unknown job {args.job!r} or missing base folder; see --list")
    job = jobs[args.job]
    given = {name: getattr(args, name)
             for name in ("precinct", "candidate", "category", "t", "day", "threshold")
             if getattr(args, name) is not None}
    places = (None,) if args.job in available_lookups() else (None, None)
    try:
        inspect.signature(job).bind(*places, **given)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    spark = SparkSession.builder.appName(f"snaptally-{args.job}").getOrCreate()
    if args.job in available_lookups():
        df = job(read_feed(spark, args.base), **given)
    else:
        df = job(spark, args.base, **given)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
