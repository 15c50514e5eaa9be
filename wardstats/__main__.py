"""Run one job from the command line.

    python -m wardstats long_stays /data/hospital --show 20
    python -m wardstats price_band_check /data/hospital --out /data/reports/band.parquet
    python -m wardstats max_item_usage /data/hospital --explain

The job's result is shown or written as Parquet (to a path that must not exist).
"""

from __future__ import annotations

import argparse
import sys

from wardstats.plans import activity, audits, billing, changes, estimates, extracts, feeds, history, loading, models, reports
from wardstats.session import local_session
from wardstats.streaming import feeds as streams

MODULES = (reports, audits, billing, activity, feeds, changes, loading, estimates, models, history, extracts, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardstats", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("location", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    result = find_job(args.job)(spark, args.location)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
