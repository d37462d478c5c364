"""Run one job over a telemetry folder and write its result as Parquet.

    python -m fleetlens JOB ROOT OUTPUT [--master local[8]]
    python -m fleetlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlens.plans import catalog_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = catalog_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.root and args.output):
        parser.error("JOB, ROOT and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from fleetlens.session import build_session
    spark = build_session(args.master)
    jobs[args.job](spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
