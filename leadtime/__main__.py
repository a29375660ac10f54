"""Run one job from the command line.

    spark-submit --py-files leadtime.zip leadtime/__main__.py JOB SOURCE_DIR [--output DIR]
    python -m leadtime JOB SOURCE_DIR [--output DIR] [--show N]

``JOB`` is one of the names printed by ``python -m leadtime --list``.  With ``--output``
the result is written as a new committed version of a stored table in ``DIR`` (Parquet,
or headed CSV with ``--csv``); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from leadtime.model import jobs as model_jobs
from leadtime.model import promises, retraining
from leadtime.plans import (cities, explore, features, history, kpis, monitor, prepare, profile, requests, reviews,
                            service)
from leadtime.streaming import requests as request_streams

JOB_MODULES = (prepare, explore, profile, monitor, kpis, cities, service, features, history, reviews, requests,
               model_jobs, promises, retraining, request_streams)


# Stream jobs return a DataFrame of their sink, or the running queries.
STREAM_JOBS = ("score_request_stream", "daily_request_counts")


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, source_dir, ...)`` and
    return a DataFrame, plus the stream jobs."""
    import inspect
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "DataFrame | None")
            if name == "request_stream":  # the raw stream source, not a job
                continue
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and (returns_frame or name in STREAM_JOBS):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="leadtime", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output", help="folder of a stored table to write the result to")
    parser.add_argument("--csv", action="store_true", help="write headed CSV instead of Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    from leadtime.session import build_session
    from leadtime.sources import store
    spark = build_session()
    result = jobs[args.job](spark, args.source_dir)
    if not hasattr(result, "write"):
        print(f"{args.job} started streaming queries: {result}")
        return 0
    if args.output:
        store.write_table(result, args.output, fmt="csv" if args.csv else "parquet")
        print(f"{args.job}: written to {args.output}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
