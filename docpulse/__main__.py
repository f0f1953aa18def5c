"""Run a docpulse job from the command line.

    python -m docpulse JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

JOB is a function name in :mod:`docpulse.jobs` (for example
``daily_active_users`` or ``ingest_all_runs``).  With ``--out`` the result is
written as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from docpulse import jobs
from docpulse.session import build_session


def _is_job(fn) -> bool:
    """A function of (spark, source_dir) whose other parameters all have defaults."""
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "source_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and _is_job(fn)}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m docpulse", description="Run a docpulse job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = known[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
