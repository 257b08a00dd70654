"""Run one batch job from the command line.

    python -m synopflow JOB TABLES_DIR [--output PATH] [--show N] [--master URL]
    spark-submit synopflow/__main__.py JOB TABLES_DIR --output PATH

JOB is the name of a job in ``synopflow.plans`` (``--list`` prints them);
TABLES_DIR holds the stored tables. With ``--output`` the result is written
as Parquet (overwriting that folder); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from synopflow.plans import analyses, climate, exports, observations
from synopflow.session import build_session


def available_jobs() -> dict:
    """Jobs of the form job(spark, tables_dir) -> DataFrame, by name."""
    jobs = {}
    for module in (observations, climate, analyses, exports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="synopflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; use --list")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
