"""Run a ready-made job from the command line.

    python -m tidewell.run JOB TABLES_FOLDER [--rows N] [--output FOLDER] [--master URL]

JOB is the name of a job function in ``tidewell.plans`` (for example
``best_rated_titles`` or ``graph_components``); TABLES_FOLDER holds one
``<table>.parquet`` per table. The result is shown, or written as Parquet to a new
``--output`` folder. ``--list`` prints the available job names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tidewell.plans
from tidewell.session import build_session

_HELPERS = {"tables", "stored", "result_path", "fresh_result_folder", "airport_graph"}


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions ``(spark, base) -> DataFrame`` of every ``tidewell.plans`` module."""
    jobs: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(tidewell.plans.__path__):
        if info.name == "common":
            continue
        module = importlib.import_module(f"tidewell.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS
                    and params[:2] == ["spark", "base"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewell.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master URL; the submitting environment decides when omitted")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
