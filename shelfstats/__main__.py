"""Run one job over a folder of tables from the command line.

    python -m shelfstats --list
    python -m shelfstats JOB TABLES_DIR [--out PATH] [--show N]

With ``--out`` the result is written as Parquet to a new folder; otherwise
the first rows are printed.  The session comes from ``spark-submit`` or the
environment, so cluster settings stay with the caller; a batch run starts no
web UI.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from shelfstats.plans import catalog, ingest, jobs, reports


def available_jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the plans modules."""
    found = {}
    for module in (jobs, reports, ingest):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def as_frame(spark: SparkSession, result) -> DataFrame:
    """The DataFrame a job produced: itself, a stored table's rows, or the
    main output of a report object."""
    if isinstance(result, DataFrame):
        return result
    if isinstance(result, str):
        return catalog.stored(spark, result)
    for name in ("totals", "breadth", "rows"):
        if hasattr(result, name):
            return getattr(result, name)
    raise TypeError(f"cannot show a {type(result).__name__}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named job and show or store its result."""
    parser = argparse.ArgumentParser(prog="python -m shelfstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    spark = (SparkSession.builder.appName(f"shelfstats-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = as_frame(spark, found[args.job](spark, args.tables_dir))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
