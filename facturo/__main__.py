"""Run one job from the command line.

    python -m facturo monthly_consumption /data/exports/2025-12-31 --output /data/reports/monthly
    python -m facturo nightly_account_run /data/exports/2025-12-31

The job's result is written as Parquet to ``--output`` when given (replacing
what is there), otherwise its row count is printed. Spark settings come from
the usual places (``spark-submit --conf``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from facturo import jobs


def available_jobs() -> dict:
    """Public job functions of :mod:`facturo.jobs` taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        returns_frame = sig.return_annotation in ("DataFrame", jobs.DataFrame)
        if list(sig.parameters) == ["spark", "folder"] and returns_frame:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m facturo", description="Run one reporting job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding one <collection>.parquet per exported collection")
    parser.add_argument("--output", help="write the result here as Parquet (overwrites)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"facturo-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
