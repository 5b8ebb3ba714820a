"""Run one job from the command line.

    python -m lotwise <job> <source_dir> [--show N] [--out PATH]

``source_dir`` holds the raw Parquet tables. Without ``--out`` the first rows
are printed; with it the whole result is written as Parquet to the new
folder PATH.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lotwise import jobs


def available_jobs() -> dict[str, object]:
    """Public job functions of ``lotwise.jobs`` that take (spark, source_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m lotwise", description="Run one occupancy warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", help="new folder to write the whole result to, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lotwise-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
