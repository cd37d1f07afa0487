"""Run one job from the command line.

    python -m aerobook top_routes /data/bookings --show 10
    python -m aerobook build_manifest /data/bookings --out /data/out/manifest

With ``--out`` the result is written as Parquet (replacing what is there);
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aerobook.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "pipeline"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerobook", description="Run one aerobook job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"aerobook-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
