"""Run one job over a folder of Parquet tables and write its result.

    python -m trifold <job> <tables_dir> <output_dir>

``<job>`` is a function name of :mod:`trifold.jobs` (``--list`` prints them).
The result is written as Parquet to ``<output_dir>``, which must not exist.
Set ``spark.checkpoint.dir`` to a shared folder when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from trifold import jobs


def available() -> dict:
    helpers = {"table", "graph", "frozen_graph", "edge_pairs_stream", "count_lines_stream"}
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in helpers
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trifold", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"trifold {args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
