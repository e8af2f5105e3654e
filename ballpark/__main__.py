"""Run one query from the command line.

    python -m ballpark QUERY TABLES_DIR [--out PATH] [--show N]

Reads the tables under TABLES_DIR, runs QUERY (any function of
:mod:`ballpark.jobs`) and writes the result as Parquet to PATH, or prints its
first N rows.  Jobs that write tables use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from ballpark import jobs
from ballpark.session import build_session


def _queries() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    queries = _queries()
    parser = argparse.ArgumentParser(prog="python -m ballpark", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--shared-dir", help="shared folder for written tables, if the session has none")
    args = parser.parse_args(argv)
    if args.shared_dir:
        spark = build_session(args.shared_dir)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("ballpark").getOrCreate()
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
