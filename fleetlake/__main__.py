"""Run one job from the command line.

    python -m fleetlake fleetlake.plans.orders:customer_orders /data/pos --show 20
    python -m fleetlake fleetlake.plans.weather:zero_sales_days /data/pos --out /reports/zero

A job is any function of (spark, data_dir) in the package.  ``--out`` writes
the result as Parquet to a new folder (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import importlib

from fleetlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fleetlake")
    parser.add_argument("job", help="module:function, e.g. fleetlake.plans.sales:daily_sales")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
