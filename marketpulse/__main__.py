"""Run one job over a folder of stored tables.

    python -m marketpulse plans.serving:top_products /data/tables
    python -m marketpulse plans.backfill:minute_metrics_backfill /data/tables --out /data/out/minutes

Under spark-submit, ship the package with ``--py-files`` and submit this
file with the same arguments.

A job is named as ``<module below marketpulse>:<function>`` and must take
``(spark, tables_dir)``.  Without ``--out`` the first rows are printed;
with it the result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function below marketpulse, e.g. plans.serving:top_products")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet data sets")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"marketpulse.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"marketpulse {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
