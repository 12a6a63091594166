"""Run one job from the command line and write its result as Parquet.

    python -m factorpanel.plans panel_factors.daily_factor_panel \\
        --data-dir /data/vendor_tables --out /data/daily_factor_panel

The job is named as ``<module>.<function>`` inside ``factorpanel.plans``; the Spark session comes
from the usual ``spark-submit`` settings.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from factorpanel.sources.writers import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m factorpanel.plans")
    parser.add_argument("job", help="<module>.<function>, e.g. panel_factors.change")
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"factorpanel.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    write_table(job(spark, args.data_dir), args.out)


if __name__ == "__main__":
    main()
