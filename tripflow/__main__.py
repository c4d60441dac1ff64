"""Runs one job on a folder of tables: ``python -m tripflow JOB TABLES_DIR [--out PATH | --show N]``.

Submit it with ``spark-submit`` on a cluster; the session comes from the
submit settings, and ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripflow.plans import fleet, models, monitoring, outcomes, preparation, profiles, runs, table_ops, trips
from tripflow.streaming import jobs as streams

JOB_MODULES = [trips, table_ops, profiles, preparation, models, outcomes, monitoring, fleet, runs, streams]


def find_job(name: str):
    """The job function called ``name``: a public function of (spark, tables_dir) in a job module."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"no job called {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripflow", description=__doc__)
    parser.add_argument("job", help="job name, for example train_all or pickup_demand_by_slot")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--out", help="write the result as Parquet to this folder, replacing it")
    out.add_argument("--show", type=int, default=20, help="print this many result rows (default 20)")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tripflow {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
