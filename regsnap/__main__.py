"""Run one job over a folder of raw tables and print or save its result.

    python -m regsnap target_companies /data/registry/raw --show 20
    python -m regsnap silver_companies /data/registry/raw --out /lake/out.parquet
    python -m regsnap monthly_refresh /data/registry/raw --set as_of=2025-02-28 --set url=jdbc:mysql://db/registry
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from regsnap.queries import QUERIES


def main() -> None:
    parser = argparse.ArgumentParser(prog="regsnap", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(QUERIES))
    parser.add_argument("tables_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args()
    settings = dict(s.split("=", 1) for s in args.set)
    if unknown := settings.keys() - inspect.signature(QUERIES[args.job]).parameters.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"regsnap-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    df = QUERIES[args.job](spark, args.tables_dir, **settings)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
