"""Command-line runner.

    python -m ordermart list
    python -m ordermart report <job> --raw <folder of raw Parquet tables> --out <path>
    python -m ordermart refresh --csv-orders ... --csv-items ... --csv-customers ...
        --csv-products ... --root <warehouse root> [--namespace order_warehouse]

``report`` writes one job's result as Parquet; ``refresh`` lands the CSV
extracts, rebuilds the warehouse under ``root/namespace`` and prints the quality
report.  The session comes from ``spark-submit`` or, when run directly, a local
one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ordermart import queries


def _jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("job")
    rep.add_argument("--raw", required=True)
    rep.add_argument("--out", required=True)
    ref = sub.add_parser("refresh")
    for t in ("orders", "items", "customers", "products"):
        ref.add_argument(f"--csv-{t}", required=True)
    ref.add_argument("--root", required=True)
    ref.add_argument("--namespace", default="order_warehouse")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(_jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName("ordermart").getOrCreate()
    if args.command == "report":
        _jobs()[args.job](spark, args.raw).write.mode("overwrite").parquet(args.out)
    else:
        from ordermart.plans.warehouse import full_refresh_run
        from ordermart.sources.warehouse import Warehouse

        paths = {
            "raw_orders": args.csv_orders,
            "raw_order_items": args.csv_items,
            "raw_customers": args.csv_customers,
            "raw_products": args.csv_products,
        }
        full_refresh_run(spark, paths, Warehouse(spark, args.root, args.namespace)).show(truncate=False)


if __name__ == "__main__":
    main()
