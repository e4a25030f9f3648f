"""Command line: run the daily cycle or print the dashboard of a warehouse.

    python -m warestar daily-cycle --landing DIR --root DIR
    python -m warestar load-stage --stage DIR --root DIR
    python -m warestar refresh --root DIR
    python -m warestar dashboard --root DIR

``--landing`` is the folder of landed RAW tables and staged lines;
``--root`` is the warehouse root on a shared file system, kept between runs
so file versions load once and streams resume from their checkpoints.
``load-stage`` loads a folder of delimited text files into RAW; ``refresh`` merges
what CORE holds into an existing mart.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="warestar")
    sub = parser.add_subparsers(dest="command", required=True)
    cycle = sub.add_parser("daily-cycle", help="load, cleanse, build or refresh, dashboard")
    cycle.add_argument("--landing", required=True)
    cycle.add_argument("--root", required=True)
    stage = sub.add_parser("load-stage", help="load a folder of delimited text files into RAW")
    stage.add_argument("--stage", required=True)
    stage.add_argument("--root", required=True)
    refresh = sub.add_parser("refresh", help="refresh the mart from CORE")
    refresh.add_argument("--root", required=True)
    board = sub.add_parser("dashboard", help="customers by nation from the mart")
    board.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"warestar {args.command}").getOrCreate()
    from warestar.operators.dashboard import register_dashboard
    from warestar.plans.daily import core_of, daily_cycle
    from warestar.plans.stage import load_folder
    from warestar.operators.merge import refresh_mart
    from warestar.sources.tables import Warehouse, read_table

    warehouse = Warehouse(args.root)
    if args.command == "daily-cycle":
        result = daily_cycle(spark, args.landing, warehouse)
    elif args.command == "load-stage":
        result = load_folder(spark, args.stage, warehouse)
    elif args.command == "refresh":
        print(refresh_mart(spark, core_of(spark, warehouse), warehouse))
        return
    else:
        result = register_dashboard(read_table(spark, warehouse.mart("fact")),
                                    read_table(spark, warehouse.mart("dim_nation")))
    result.show(1000, truncate=False)


if __name__ == "__main__":
    main()
