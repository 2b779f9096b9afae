"""Command line for the batch jobs, for use with spark-submit or ``python -m faremill``.

Examples::

    spark-submit --py-files faremill.zip faremill/__main__.py refresh --raw trips.parquet \
        --zones taxi_zones.parquet --out out/2025-01
    python -m faremill clean --raw trips.parquet --out out/clean_trips --year 2025 --month 1
    python -m faremill redeliver --raw fixes.parquet --clean out/clean_trips
    python -m faremill marts --clean out/clean_trips --zones taxi_zones.parquet --out out/marts
    python -m faremill dashboard --marts out/marts --out out/dashboard
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from faremill.config import CleaningConfig
from faremill.plans import jobs
from faremill.sources.storage import read_clean_table
from faremill.sources.tables import read_zones


def _config(args: argparse.Namespace) -> CleaningConfig:
    return CleaningConfig(
        year=args.year,
        month=args.month,
        max_duration_min=args.max_duration,
        max_distance_miles=args.max_distance,
        max_passengers=args.max_passengers,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faremill", description="Trip-record cleaning and summary jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    def thresholds(p: argparse.ArgumentParser) -> None:
        p.add_argument("--year", type=int, default=2025)
        p.add_argument("--month", type=int, default=1)
        p.add_argument("--max-duration", type=float, default=180.0, help="minutes")
        p.add_argument("--max-distance", type=float, default=100.0, help="miles")
        p.add_argument("--max-passengers", type=int, default=6)

    p = sub.add_parser("clean", help="raw trips to the clean table")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    thresholds(p)

    p = sub.add_parser("redeliver", help="replace the dates a corrected re-publication covers")
    p.add_argument("--raw", required=True)
    p.add_argument("--clean", required=True)
    thresholds(p)

    p = sub.add_parser("marts", help="the five marts as CSV folders")
    p.add_argument("--clean", required=True)
    p.add_argument("--zones", required=True)
    p.add_argument("--zones-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--out", required=True)

    p = sub.add_parser("dashboard", help="the dashboard sheets from the mart folders")
    p.add_argument("--marts", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("refresh", help="clean, marts and dashboard in one restartable run")
    p.add_argument("--raw", required=True)
    p.add_argument("--zones", required=True)
    p.add_argument("--zones-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--out", required=True)
    p.add_argument("--no-resume", action="store_true", help="redo stages that finished earlier")
    thresholds(p)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"faremill-{args.command}").getOrCreate()
    if args.command == "clean":
        report = jobs.clean_month(spark, args.raw, args.out, _config(args))
        print(f"clean rows: {report.clean_rows} of {report.raw_rows} raw rows")
    elif args.command == "redeliver":
        dates = jobs.apply_redelivery(spark, args.raw, args.clean, _config(args))
        print(f"replaced pickup dates: {', '.join(dates)}")
    elif args.command == "marts":
        clean = read_clean_table(spark, args.clean)
        zones = read_zones(spark, args.zones, args.zones_format)
        for row in jobs.build_marts(spark, clean, zones, args.out).collect():
            print(f"{row['mart']}: {row['row_count']} rows, {row['trips']} trips, revenue {row['revenue']}")
    elif args.command == "dashboard":
        marks = jobs.refresh_dashboard(spark, args.marts, args.out).count()
        print(f"dashboard marks written: {marks}")
    elif args.command == "refresh":
        accounting = jobs.monthly_refresh(
            spark, args.raw, args.zones, args.out, _config(args), args.zones_format, resume=not args.no_resume
        )
        for row in accounting.collect():
            print(f"{row['quantity']}: {row['value']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
